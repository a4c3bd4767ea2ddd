"""Jobs building the deflator and exchange-rate panels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidledger.operators import prices as pr
from aidledger.plans.context import Context


def select_vintage(ctx: Context) -> DataFrame:
    return pr.select_vintage(ctx.t.macro_releases, ctx.params.as_of)


def macro_long_series(ctx: Context) -> DataFrame:
    return ctx.deflator_build.long


def constant_price_gdp(ctx: Context) -> DataFrame:
    return ctx.deflator_build.gdp


def implicit_deflator(ctx: Context) -> DataFrame:
    return ctx.deflator_build.implicit


def official_deflators(ctx: Context) -> DataFrame:
    return ctx.deflator_build.official


def composite_deflator(ctx: Context) -> DataFrame:
    return ctx.deflator_build.composite


def extrapolate_deflators(ctx: Context) -> DataFrame:
    b = ctx.deflator_build
    return pr.extrapolate_deflators(b.before_extrapolation, b.gdp)


def build_deflators(ctx: Context) -> DataFrame:
    return ctx.deflators.orderBy("iso", "year")


def audit_deflators(ctx: Context) -> DataFrame:
    return ctx.deflator_build.audit()


def deflator_gap_report(ctx: Context) -> DataFrame:
    return pr.deflator_gaps(ctx.deflator_build.before_extrapolation)


def deflators_by_donor_name(ctx: Context) -> DataFrame:
    return ctx.donor_deflators


def build_exchange_rates(ctx: Context) -> DataFrame:
    return pr.build_exchange_rates(ctx.t.exchange_rates, ctx.t.countries, ctx.params)
