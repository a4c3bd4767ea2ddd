"""Jobs reconciling reported flows with the official cubes into government totals."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.operators import reconcile as rc
from aidledger.operators.relational import keep_small
from aidledger.plans.aid import donor_build
from aidledger.plans.context import Context


class TotalsBuild:
    """Intermediate tables of the reconciliation, built once per context."""

    def __init__(self, ctx: Context):
        self.ctx = ctx
        self.donors = donor_build(ctx)
        self.span = keep_small(rc.years_of_interest(self.donors.assistance))
        self.pooled_name = ctx.params.pooled_fund_name

    @cached_property
    def restated(self) -> DataFrame:
        return rc.restate_accounting_year(self.ctx.curated, self.ctx.deflators, self.span)

    @cached_property
    def eligible(self) -> DataFrame:
        return keep_small(rc.eligible_recipients(self.ctx.t.oecd_cube, self.ctx.t.countries, self.span,
                                                 self.ctx.params.cube_base_year))

    @cached_property
    def flagged(self) -> DataFrame:
        return rc.flag_eligibility(self.restated, self.eligible)

    @cached_property
    def money(self) -> DataFrame:
        return keep_small(rc.new_money(self.flagged, self.pooled_name))

    @cached_property
    def reported(self) -> DataFrame:
        return rc.reported_donor_flows(self.money)

    @cached_property
    def eu_flows(self) -> DataFrame:
        return rc.reported_eu_flows(self.money)

    @cached_property
    def eu_alloc(self) -> DataFrame:
        return rc.allocate_eu_flows(self.donors.eu_shares, self.eu_flows, self.ctx.t.code_lists, self.span)

    @cached_property
    def reconciled(self) -> DataFrame:
        return keep_small(rc.reconcile_latest_year(self.reported, self.eu_alloc, self.donors.assistance,
                                                   self.ctx.t.code_lists, self.span))

    @cached_property
    def eu_choice(self) -> DataFrame:
        return rc.choose_eu_source(self.reconciled)

    @cached_property
    def topped_up(self) -> DataFrame:
        contributions = rc.pooled_contributions(self.ctx.t.pooled_fund, self.ctx.donor_deflators, self.span,
                                                self.ctx.params.contribution_renames)
        return rc.add_pooled_contributions(self.reconciled, contributions)

    @cached_property
    def members(self) -> DataFrame:
        return keep_small(rc.member_donor_totals(self.donors.assistance, self.reconciled, self.topped_up,
                                                 self.eu_choice, self.reported, self.eu_alloc,
                                                 self.ctx.t.code_lists, self.span))

    @cached_property
    def others(self) -> DataFrame:
        return rc.other_donor_totals(self.money, self.donors.eu_shares, self.eu_flows, self.members,
                                     self.ctx.t.code_lists, self.span)

    @cached_property
    def government(self) -> DataFrame:
        return rc.government_assistance(self.members, self.others, self.ctx.t.countries,
                                        self.ctx.params.government_iso_overrides)


def totals_build(ctx: Context) -> TotalsBuild:
    if not hasattr(ctx, "_totals_build"):
        ctx._totals_build = TotalsBuild(ctx)
    return ctx._totals_build


def restate_accounting_year(ctx: Context) -> DataFrame:
    return totals_build(ctx).restated


def flag_eligibility(ctx: Context) -> DataFrame:
    return totals_build(ctx).flagged


def reported_donor_flows(ctx: Context) -> DataFrame:
    return totals_build(ctx).reported


def allocate_eu_flows(ctx: Context) -> DataFrame:
    return totals_build(ctx).eu_alloc


def reconcile_latest_year(ctx: Context) -> DataFrame:
    return totals_build(ctx).reconciled.select("donor", "year", "total_bilat", "total_imha", "prelim_source")


def choose_eu_source(ctx: Context) -> DataFrame:
    return totals_build(ctx).eu_choice.select("donor", "year", "eu_imha")


def add_pooled_contributions(ctx: Context) -> DataFrame:
    return totals_build(ctx).topped_up


def member_donor_totals(ctx: Context) -> DataFrame:
    return totals_build(ctx).members


def other_donor_totals(ctx: Context) -> DataFrame:
    return totals_build(ctx).others


def government_assistance(ctx: Context) -> DataFrame:
    return totals_build(ctx).government


def government_components(ctx: Context) -> DataFrame:
    """The parts behind each government's figure; donors outside the committee only have a total."""
    build = totals_build(ctx)
    return (build.members.unionByName(build.others, allowMissingColumns=True)
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("donor")))


def annual_assistance(ctx: Context) -> DataFrame:
    return rc.annual_assistance(totals_build(ctx).government)
