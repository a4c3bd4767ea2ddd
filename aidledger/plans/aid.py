"""Jobs over the official aid cubes: assistance by donor and by recipient."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from aidledger.operators import donors as dn
from aidledger.operators import recipients as rc
from aidledger.operators.relational import drop_aggregate_rows, keep_small
from aidledger.plans.context import Context


class DonorBuild:
    """Intermediate tables of the donor assistance job, built once per context."""

    def __init__(self, ctx: Context):
        self.ctx = ctx
        cube = ctx.t.oecd_cube
        self.cube = cube
        self.code_lists = ctx.t.code_lists
        self.years = keep_small(dn.cube_years(cube))

    @cached_property
    def shares(self) -> DataFrame:
        return keep_small(dn.humanitarian_share(self.cube, self.code_lists))

    @cached_property
    def advance(self) -> DataFrame:
        return dn.advance_estimates(self.cube, self.ctx.donor_deflators, self.years)

    @cached_property
    def bilateral(self) -> DataFrame:
        return keep_small(dn.bilateral_aid(self.cube, self.code_lists, self.advance))

    @cached_property
    def contributions(self) -> DataFrame:
        return dn.core_contributions(self.cube, self.code_lists, self.shares)

    @cached_property
    def channel_rows(self) -> DataFrame:
        return dn.other_channel_contributions(self.cube, self.contributions, self.shares)

    @cached_property
    def multilateral(self) -> DataFrame:
        return dn.impute_multilateral(self.contributions)

    @cached_property
    def other_channels(self) -> DataFrame:
        return dn.impute_other_channels(self.channel_rows)

    @cached_property
    def un_nowcast(self) -> DataFrame:
        return dn.nowcast_un(self.cube, self.code_lists, self.contributions, self.channel_rows, self.years)

    @cached_property
    def ida_nowcast(self) -> DataFrame:
        return dn.nowcast_ida(self.cube, self.code_lists, self.shares, self.years, self.ctx.params.cube_base_year)

    @cached_property
    def extended_channels(self) -> DataFrame:
        return dn.extend_other_channels(self.other_channels, self.ctx.donor_deflators, self.years)

    @cached_property
    def imputed(self) -> DataFrame:
        return keep_small(dn.imputed_total(self.multilateral, self.un_nowcast, self.ida_nowcast,
                                           self.extended_channels))

    @cached_property
    def eu_shares(self) -> DataFrame:
        return keep_small(dn.eu_contribution_shares(self.cube))

    @cached_property
    def eu(self) -> DataFrame:
        return dn.impute_eu(self.eu_shares, self.bilateral, self.imputed)

    @cached_property
    def assistance(self) -> DataFrame:
        return keep_small(dn.donor_assistance(self.bilateral, self.imputed, self.eu))


def donor_build(ctx: Context) -> DonorBuild:
    if not hasattr(ctx, "_donor_build"):
        ctx._donor_build = DonorBuild(ctx)
    return ctx._donor_build


def cube_metadata(ctx: Context) -> DataFrame:
    return dn.cube_metadata(ctx.t.oecd_cube)


def advance_estimates(ctx: Context) -> DataFrame:
    return donor_build(ctx).advance


def bilateral_aid(ctx: Context) -> DataFrame:
    return donor_build(ctx).bilateral


def humanitarian_share(ctx: Context) -> DataFrame:
    return donor_build(ctx).shares


def impute_multilateral(ctx: Context) -> DataFrame:
    return donor_build(ctx).multilateral


def impute_other_channels(ctx: Context) -> DataFrame:
    return donor_build(ctx).other_channels


def nowcast_un(ctx: Context) -> DataFrame:
    return donor_build(ctx).un_nowcast


def nowcast_ida(ctx: Context) -> DataFrame:
    return donor_build(ctx).ida_nowcast


def extend_other_channels(ctx: Context) -> DataFrame:
    return donor_build(ctx).extended_channels


def impute_eu(ctx: Context) -> DataFrame:
    return donor_build(ctx).eu


def donor_assistance(ctx: Context) -> DataFrame:
    """The component table with every donor, total rows included."""
    return donor_build(ctx).assistance


def donor_assistance_summed(ctx: Context) -> DataFrame:
    """The summed table without aggregate donors, as published."""
    return drop_aggregate_rows(donor_build(ctx).assistance, "donor", [", Total"]).select(
        "year", "donor", "total_iha")


def recipient_base_aid(ctx: Context) -> DataFrame:
    return rc.recipient_base_aid(ctx.t.oecd_cube, ctx.t.code_lists, ctx.params.recipient_years)


def pooled_fund_allocations(ctx: Context) -> DataFrame:
    return rc.pooled_fund_allocations(ctx.t.pooled_fund, ctx.deflators, ctx.params.allocation_years,
                                      ctx.params.allocation_renames)


def allocate_core_funding(ctx: Context) -> DataFrame:
    return rc.allocate_core_funding(ctx.t.oecd_cube)


def recipient_assistance(ctx: Context) -> DataFrame:
    return rc.recipient_assistance(recipient_base_aid(ctx), pooled_fund_allocations(ctx),
                                   allocate_core_funding(ctx))
