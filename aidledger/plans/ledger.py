"""Jobs over the flow records: the curated ledger, its rules one by one, and its reports.

Each job takes a :class:`~aidledger.plans.context.Context` and returns a
DataFrame; the per-rule jobs return one row per raw record (keyed by
``row_ordinal``) so each rule can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from aidledger.operators import flows as fl
from aidledger.plans.context import Context


def curate_flows(ctx: Context) -> DataFrame:
    return ctx.curated


def dedupe_boundary_flows(ctx: Context) -> DataFrame:
    return fl.dedupe_boundary_flows(ctx.t.flow_records)


def split_multi_year(ctx: Context) -> DataFrame:
    df = fl.split_multi_year(ctx.t.flow_records)
    lead = ["row_ordinal", "id", "year", "amount_usd", "multiyear"]
    return df.select(*lead, *[c for c in df.columns if c not in lead])


def resolve_destination(ctx: Context) -> DataFrame:
    return (fl.resolve_destination(ctx.t.flow_records, ctx.t.countries)
            .select("row_ordinal", "destination_org_country", "destination_org_iso3"))


def build_organisations(ctx: Context) -> DataFrame:
    return fl.build_organisations(ctx.t.organisations, ctx.t.countries)


def _with_dims(ctx: Context) -> DataFrame:
    df = fl.with_source_dimension(ctx.t.flow_records, ctx.source_dim, ctx.params)
    return fl.with_destination_dimension(df, ctx.dest_dim, ctx.params)


def attribute_source(ctx: Context) -> DataFrame:
    return (fl.attribute_source(_with_dims(ctx), ctx.params.eu_ids)
            .select("row_ordinal", "source_org_country", "source_org_iso3"))


def classify_organisations(ctx: Context) -> DataFrame:
    return (fl.classify_organisations(_with_dims(ctx))
            .select("row_ordinal", "source_orgtype", "destination_orgtype", "source_privatemoney"))


def classify_ngo(ctx: Context) -> DataFrame:
    return fl.classify_ngo(_with_dims(ctx)).select("row_ordinal", "destination_ngotype")


def assign_channel(ctx: Context) -> DataFrame:
    return (fl.assign_channel(_with_dims(ctx), ctx.params.channel_map)
            .select("row_ordinal", "destination_deliverychannel"))


def harmonise_clusters(ctx: Context) -> DataFrame:
    return (fl.harmonise_clusters(ctx.t.flow_records, ctx.clusters)
            .select("row_ordinal", "destination_globalcluster", "source_globalcluster"))


def flag_domestic(ctx: Context) -> DataFrame:
    df = fl.resolve_destination(_with_dims(ctx), ctx.t.countries)
    df = fl.attribute_source(df, ctx.params.eu_ids)
    return fl.flag_domestic(df).select("row_ordinal", "domestic_response")


def flag_new_money(ctx: Context) -> DataFrame:
    return (fl.flag_new_money(ctx.t.flow_records)
            .select("row_ordinal", "new_to_country", "new_to_plan", "new_to_sector"))


def flag_keyword(ctx: Context) -> DataFrame:
    return (fl.flag_keyword(ctx.t.flow_records, ctx.params.keyword, ctx.params.keyword_columns)
            .select("row_ordinal", "covid"))


def deflate_flows(ctx: Context) -> DataFrame:
    df = fl.split_multi_year(ctx.t.flow_records)
    df = fl.with_source_dimension(df, ctx.source_dim, ctx.params)
    df = fl.attribute_source(df, ctx.params.eu_ids)
    return (fl.deflate_flows(df, ctx.deflators)
            .select("row_ordinal", "year", "deflator", "amount_usd_defl", "amount_usd_defl_millions"))


def mirror_internal_flows(ctx: Context) -> DataFrame:
    df = fl.mirror_internal_flows(ctx.t.flow_records, negate=("amount_usd",))
    return df.select("row_ordinal", "dummy", "amount_usd", "new_money_dest", "source_org_id", "dest_org_id",
                     "source_location_id", "dest_location_id")


def funding_by_recipient(ctx: Context) -> DataFrame:
    return fl.funding_by_recipient(ctx.curated)


def funding_by_channel(ctx: Context) -> DataFrame:
    return fl.funding_by_channel(ctx.curated)


def funding_by_sector(ctx: Context) -> DataFrame:
    return fl.funding_by_sector(ctx.curated)
