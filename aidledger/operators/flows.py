"""The curated flow ledger.

Raw funding records arrive once per queried year, so one flow can be listed
several times, split across several usage years, and reported from both ends
of an organisational boundary. Curation turns them into one row per flow and
usage year in constant prices, classifies both ends, flags new money and
mirrors money that stays inside one location so that it nets to zero.

Every step is a narrow projection or a join against a small dimension, except
de-duplication, which is the single shuffle of the ledger (on flow id, and
only for rows reported on a shared boundary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.functions.columns import (
    collapse_multi_value,
    contains_text,
    first_field,
    is_blank,
    map_exact,
    not_true,
    safe_divide,
    sum_or_zero,
)
from aidledger.operators.relational import first_per_key, fixed_broadcast, size_checked_broadcast
from aidledger.params import Params

MULTI_COUNTRY = "Multi-destination_org_country"
MULTI_ISO = "MULTI"

# Raw side columns and the name of their counterpart on the other side.
RAW_SIDE_PREFIXES = ("source_", "dest_")
DERIVED_SIDE_PREFIXES = ("source_", "destination_")

# Columns a curated ledger row is identified and described by, in output order.
LEDGER_COLUMNS = (
    "id", "row_ordinal", "query_year", "year", "dummy", "status", "amount_usd", "multiyear",
    "source_org_id", "dest_org_id", "source_org_country", "source_org_iso3",
    "destination_org_country", "destination_org_iso3", "source_orgtype", "source_privatemoney",
    "destination_orgtype", "destination_ngotype", "destination_deliverychannel",
    "source_globalcluster", "destination_globalcluster", "domestic_response", "new_to_country",
    "new_to_plan", "new_to_sector", "covid", "new_money_dest", "deflator", "amount_usd_defl",
    "amount_usd_defl_millions",
)


# ---------------------------------------------------------------------------
# De-duplication and splitting
# ---------------------------------------------------------------------------

def unshared_flows(flows: DataFrame) -> DataFrame:
    """Rows that stay whatever else is listed: neither outgoing nor on a shared boundary."""
    # Written as plain comparisons and null tests so that Parquet can skip row groups.
    kept = flows.filter(F.col("boundary").isNull() | (F.col("boundary") != "outgoing"))
    return kept.filter(F.col("on_boundary").isNull() | (F.col("on_boundary") != "shared"))


def shared_flows(flows: DataFrame) -> DataFrame:
    """Incoming and internal rows on a shared boundary, of which each id keeps one."""
    return flows.filter((F.col("on_boundary") == "shared") & F.col("boundary").isin("incoming", "internal"))


def shared_order() -> list[Column]:
    """What decides which shared row an id keeps: incoming before internal, then the first listed."""
    rank = F.when(F.col("boundary") == "incoming", F.lit(0)).otherwise(F.lit(1))
    return [rank, F.col("query_year"), F.col("row_ordinal")]


def dedupe_boundary_flows(flows: DataFrame) -> DataFrame:
    """Drop outgoing rows and keep one row per id among shared-boundary rows.

    Rows not on a shared boundary are all kept. Among shared rows an id keeps
    its first ``incoming`` row, else its first ``internal`` row, where first
    means the smallest (query_year, row_ordinal). Only the shared rows are
    shuffled, on ``id``, after a map-side limit of one row per id and task,
    so an id listed many times never reaches one task whole; columns the
    caller does not use are pruned from the scan.
    """
    return unshared_flows(flows).unionByName(first_per_key(shared_flows(flows), ["id"], shared_order()))


def split_multi_year(flows: DataFrame, split_col: str = "dest_usage_year",
                     value_cols: Sequence[str] = ("amount_usd",)) -> DataFrame:
    """One row per listed usage year, with amounts divided equally.

    ``year`` is each ``;``-separated part, trimmed and read as an integer
    (null when blank or not a number); ``multiyear`` marks split rows.
    """
    parts = F.transform(F.split(F.col(split_col), ";"), lambda p: F.trim(p))
    out = (flows.withColumn("multiyear", contains_text(split_col, ";"))
           .withColumn("_n", F.size(parts))
           .withColumn("_part", F.explode_outer(parts)))
    for c in value_cols:
        out = out.withColumn(c, F.col(c) / F.col("_n"))
    return (out.withColumn("year", F.col("_part").try_cast("int"))
            .drop("_n", "_part"))


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def build_organisations(orgs: DataFrame, countries: DataFrame) -> DataFrame:
    """Main category, first location and its ISO3 code per organisation."""
    loc = countries.select(F.col("location_id").alias("org_location_id"), F.col("iso3").alias("org_iso3"))
    return (orgs.select(
        "org_id",
        first_field("categories", "name").alias("org_type"),
        first_field("locations", "name").alias("org_country"),
        first_field("locations", "id").alias("org_location_id"))
        .join(fixed_broadcast(loc.dropDuplicates(["org_location_id"])), "org_location_id", "left")
        .select("org_id", "org_type", "org_country", "org_location_id", "org_iso3"))


def coding_side(coding: DataFrame, side: str) -> DataFrame:
    """Hand coding of one side, keyed by the organisation id as text."""
    return (coding.filter(F.col("side") == side)
            .dropDuplicates(["org_id", "side"])
            .withColumn("org_id", F.col("org_id").cast("string")))


def source_dimension(orgs: DataFrame, countries: DataFrame, coding: DataFrame) -> DataFrame:
    """Registry and hand-coded facts of source organisations, keyed by id text."""
    reg = build_organisations(orgs, countries).withColumn("org_id", F.col("org_id").cast("string"))
    coded = coding_side(coding, "source").select(
        "org_id", F.col("org_type").alias("_coded_type"), F.col("private_money").alias("_coded_private"))
    return (reg.join(coded, "org_id", "full")
            .select(F.col("org_id").alias("_src_id"), F.col("org_type").alias("_reg_type"),
                    F.col("org_country").alias("_reg_country"), F.col("org_iso3").alias("_reg_iso3"),
                    "_coded_type", "_coded_private"))


def destination_dimension(coding: DataFrame) -> DataFrame:
    """Hand-coded facts of destination organisations, keyed by id text."""
    return coding_side(coding, "destination").select(
        F.col("org_id").alias("_dst_id"), F.col("org_type").alias("_dst_coded_type"),
        F.col("ngo_type").alias("_dst_coded_ngo"), F.col("delivery_channel").alias("_dst_coded_channel"))


def with_source_dimension(flows: DataFrame, source_dim: DataFrame, params: Params) -> DataFrame:
    dim = size_checked_broadcast(source_dim, params.broadcast_row_limit)
    return flows.join(dim, flows["source_org_id"] == dim["_src_id"], "left").drop("_src_id")


def with_destination_dimension(flows: DataFrame, dest_dim: DataFrame, params: Params) -> DataFrame:
    dim = size_checked_broadcast(dest_dim, params.broadcast_row_limit)
    return flows.join(dim, flows["dest_org_id"] == dim["_dst_id"], "left").drop("_dst_id")


# ---------------------------------------------------------------------------
# Enrichment rules (each expects the dimension columns joined above)
# ---------------------------------------------------------------------------

def resolve_destination(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Destination country name and ISO3; several countries become ``MULTI``."""
    names = countries.select(F.col("name_fts").alias("_dest_name"), F.col("iso3").alias("_dest_iso"))
    joined = flows.join(fixed_broadcast(names.dropDuplicates(["_dest_name"])),
                        flows["dest_location_name"] == F.col("_dest_name"), "left")
    multi = contains_text("dest_location_name", ";")
    return (joined
            .withColumn("destination_org_country",
                        F.when(multi, F.lit(MULTI_COUNTRY)).otherwise(F.col("dest_location_name")))
            .withColumn("destination_org_iso3", F.when(multi, F.lit(MULTI_ISO)).otherwise(F.col("_dest_iso")))
            .drop("_dest_name", "_dest_iso"))


def attribute_source(flows: DataFrame, eu_ids: Sequence[str]) -> DataFrame:
    """Donor country a flow counts for.

    Governments (by registry type or hand coding) with a known registry type
    and country keep that country; everything else counts for the committee
    aggregate. EU institution ids are attributed to the EU.
    """
    gov = F.coalesce((F.col("_reg_type") == "Government")
                     | F.col("_coded_type").isin("DAC governments", "NDD"), F.lit(False))
    own = gov & F.col("_reg_type").isNotNull() & F.col("_reg_country").isNotNull()
    eu = F.coalesce(F.col("source_org_id").isin(list(eu_ids)), F.lit(False))
    return (flows
            .withColumn("source_org_country",
                        F.when(eu, F.lit("European Commission"))
                        .when(own, F.col("_reg_country")).otherwise(F.lit("Total DAC")))
            .withColumn("source_org_iso3",
                        F.when(eu, F.lit("EUI")).when(own, F.col("_reg_iso3")).otherwise(F.lit("DAC"))))


def _reported_type(c: str) -> Column:
    return F.regexp_replace(F.col(c), r"\bNGO\b", "NGOs")


def classify_organisations(flows: DataFrame) -> DataFrame:
    """Organisation types of both sides and the source's private-money flag."""
    src = F.when(is_blank("_coded_type"), _reported_type("source_org_type")).otherwise(F.col("_coded_type"))
    src = F.regexp_replace(src, r"\bUN agency\b", "UN Multi")
    dst = F.when(is_blank("_dst_coded_type"), _reported_type("dest_org_type")).otherwise(
        F.col("_dst_coded_type"))
    dst = F.regexp_replace(dst, "UN agency", "UN Multi")
    private = F.when(
        is_blank("_coded_private"),
        F.when(F.coalesce(F.col("source_org_type") == "Private organization/foundation", F.lit(False)),
               F.lit("private")).otherwise(F.lit("no")),
    ).otherwise(F.col("_coded_private"))
    return (flows.withColumn("source_orgtype", collapse_multi_value(src))
            .withColumn("destination_orgtype", collapse_multi_value(dst))
            .withColumn("source_privatemoney", private))


def classify_ngo(flows: DataFrame) -> DataFrame:
    """Type of a destination NGO: hand coding, else derived from the subtype."""
    def one_part(p: Column) -> Column:
        stripped = F.regexp_replace(p, " NGO| organization/foundation/individual", "")
        named = F.when(F.trim(p) == "", F.lit("Undefined NGO")).otherwise(F.concat(stripped, F.lit(" NGO")))
        return F.regexp_replace(named, "^Affiliated", "Internationally Affiliated")

    parts = F.array_distinct(F.transform(F.split(F.coalesce(F.col("dest_org_subtype"), F.lit("")), "; "),
                                         one_part))
    derived = F.when(F.size(parts) == 1, F.get(parts, 0)).otherwise(F.lit("Other"))
    is_ngo = F.coalesce(F.col("dest_org_type") == "NGO", F.lit(False))
    value = F.when(~is_blank("_dst_coded_ngo"), F.col("_dst_coded_ngo")).when(is_ngo, derived)
    return flows.withColumn("destination_ngotype", value)


def assign_channel(flows: DataFrame, channel_map: dict[str, str]) -> DataFrame:
    """Delivery channel: hand coding, else a fixed map of the whole reported type."""
    value = F.when(~is_blank("_dst_coded_channel"), F.col("_dst_coded_channel")).otherwise(
        map_exact("dest_org_type", channel_map))
    return flows.withColumn("destination_deliverychannel", value)


def cluster_mapping(code_lists: DataFrame) -> DataFrame:
    """Upper-case raw cluster text -> global cluster, one label per code."""
    return (code_lists.filter(F.col("list_name") == "cluster_map")
            .groupBy(F.col("code").alias("_cluster_code"))
            .agg(F.min("label").alias("_cluster_label")))


def harmonise_clusters(flows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Harmonised global cluster of each side."""
    m = fixed_broadcast(mapping)
    out = flows
    for side, raw, reported, target in (
        ("dest", "dest_cluster", "dest_global_cluster", "destination_globalcluster"),
        ("source", "source_cluster", "source_global_cluster", "source_globalcluster"),
    ):
        lab = f"_{side}_mapped"
        side_map = m.select(F.col("_cluster_code").alias(f"_{side}_code"), F.col("_cluster_label").alias(lab))
        out = out.join(side_map, F.upper(out[raw]) == F.col(f"_{side}_code"), "left").drop(f"_{side}_code")
        value = F.coalesce(F.col(lab), F.when(~is_blank(reported), F.col(reported)))
        multi = contains_text(value, ";") | (value.isNull() & contains_text(raw, ";"))
        value = F.when(multi, F.lit("Multiple clusters specified")).otherwise(value)
        out = out.withColumn(target, F.when(is_blank(value), F.lit("Unspecified")).otherwise(value)).drop(lab)
    return out


def flag_domestic(flows: DataFrame) -> DataFrame:
    """A government funding a response in its own country."""
    cond = (contains_text("source_org_type", "Government")
            & (F.col("source_org_iso3") == F.col("destination_org_iso3")))
    return flows.withColumn("domestic_response", F.coalesce(cond, F.lit(False)))


def flag_new_money(flows: DataFrame) -> DataFrame:
    """Whether a flow brings new money to a country, plan and sector."""
    def new_to(src: str, dst: str) -> Column:
        if src not in flows.columns:
            return F.lit(True)
        return not_true((F.col(src) == F.col(dst)) | (F.col(dst) == ""))

    return flows.withColumns({
        "new_to_country": new_to("source_location_id", "dest_location_id"),
        "new_to_plan": new_to("source_plan_id", "dest_plan_id"),
        "new_to_sector": new_to("source_global_cluster_id", "dest_global_cluster_id"),
    })


def flag_keyword(flows: DataFrame, keyword: str, columns: Sequence[str], name: str = "covid") -> DataFrame:
    """Case-insensitive keyword test over the concatenation of some columns."""
    text = F.lower(F.concat_ws("", *[F.col(c) for c in columns]))
    return flows.withColumn(name, F.coalesce(text.contains(keyword.lower()), F.lit(False)))


def deflate_flows(flows: DataFrame, deflators: DataFrame, fallback_iso: str = "DAC") -> DataFrame:
    """Constant-price amounts with the donor country's deflator, else the aggregate's."""
    panel = deflators.select("iso", "year", "gdp_defl")
    own = panel.select(F.col("iso").alias("_d_iso"), F.col("year").alias("_d_year"),
                       F.col("gdp_defl").alias("_d_own"))
    agg = panel.filter(F.col("iso") == fallback_iso).select(F.col("year").alias("_a_year"),
                                                            F.col("gdp_defl").alias("_d_agg"))
    out = (flows
           .join(fixed_broadcast(own), (flows["source_org_iso3"] == F.col("_d_iso"))
                 & (flows["year"] == F.col("_d_year")), "left")
           .join(fixed_broadcast(agg), F.col("year") == F.col("_a_year"), "left"))
    out = out.withColumn("deflator", F.coalesce("_d_own", "_d_agg"))
    out = out.withColumn("amount_usd_defl", safe_divide("amount_usd", "deflator"))
    out = out.withColumn("amount_usd_defl_millions", F.col("amount_usd_defl") / F.lit(1_000_000.0))
    return out.drop("_d_iso", "_d_year", "_d_own", "_a_year", "_d_agg")


def _counterpart(name: str, columns: set[str]) -> str | None:
    """The other side's column of a side column, or None without one."""
    for a, b in (RAW_SIDE_PREFIXES, DERIVED_SIDE_PREFIXES):
        for this, other in ((a, b), (b, a)):
            if name.startswith(this):
                twin = other + name[len(this):]
                if twin in columns:
                    return twin
    return None


def _is_side_column(name: str) -> bool:
    return name.startswith(("source_", "dest_", "destination_"))


def mirror_internal_flows(flows: DataFrame, enabled: bool = True,
                          negate: Sequence[str] = ("amount_usd", "amount_usd_defl",
                                                   "amount_usd_defl_millions")) -> DataFrame:
    """Keep every row and add a sign-flipped, side-swapped copy of internal ones.

    Internal means both location ids are equal as text (two blanks included).
    ``new_money_dest`` is true for internal rows and copies ``new_money``
    elsewhere. The copy is made by a generator and one projection, so it adds
    no shuffle.
    """
    internal = F.coalesce(F.col("source_location_id") == F.col("dest_location_id"), F.lit(False))
    out = flows.withColumn("new_money_dest", F.when(internal, F.lit(True)).otherwise(F.col("new_money")))
    if not enabled:
        return out.withColumn("dummy", F.lit(False))
    out = out.withColumn("dummy", F.explode(
        F.when(internal, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    cols = set(out.columns)
    dummy = F.col("dummy")
    exprs = []
    for c in out.columns:
        if c == "dummy":
            exprs.append(dummy)
        elif c in negate:
            exprs.append(F.when(dummy, -F.col(c)).otherwise(F.col(c)).alias(c))
        elif _is_side_column(c):
            twin = _counterpart(c, cols)
            other = F.col(twin) if twin else F.lit(None).cast(out.schema[c].dataType)
            exprs.append(F.when(dummy, other).otherwise(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    return out.select(*exprs)


# ---------------------------------------------------------------------------
# The whole curation and its reports
# ---------------------------------------------------------------------------

def enrich_flows(split: DataFrame, countries: DataFrame, source_dim: DataFrame, dest_dim: DataFrame,
                 clusters: DataFrame, params: Params) -> DataFrame:
    """All classification and flag rules on split (or raw) flow rows."""
    helper = [c for c in ("_reg_type", "_reg_country", "_reg_iso3", "_coded_type", "_coded_private",
                          "_dst_coded_type", "_dst_coded_ngo", "_dst_coded_channel")]
    df = resolve_destination(split, countries)
    df = with_source_dimension(df, source_dim, params)
    df = with_destination_dimension(df, dest_dim, params)
    df = attribute_source(df, params.eu_ids)
    df = classify_organisations(df)
    df = classify_ngo(df)
    df = assign_channel(df, params.channel_map)
    df = harmonise_clusters(df, clusters)
    df = flag_domestic(df)
    df = flag_new_money(df)
    df = flag_keyword(df, params.keyword, params.keyword_columns)
    return df.drop(*helper)


def order_ledger_columns(df: DataFrame) -> DataFrame:
    """Ledger columns first in their fixed order, then every other column by name."""
    lead = [c for c in LEDGER_COLUMNS if c in df.columns]
    rest = sorted(c for c in df.columns if c not in lead)
    return df.select(*lead, *rest)


def curate_flows(raw: DataFrame, countries: DataFrame, source_dim: DataFrame, dest_dim: DataFrame,
                 clusters: DataFrame, deflators: DataFrame, params: Params = Params()) -> DataFrame:
    """Raw listed flows -> curated constant-price ledger.

    De-duplicate, split by usage year, enrich, deflate and mirror, then keep
    the requested years and the statuses ``paid`` and ``commitment``. The
    year filter comes after the split (shares outside the range are lost) and
    the status filter after de-duplication, as the accounting rules require.
    """
    df = dedupe_boundary_flows(raw)
    df = split_multi_year(df)
    df = enrich_flows(df, countries, source_dim, dest_dim, clusters, params)
    df = deflate_flows(df, deflators)
    df = mirror_internal_flows(df, params.mirror)
    df = df.filter(F.col("year").isin(list(params.years)) & F.col("status").isin("paid", "commitment"))
    return order_ledger_columns(df)


def _sorted_sum(df: DataFrame, keys: Sequence[str], value: str = "amount_usd_defl") -> DataFrame:
    return (df.groupBy(*keys).agg(sum_or_zero(value).alias(value))
            .orderBy(*[F.asc_nulls_last(k) for k in keys]))


def funding_by_recipient(curated: DataFrame) -> DataFrame:
    """Constant-price totals by year, destination country and status."""
    return _sorted_sum(curated, ["year", "destination_org_country", "status"])


def funding_by_channel(curated: DataFrame) -> DataFrame:
    """Constant-price totals by year, destination type, NGO type and status."""
    return _sorted_sum(curated, ["year", "destination_orgtype", "destination_ngotype", "status"])


def funding_by_sector(curated: DataFrame) -> DataFrame:
    """Constant-price funding to response plans by reported global cluster."""
    sector = F.when(contains_text("dest_global_cluster", ";"), F.lit("Multiple sectors specified")).otherwise(
        F.col("dest_global_cluster"))
    plans = curated.filter(~is_blank("dest_plan_id")).withColumn("sector", sector)
    return _sorted_sum(plans, ["year", "sector", "status"])
