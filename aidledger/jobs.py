"""Every job as a function of ``(spark, root)``.

``root`` is the folder holding the landed input tables
(``<root>/<table>.parquet``). Each function reads what it needs with the
declared schemas and returns the result DataFrame, so the caller chooses the
sink (``.write``, ``.toPandas()``, a ``noop`` benchmark). Small tables that a job
reuses are computed and checkpointed at once, everything else when the result is used.
Jobs that keep a store (the yearly ledger, activity records, the stream-fed
ledger) put it in a fresh folder under the session's ``spark.checkpoint.dir``
unless a folder is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aidledger.params import Params
from aidledger.plans import aid, comparisons, context_tables, ledger, panels, stores, totals
from aidledger.plans.context import Context
from aidledger.streaming.ledger import as_stream_source


def _job(fn: Callable[[Context], DataFrame]) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, root: str, params: Params = Params()) -> DataFrame:
        return fn(Context(spark, root, params))

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# Deflators and exchange rates
select_vintage = _job(panels.select_vintage)
macro_long_series = _job(panels.macro_long_series)
constant_price_gdp = _job(panels.constant_price_gdp)
implicit_deflator = _job(panels.implicit_deflator)
official_deflators = _job(panels.official_deflators)
composite_deflator = _job(panels.composite_deflator)
extrapolate_deflators = _job(panels.extrapolate_deflators)
build_deflators = _job(panels.build_deflators)
audit_deflators = _job(panels.audit_deflators)
deflator_gap_report = _job(panels.deflator_gap_report)
deflators_by_donor_name = _job(panels.deflators_by_donor_name)
build_exchange_rates = _job(panels.build_exchange_rates)

# Flow ledger
curate_flows = _job(ledger.curate_flows)
dedupe_boundary_flows = _job(ledger.dedupe_boundary_flows)
split_multi_year = _job(ledger.split_multi_year)
resolve_destination = _job(ledger.resolve_destination)
build_organisations = _job(ledger.build_organisations)
attribute_source = _job(ledger.attribute_source)
classify_organisations = _job(ledger.classify_organisations)
classify_ngo = _job(ledger.classify_ngo)
assign_channel = _job(ledger.assign_channel)
harmonise_clusters = _job(ledger.harmonise_clusters)
flag_domestic = _job(ledger.flag_domestic)
flag_new_money = _job(ledger.flag_new_money)
flag_keyword = _job(ledger.flag_keyword)
deflate_flows = _job(ledger.deflate_flows)
mirror_internal_flows = _job(ledger.mirror_internal_flows)
funding_by_recipient = _job(ledger.funding_by_recipient)
funding_by_channel = _job(ledger.funding_by_channel)
funding_by_sector = _job(ledger.funding_by_sector)

# Assistance by donor and by recipient
cube_metadata = _job(aid.cube_metadata)
advance_estimates = _job(aid.advance_estimates)
bilateral_aid = _job(aid.bilateral_aid)
humanitarian_share = _job(aid.humanitarian_share)
impute_multilateral = _job(aid.impute_multilateral)
impute_other_channels = _job(aid.impute_other_channels)
nowcast_un = _job(aid.nowcast_un)
nowcast_ida = _job(aid.nowcast_ida)
extend_other_channels = _job(aid.extend_other_channels)
impute_eu = _job(aid.impute_eu)
donor_assistance = _job(aid.donor_assistance)
donor_assistance_summed = _job(aid.donor_assistance_summed)
recipient_base_aid = _job(aid.recipient_base_aid)
pooled_fund_allocations = _job(aid.pooled_fund_allocations)
allocate_core_funding = _job(aid.allocate_core_funding)
recipient_assistance = _job(aid.recipient_assistance)

# Reconciled government totals
restate_accounting_year = _job(totals.restate_accounting_year)
flag_eligibility = _job(totals.flag_eligibility)
reported_donor_flows = _job(totals.reported_donor_flows)
allocate_eu_flows = _job(totals.allocate_eu_flows)
reconcile_latest_year = _job(totals.reconcile_latest_year)
choose_eu_source = _job(totals.choose_eu_source)
add_pooled_contributions = _job(totals.add_pooled_contributions)
member_donor_totals = _job(totals.member_donor_totals)
other_donor_totals = _job(totals.other_donor_totals)
government_assistance = _job(totals.government_assistance)
annual_assistance = _job(totals.annual_assistance)

# Needs and context
caseload_totals = _job(context_tables.caseload_totals)
caseload_matrix = _job(context_tables.caseload_matrix)
plan_caseloads = _job(context_tables.plan_caseloads)
population_by_area = _job(context_tables.population_by_area)
risk_scores_by_year = _job(context_tables.risk_scores_by_year)
extract_page_links = _job(stores.extract_page_links)

# Comparisons between tables
exchange_rate_gaps = _job(comparisons.exchange_rate_gaps)
ledger_by_donor_year = _job(comparisons.ledger_by_donor_year)
match_donor_names = _job(comparisons.match_donor_names)
compare_donor_sources = _job(comparisons.compare_donor_sources)
plan_funding_per_person = _job(comparisons.plan_funding_per_person)
recipient_profile = _job(comparisons.recipient_profile)
funding_revisions = _job(comparisons.funding_revisions)
check_activity_totals = _job(comparisons.check_activity_totals)
tabulate_aid_by_year = _job(comparisons.tabulate_aid_by_year)


# Stores
def refresh_flow_partitions(spark: SparkSession, root: str, params: Params = Params(),
                            store: str | None = None) -> DataFrame:
    """Bring a yearly ledger store up to date (a fresh store unless one is given)."""
    store = store or stores.scratch_folder(spark, "ledger-store")
    return stores.refresh_flow_partitions(Context(spark, root, params), store)


def refresh_activity_records(spark: SparkSession, root: str, params: Params = Params(),
                             store: str | None = None) -> DataFrame:
    """Store yearly activity records, writing only the years not stored yet."""
    store = store or stores.scratch_folder(spark, "activity-store")
    return stores.refresh_activity_records(Context(spark, root, params), store)


def audit_flow_listings(spark: SparkSession, root: str, params: Params = Params(),
                        store: str | None = None) -> DataFrame:
    """Count flow records that fail a check, by listing year and finding, and set them aside."""
    store = store or stores.scratch_folder(spark, "failing-listings")
    return stores.audit_flow_listings(Context(spark, root, params), store)


def land_flow_listings(spark: SparkSession, root: str, params: Params = Params(),
                       store: str | None = None) -> DataFrame:
    """Land flow records as CSV by listing year and read them back as one table."""
    store = store or stores.scratch_folder(spark, "landed-listings")
    return stores.land_flow_listings(Context(spark, root, params), store)


def stream_flow_updates(spark: SparkSession, root: str, params: Params = Params(),
                        work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream-fed ledger over the flow records under ``root`` and return the ledger."""
    ctx = Context(spark, root, params)
    work_dir = work_dir or stores.scratch_folder(spark, "ledger-stream")
    source = as_stream_source(f"{root.rstrip('/')}/flow_records.parquet")
    ledger_df = stores.stream_flow_updates(ctx, source, work_dir, max_files_per_trigger)
    return stores.stream_columns(ledger_df)
