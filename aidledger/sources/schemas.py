"""Declared schemas of the input tables, as Spark DDL strings.

Reading with a declared schema keeps jobs independent of per-file inference,
lets the Parquet reader prune columns and push filters down, and fails early
when a landed file drifts from what the rules expect.
"""

from __future__ import annotations

_ATTACHMENT = (
    "struct<type:string,has_disaggregated_data:boolean,description:string,source:string,"
    "totals:array<struct<name:string,type:string,value:string>>,"
    "categories:array<struct<name:string,label:string,metrics:array<struct<name:string,type:string>>>>,"
    "locations:array<struct<id:bigint,name:string>>,"
    "data_matrix:array<array<string>>>"
)

MACRO_YEARS = tuple(range(1995, 2029))
POPULATION_YEARS = tuple(range(1950, 2051, 5))

SCHEMAS: dict[str, str] = {
    "flow_records": (
        "id bigint, query_year int, row_ordinal bigint, amount_usd double, original_currency string, "
        "boundary string, on_boundary string, status string, flow_date date, new_money boolean, "
        "description string, "
        "report_details array<struct<organization:string,reporter_type:string,source_type:string,channel:string>>, "
        "source_org_id string, source_org_name string, source_org_type string, source_location_id string, "
        "source_cluster string, source_global_cluster_id string, source_global_cluster string, "
        "source_plan_id string, dest_org_id string, dest_org_name string, dest_org_type string, "
        "dest_org_subtype string, dest_location_id string, dest_location_name string, "
        "dest_usage_year string, dest_cluster string, dest_global_cluster_id string, "
        "dest_global_cluster string, dest_plan_id string, dest_plan_name string, "
        "dest_emergency_name string, updated_at timestamp_ntz"
    ),
    "organisations": (
        "org_id bigint, org_name string, categories array<struct<name:string>>, "
        "locations array<struct<id:bigint,name:string>>"
    ),
    "org_coding": (
        "org_id bigint, side string, org_type string, private_money string, ngo_type string, "
        "delivery_channel string"
    ),
    "countries": (
        "iso3 string, iso2 string, country_name string, name_fts string, name_oecd string, "
        "name_un string, name_fr string, location_id bigint, dac_member int"
    ),
    "code_lists": "list_name string, code string, parent_code string, label string",
    "macro_releases": (
        "release_date date, iso string, country string, subject_code string, "
        + ", ".join(f"y{y} string" for y in MACRO_YEARS)
    ),
    "oecd_cube": (
        "cube string, donor_code bigint, donor string, recipient_code bigint, recipient string, "
        "aid_type_code bigint, aid_type string, fund_flows string, amount_type string, "
        "flow_type string, channel_code bigint, channel string, sector_code bigint, year int, "
        "value double, price_base_year int"
    ),
    "exchange_rates": "source string, country_key string, year int, rate double",
    "pooled_fund": "kind string, year int, name string, amount_usd double, paid_date date",
    "plan_documents": (
        f"plan_id bigint, plan_name string, plan_year int, attachments array<{_ATTACHMENT}>, "
        f"governing_entities array<struct<name:string,cluster_number:int,attachments:array<{_ATTACHMENT}>>>"
    ),
    "population_areas": (
        "iso3 string, country_name string, area string, "
        + ", ".join(f"data_{y} double" for y in POPULATION_YEARS)
    ),
    "risk_scores": (
        "workflow_id bigint, workflow_name string, workflow_date date, iso3 string, "
        "indicator_id string, score double"
    ),
    "pages": "page_id bigint, url string, html string",
}
