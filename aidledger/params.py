"""Parameters of the accounting rules.

Dates are passed in and never read from the clock, so a job run twice over the
same inputs gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Donor-country proxies for small territories: target iso3 -> iso3 whose whole
# deflator series it copies.
DEFAULT_PROXIES: dict[str, str] = {
    "AIA": "GBR", "MSR": "GBR", "SHN": "GBR",
    "COK": "NZL", "NIU": "NZL", "TKL": "NZL",
    "WLF": "FRA",
    "CUB": "DAC", "PRK": "DAC", "SYR": "DAC",
}

# Organisation ids of EU institutions in the flow registry, whose money is
# attributed to the EU rather than to the committee aggregate.
DEFAULT_EU_IDS: tuple[str, ...] = ("41", "42", "43", "44")

# Delivery channel by the whole reported destination organisation type.
DEFAULT_CHANNEL_MAP: dict[str, str] = {
    "NGO": "NGOs and CSOs",
    "UN agency": "UN Multi",
    "Pooled fund": "UN Multi",
    "Government": "Public Sector",
    "Inter-governmental": "Public Sector",
    "Red Cross/Red Crescent": "RCRC",
    "Private organization/foundation": "Other",
    "Other": "Other",
    "Financial institution": "Other multi",
    "Uncategorized": "Uncategorized",
    "Multi-channel": "Multi-channel",
}

# Recipient spellings of the pooled emergency fund's allocation list, mapped to
# the aid cubes' spellings.
DEFAULT_ALLOCATION_RENAMES: dict[str, str] = {
    "Republic of Congo": "Congo",
    "Republic of the Sudan": "Sudan",
    "China": "China (People's Republic of)",
    "Islamic Republic of Iran": "Iran",
    "occupied Palestinian territory": "West Bank and Gaza Strip",
    "Cote d'Ivoire": "Côte d'Ivoire",
    "United Republic of Tanzania": "Tanzania",
    "Swaziland": "Eswatini",
}

# Donor spellings of the pooled emergency fund's contribution list, mapped to
# the aid cubes' donor names; sub-national donors fold into their country.
DEFAULT_CONTRIBUTION_RENAMES: dict[str, str] = {
    "Slovakia": "Slovak Republic",
    "United States of America": "United States",
    "Russian Federation": "Russia",
    "Hyogo Prefecture (Japan)": "Japan",
    "Belgian Government of Flanders": "Belgium",
    "State of South Australia": "Australia",
    "Catalan Agency for Development Cooperation": "Spain",
}

# Statistical donor names that differ from the country table's OECD spelling.
DEFAULT_DONOR_NAME_FIXES: dict[str, str] = {
    "Russian Federation": "Russia",
    "Slovakia": "Slovak Republic",
}

# Donor names of the flow registry whose official name the country crosswalk doesn't give.
DEFAULT_DONOR_RENAMES: dict[str, str] = {
    "Slovakia": "Slovak Republic",
    "Korea, Republic of": "Korea",
    "European Commission": "EU Institutions",
}

# OECD exchange-rate keys that are not country names of the crosswalk.
DEFAULT_RATE_KEY_OVERRIDES: dict[str, str] = {
    "Euro area (19 countries)": "EUI",
    "Hong Kong, China": "HKG",
    "Russia": "RUS",
    "Slovak Republic": "SVK",
}

# Donor names whose iso3 is not found through the flow-registry country name.
DEFAULT_GOVERNMENT_ISO_OVERRIDES: dict[str, str] = {
    "EU Institutions": "EUI",
    "Korea": "KOR",
    "Slovak Republic": "SVK",
    "Hong Kong": "HKG",
    "Virgin Islands, British": "VGB",
    "Serbia and Montenegro (until 2006-2009)": "SCG",
}


@dataclass(frozen=True)
class Params:
    """All tunable inputs of the pipelines, with the published defaults."""

    base_year: int = 2021
    # Price base year of the aid cubes; donor and reconciliation jobs deflate
    # with a panel built at this year.
    cube_base_year: int = 2021
    currency: str = "USD"
    as_of: dt.date = dt.date(2024, 6, 15)
    approximate_missing: bool = True
    years: tuple[int, ...] = tuple(range(2000, 2024))
    mirror: bool = True
    proxies: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_PROXIES))
    eu_ids: tuple[str, ...] = DEFAULT_EU_IDS
    channel_map: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CHANNEL_MAP))
    keyword: str = "covid"
    keyword_columns: tuple[str, ...] = ("dest_cluster", "dest_cluster", "dest_plan_name", "dest_emergency_name")
    pooled_fund_name: str = "Central Emergency Response Fund"
    allocation_years: tuple[int, ...] = tuple(range(2010, 2018))
    allocation_renames: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_ALLOCATION_RENAMES))
    contribution_renames: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CONTRIBUTION_RENAMES))
    donor_name_fixes: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_DONOR_NAME_FIXES))
    rate_key_overrides: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_RATE_KEY_OVERRIDES))
    rate_years: tuple[int, ...] = tuple(range(2000, 2022))
    government_iso_overrides: dict[str, str] = field(
        default_factory=lambda: dict(DEFAULT_GOVERNMENT_ISO_OVERRIDES))
    recipient_years: tuple[int, ...] = tuple(range(2000, 2023))
    aid_table_years: tuple[int, ...] = tuple(range(2000, 2023))
    donor_renames: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_DONOR_RENAMES))
    # Funding reports are compared with what was known at this time.
    revised_since: dt.datetime = dt.datetime(2023, 1, 1)
    risk_indicator: str = "INFORM"
    risk_workflow_patterns: tuple[str, ...] = ("INFORM Risk", "INFORM GRI")
    # A dimension with at most this many rows is broadcast to the fact side;
    # above it the join falls back to a shuffle join with skew splitting.
    broadcast_row_limit: int = 500_000
