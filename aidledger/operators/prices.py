"""Deflators and exchange rates.

A deflator panel (iso x year) converts current-price money into constant
prices of a base year. It is built from a macro release (GDP in current
prices and real growth), overridden by official donor deflators where those
exist, completed with proxies for small territories and extrapolated at both
ends from average GDP price growth. The panel is small (countries x years),
so every consumer broadcasts it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidledger.functions.columns import parse_number, recode, safe_divide
from aidledger.operators.relational import fixed_broadcast, keep_small, override_by_key, unpivot_columns
from aidledger.params import Params

CURRENT_GDP_SUBJECT = {"USD": "NGDPD", "LCU": "NGDP", "PPP": "PPPGDP"}
GROWTH_SUBJECT = "NGDP_RPCH"


def vintage_target(as_of: dt.date) -> dt.date:
    """First day of the month whose macro release is in force at ``as_of``.

    April's release applies from April to October, October's from November to
    March of the next year.
    """
    if 4 <= as_of.month <= 10:
        return dt.date(as_of.year, 4, 1)
    if as_of.month >= 11:
        return dt.date(as_of.year, 10, 1)
    return dt.date(as_of.year - 1, 10, 1)


def select_vintage(macro: DataFrame, as_of: dt.date) -> DataFrame:
    """The release in force at ``as_of``: one row (release_date, rows).

    The newest release whose month is at or before the target month; no row
    when ``as_of`` precedes every release.
    """
    target = vintage_target(as_of)
    per_release = (macro.filter(F.trunc("release_date", "month") <= F.lit(target))
                   .groupBy("release_date").agg(F.count(F.lit(1)).alias("rows")))
    newest = per_release.agg(F.max("release_date").alias("release_date"))
    return per_release.join(fixed_broadcast(newest), "release_date", "left_semi")


def chosen_release(macro: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of the release in force at ``as_of``, with ``WBG`` read as ``PSE``."""
    chosen = select_vintage(macro, as_of).select("release_date")
    return (macro.join(fixed_broadcast(chosen), "release_date", "left_semi")
            .withColumn("iso", F.when(F.col("iso") == "WBG", F.lit("PSE")).otherwise(F.col("iso"))))


def macro_long_series(release: DataFrame) -> DataFrame:
    """Wide release -> (iso, subject_code, year, value), missing cells kept."""
    long = unpivot_columns(release, ["iso", "subject_code"], r"y(\d{4})", "year", "cell")
    return long.select("iso", "subject_code", "year", parse_number("cell").alias("value"))


def constant_price_gdp(long: DataFrame, base_year: int, currency: str = "USD") -> DataFrame:
    """Current and constant base-year GDP per (iso, year).

    Real growth is chained into a cumulative index (a missing rate counts as no
    growth), masked where a year and the next both lack a rate, rebased to the
    base year and scaled by base-year current GDP.
    """
    cur = (long.filter(F.col("subject_code") == CURRENT_GDP_SUBJECT[currency])
           .select("iso", "year", F.col("value").alias("gdp_cur")))
    growth = (long.filter(F.col("subject_code") == GROWTH_SUBJECT)
              .select("iso", "year", F.col("value").alias("growth")))
    both = growth.join(cur, ["iso", "year"], "inner")
    w = Window.partitionBy("iso").orderBy("year")
    factor = 1 + F.coalesce(F.col("growth"), F.lit(0.0)) / 100
    chained = F.product(factor).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    masked = F.when(F.col("growth").isNull() & F.lead("growth").over(w).isNull(),
                    F.lit(None).cast("double")).otherwise(chained)
    g = Window.partitionBy("iso")
    out = (both.withColumn("_c", masked)
           .withColumn("_c_base", F.max(F.when(F.col("year") == base_year, F.col("_c"))).over(g))
           .withColumn("_cur_base", F.max(F.when(F.col("year") == base_year, F.col("gdp_cur"))).over(g)))
    return out.select("iso", "year", "gdp_cur",
                      (safe_divide("_c", "_c_base") * F.col("_cur_base")).alias("gdp_con"))


def implicit_deflator(gdp: DataFrame) -> DataFrame:
    """gdp_cur / gdp_con per (iso, year), source ``WEO``."""
    return gdp.select("iso", "year", safe_divide("gdp_cur", "gdp_con").alias("gdp_defl"),
                      F.lit("WEO").alias("source"))


def official_deflators(cube: DataFrame, release: DataFrame, base_year: int,
                       currency: str = "USD") -> DataFrame:
    """Official donor deflators: newest series per donor, rebased, with iso codes."""
    d = (cube.filter(F.col("cube") == "DEFLATORS")
         .groupBy("donor", "year", "price_base_year").agg(F.max("value").alias("value")))
    g = Window.partitionBy("donor")
    d = (d.withColumn("_newest", F.max("price_base_year").over(g))
         .filter(F.col("price_base_year") == F.col("_newest"))
         .withColumn("_base", F.max(F.when(F.col("year") == base_year, F.col("value"))).over(g)))
    names = release.groupBy(F.col("country").alias("donor")).agg(F.min("iso").alias("iso"))
    d = d.join(fixed_broadcast(names), "donor", "left")
    iso = (F.when(F.col("donor") == "Total DAC", F.lit("DAC"))
           .when(F.col("donor") == "EU Institutions", F.lit("EUI"))
           .otherwise(F.col("iso")))
    out = d.select("donor", "year", iso.alias("iso"), safe_divide("value", "_base").alias("gdp_defl"),
                   F.lit("OECD").alias("source"))
    if currency != "USD":
        out = out.filter(F.col("iso").isin("DAC", "USA"))
    return out


def composite_deflator(gdp: DataFrame, official: DataFrame) -> DataFrame:
    """Committee aggregate from member GDP for years without an official value."""
    members = official.filter(F.col("iso").isNotNull()).select("iso").distinct()
    official_years = (official.filter((F.col("iso") == "DAC") & F.col("gdp_defl").isNotNull())
                      .select("year").distinct())
    years = gdp.select("year").distinct().join(official_years, "year", "left_anti")
    sums = (gdp.join(fixed_broadcast(members), "iso", "left_semi")
            .groupBy("year")
            .agg(F.coalesce(F.sum("gdp_cur"), F.lit(0.0)).alias("_cur"), F.sum("gdp_con").alias("_con")))
    return (years.join(sums, "year", "left")
            .select(F.lit("DAC").alias("iso"), "year", safe_divide("_cur", "_con").alias("gdp_defl"),
                    F.lit("WEO").alias("source")))


def apply_proxies(panel: DataFrame, proxies: dict[str, str]) -> DataFrame:
    """Replace each target's series by a copy of its proxy's whole series."""
    spark = panel.sparkSession
    pairs = spark.createDataFrame(list(proxies.items()), "target string, proxy string")
    kept = panel.filter(~F.col("iso").isin(list(proxies)))
    copies = (panel.join(fixed_broadcast(pairs), F.col("iso") == F.col("proxy"))
              .withColumn("iso", F.col("target")).drop("target", "proxy"))
    return kept.unionByName(copies)


def gdp_price_growth(gdp: DataFrame) -> DataFrame:
    """Per iso, r = average growth of current GDP over that of constant GDP."""
    def avg_growth(c: str):
        obs = F.col(c).isNotNull()
        y = F.when(obs, F.col("year"))
        first_y, last_y = F.min(y), F.max(y)
        first_v = F.min_by(F.when(obs, F.col(c)), y)
        last_v = F.max_by(F.when(obs, F.col(c)), y)
        span = last_y - first_y
        ratio = F.try_divide(last_v, first_v)
        return F.when(span == 0, F.lit(1.0)).otherwise(
            F.when(ratio > 0, F.pow(ratio, F.lit(1.0) / span)))

    return (gdp.groupBy("iso")
            .agg(avg_growth("gdp_cur").alias("_a"), avg_growth("gdp_con").alias("_b"))
            .select("iso", safe_divide("_a", "_b").alias("_r")))


def extrapolate_deflators(panel: DataFrame, gdp: DataFrame) -> DataFrame:
    """Fill nulls before the first and after the last observed deflator.

    k years after the last value: last x r^k; k years before the first:
    first / r^k, with r from ``gdp_price_growth``. Interior gaps stay null and
    no rows are added; filled rows get ``_est`` appended to their source.
    """
    g = Window.partitionBy("iso")
    obs = F.col("gdp_defl").isNotNull()
    y = F.when(obs, F.col("year"))
    p = (panel
         .withColumn("_any_null", F.max(F.col("gdp_defl").isNull().cast("int")).over(g))
         .withColumn("_fy", F.min(y).over(g))
         .withColumn("_ly", F.max(y).over(g))
         .withColumn("_fv", F.min_by(F.when(obs, F.col("gdp_defl")), y).over(g))
         .withColumn("_lv", F.max_by(F.when(obs, F.col("gdp_defl")), y).over(g)))
    p = p.join(fixed_broadcast(gdp_price_growth(gdp)), "iso", "left")
    eligible = (F.col("_any_null") == 1) & F.col("gdp_defl").isNull() & F.col("_fy").isNotNull() & \
        F.col("_r").isNotNull()
    after = eligible & (F.col("year") > F.col("_ly"))
    before = eligible & (F.col("year") < F.col("_fy"))
    est = (F.when(after, F.col("_lv") * F.pow(F.col("_r"), F.col("year") - F.col("_ly")))
           .when(before, F.try_divide(F.col("_fv"), F.pow(F.col("_r"), F.col("_fy") - F.col("year")))))
    filled = after | before
    return (p.select(*[c for c in panel.columns if c not in ("gdp_defl", "source")],
                     F.when(filled, est).otherwise(F.col("gdp_defl")).alias("gdp_defl"),
                     F.when(filled, F.concat(F.col("source"), F.lit("_est"))).otherwise(F.col("source"))
                     .alias("source"))
            .select(*panel.columns))


def deflator_gaps(panel: DataFrame) -> DataFrame:
    """Per iso with a null deflator: observed span and counts of null rows by position."""
    obs = F.col("gdp_defl").isNotNull()
    y = F.when(obs, F.col("year"))
    g = Window.partitionBy("iso")
    p = panel.withColumn("_fy", F.min(y).over(g)).withColumn("_ly", F.max(y).over(g))
    miss = F.col("gdp_defl").isNull()
    lead_c = miss & (F.col("_fy").isNull() | (F.col("year") < F.col("_fy")))
    trail_c = miss & (F.col("year") > F.col("_ly"))
    inner_c = miss & (F.col("year") > F.col("_fy")) & (F.col("year") < F.col("_ly"))
    return (p.groupBy("iso")
            .agg(F.first("_fy").alias("first_year"), F.first("_ly").alias("last_year"),
                 F.count(F.when(lead_c, 1)).alias("leading"),
                 F.count(F.when(trail_c, 1)).alias("trailing"),
                 F.count(F.when(inner_c, 1)).alias("interior"),
                 F.count(F.when(miss, 1)).alias("_nulls"))
            .filter(F.col("_nulls") > 0).drop("_nulls"))


class DeflatorBuild:
    """All intermediate tables of one deflator build, shared by the jobs."""

    def __init__(self, macro: DataFrame, cube: DataFrame, params: Params = Params(),
                 base_year: int | None = None, currency: str | None = None):
        self.base_year = params.base_year if base_year is None else base_year
        self.currency = params.currency if currency is None else currency
        self.params = params
        self.release = keep_small(chosen_release(macro, params.as_of))
        self.long = macro_long_series(self.release)
        self.gdp = keep_small(constant_price_gdp(self.long, self.base_year, self.currency))
        self.implicit = implicit_deflator(self.gdp)
        self.official = keep_small(official_deflators(cube, self.release, self.base_year, self.currency))
        self.composite = composite_deflator(self.gdp, self.official)
        official_rows = (self.official.filter(F.col("iso").isNotNull() & F.col("gdp_defl").isNotNull())
                         .select("iso", "year", "gdp_defl", "source"))
        merged = override_by_key(self.implicit.unionByName(self.composite), official_rows, ["iso", "year"])
        self.before_extrapolation = apply_proxies(merged, params.proxies)
        ver = self.release.select(F.date_format(F.max("release_date"), "MMMyyyy").alias("ver"))
        panel = (extrapolate_deflators(self.before_extrapolation, self.gdp)
                 if params.approximate_missing else self.before_extrapolation)
        self.panel = keep_small(panel.crossJoin(fixed_broadcast(ver))
                                .select("iso", "year", F.lit(self.base_year).alias("base_year"),
                                        F.lit(self.currency).alias("currency"), "source", "ver", "gdp_defl"))

    def audit(self) -> DataFrame:
        """Coverage findings: unmatched donor names and a base year without an official value."""
        unmatched = (self.official.filter(F.col("iso").isNull()).select("donor").distinct()
                     .select(F.lit("unmatched_donor").alias("finding"), F.col("donor").alias("subject")))
        has_base = (self.official.filter((F.col("year") == self.base_year) & F.col("gdp_defl").isNotNull())
                    .agg(F.count(F.lit(1)).alias("n")))
        no_base = (has_base.filter(F.col("n") == 0)
                   .select(F.lit("no_base_year").alias("finding"), F.lit(None).cast("string").alias("subject")))
        return unmatched.unionByName(no_base)


def build_deflators(macro: DataFrame, cube: DataFrame, params: Params = Params(),
                    base_year: int | None = None, currency: str | None = None) -> DataFrame:
    """Deflator panel (iso, year, base_year, currency, source, ver, gdp_defl)."""
    return DeflatorBuild(macro, cube, params, base_year, currency).panel


def deflators_by_donor_name(panel: DataFrame, countries: DataFrame, fixes: dict[str, str]) -> DataFrame:
    """The deflator panel keyed also by the aid cubes' donor name."""
    names = countries.select(F.col("iso3").alias("iso"), "name_oecd").distinct()
    return (panel.join(fixed_broadcast(names), "iso", "left")
            .select("iso", "year", recode("name_oecd", fixes).alias("donor_name"), "gdp_defl"))


def build_exchange_rates(rates: DataFrame, countries: DataFrame, params: Params = Params()) -> DataFrame:
    """Best rate per country and year: OECD first, then World Bank, then IMF."""
    spark = rates.sparkSession
    c = countries.select("iso3", "iso2", "name_oecd").distinct()
    grid_iso = c.select("iso3").unionByName(spark.createDataFrame([("EUI",)], "iso3 string")).distinct()
    grid_years = spark.createDataFrame([(y,) for y in params.rate_years], "year int")
    grid = grid_iso.crossJoin(fixed_broadcast(grid_years))

    overrides = spark.createDataFrame(list(params.rate_key_overrides.items()), "country_key string, _ov string")
    oecd = (rates.filter((F.col("source") == "OECD") & F.col("rate").isNotNull() & (F.col("rate") != 0))
            .join(fixed_broadcast(c.select(F.col("name_oecd").alias("country_key"), F.col("iso3").alias("_m"))),
                  "country_key", "left")
            .join(fixed_broadcast(overrides), "country_key", "left")
            .select(F.coalesce("_ov", "_m").alias("iso3"), "year", "rate", F.lit(1).alias("_rank")))
    wb = (rates.filter((F.col("source") == "WB") & F.col("rate").isNotNull())
          .select(F.col("country_key").alias("iso3"), "year", "rate", F.lit(2).alias("_rank")))
    imf = (rates.filter((F.col("source") == "IMF") & F.col("rate").isNotNull())
           .join(fixed_broadcast(c.select(F.col("iso2").alias("country_key"), "iso3")), "country_key", "inner")
           .select("iso3", "year", "rate", F.lit(3).alias("_rank")))
    cand = oecd.unionByName(wb).unionByName(imf).filter(F.col("iso3").isNotNull())
    best = (cand.groupBy("iso3", "year")
            .agg(F.min_by("rate", F.struct("_rank", "rate")).alias("rate")))
    return grid.join(best, ["iso3", "year"], "left").select("iso3", "year", "rate")
