"""Shared inputs of the jobs that run over one folder of landed tables.

A :class:`Context` reads each table once (declared schema, lazily) and builds
each shared intermediate once, so a job that needs the deflator panel, the
organisation dimensions and the curated ledger in several branches plans them
from the same DataFrames, and Spark can reuse their exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.operators import flows as fl
from aidledger.operators.prices import DeflatorBuild, deflators_by_donor_name
from aidledger.operators.relational import keep_small
from aidledger.params import Params
from aidledger.session import ensure_checkpoint_dir
from aidledger.sources.tables import Tables


class Context:
    """Tables under ``root`` plus the intermediates derived from them."""

    def __init__(self, spark: SparkSession, root: str, params: Params = Params()):
        self.spark = spark
        self.root = root
        self.params = params
        self.t = Tables(spark, root)
        ensure_checkpoint_dir(spark)

    # -- prices ---------------------------------------------------------
    @cached_property
    def deflator_build(self) -> DeflatorBuild:
        return DeflatorBuild(self.t.macro_releases, self.t.oecd_cube, self.params)

    @property
    def deflators(self) -> DataFrame:
        return self.deflator_build.panel

    @cached_property
    def cube_deflator_build(self) -> DeflatorBuild:
        """Deflators at the aid cubes' price base year (the ledger's build when they agree)."""
        if self.params.cube_base_year == self.params.base_year:
            return self.deflator_build
        return DeflatorBuild(self.t.macro_releases, self.t.oecd_cube, self.params,
                             base_year=self.params.cube_base_year)

    @cached_property
    def donor_deflators(self) -> DataFrame:
        return keep_small(deflators_by_donor_name(self.cube_deflator_build.panel, self.t.countries,
                                                  self.params.donor_name_fixes))

    # -- flow dimensions --------------------------------------------------
    @cached_property
    def source_dim(self) -> DataFrame:
        return fl.source_dimension(self.t.organisations, self.t.countries, self.t.org_coding)

    @cached_property
    def dest_dim(self) -> DataFrame:
        return fl.destination_dimension(self.t.org_coding)

    @cached_property
    def clusters(self) -> DataFrame:
        return fl.cluster_mapping(self.t.code_lists)

    def enrich(self, flows: DataFrame) -> DataFrame:
        return fl.enrich_flows(flows, self.t.countries, self.source_dim, self.dest_dim, self.clusters,
                               self.params)

    @cached_property
    def curated(self) -> DataFrame:
        return self.curate(self.t.flow_records)

    def curate(self, raw: DataFrame) -> DataFrame:
        return fl.curate_flows(raw, self.t.countries, self.source_dim, self.dest_dim, self.clusters,
                               self.deflators, self.params)

    # -- aid cubes --------------------------------------------------------
    def cube(self, name: str) -> DataFrame:
        return self.t.oecd_cube.filter(F.col("cube") == name)
