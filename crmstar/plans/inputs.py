"""The shared inputs of the deal jobs, each computed at most once per run.

`DealInputs` wraps one folder of input tables. Small lookups derived from the
extract (each batch's first delivery, the dimension members) are materialised
and counted the first time a job asks for them, so every later join knows
whether it may broadcast them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from crmstar.operators.dimensions import (
    DELIVERY_MARKER,
    candidates_from_spellings,
    delivery_spellings,
    labels_from_candidates,
    upsert_dimensions,
)
from crmstar.operators.materialize import SizedTable, cut_lineage
from crmstar.sources.tables import first_deliveries, read_deal_extract, read_input, read_members


class DealInputs:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def extract(self) -> DataFrame:
        """Every deal_extract row, every delivery."""
        return read_deal_extract(self.spark, self.tables_dir)

    @cached_property
    def members(self) -> DataFrame:
        """Dimension members already in the warehouse."""
        # Read once and written out: every plan then scans a few dozen stored
        # rows instead of repeating the de-duplication.
        return cut_lineage(read_members(self.spark, self.tables_dir))

    @cached_property
    def batch_log(self) -> DataFrame:
        """Earlier load attempts; repeated copies of an attempt count once."""
        return read_input(self.spark, self.tables_dir, "batch_log").distinct()

    @cached_property
    def feed_text(self) -> DataFrame:
        return read_input(self.spark, self.tables_dir, "deal_feed_text")

    @cached_property
    def spellings(self) -> DataFrame:
        """Label spellings per delivery and dimension, with row counts, materialised (one pass)."""
        return cut_lineage(delivery_spellings(self.extract))

    @cached_property
    def deliveries(self) -> SizedTable:
        """Earliest (batch_id, load_dts) of each batch, materialised.

        Taken from the spellings table, in which every delivery appears.
        """
        return SizedTable.of(first_deliveries(self.spellings.select("batch_id", "load_dts")))

    @property
    def rows(self) -> DataFrame:
        """Deal rows: each batch's earliest delivery, repeated lines kept."""
        return self.extract.join(self.deliveries.for_join(), ["batch_id", "load_dts"], "left_semi")

    @cached_property
    def candidates(self) -> DataFrame:
        """Every member the deal rows carry, described by its first batch, materialised.

        Computed from the spellings of each batch's first delivery, so no
        further pass over the extract is needed.
        """
        first = self.spellings.join(self.deliveries.for_join(), ["batch_id", "load_dts"], "left_semi")
        spelled = first.where(F.col("dimension") != DELIVERY_MARKER).drop("load_dts")
        return cut_lineage(candidates_from_spellings(spelled))

    @cached_property
    def labels(self) -> SizedTable:
        """Spelling and sequence of every member the deal rows use, materialised."""
        return SizedTable.of(labels_from_candidates(self.candidates, self.members))

    @cached_property
    def dimensions(self) -> SizedTable:
        """All seven dimensions with ids after the upsert, materialised."""
        return SizedTable.of(upsert_dimensions(self.rows, self.members, candidates=self.candidates))
