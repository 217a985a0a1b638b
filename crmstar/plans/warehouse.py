"""The warehouse: declared tables, the rules they keep, and what has been committed to them.

`TABLES` declares one staging table, seven dimensions and three facts with their
typed columns, required columns, keys and references. Loads write these tables and no
others, and the checks are generated from the declaration.

Under the root each table has a folder, in it one folder per run (`run=<id>`). A run's
batches share its files, so their number follows the amount of data, not the number of
batches. `_commits` says which runs count (see `commit_log`), `load_log` what each commit
did to each batch.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from crmstar.functions.rules import label_key
from crmstar.operators.commit_log import CommitLog, hadoop_path
from crmstar.operators.dimensions import DIMENSIONS, upsert_dimensions
from crmstar.operators.materialize import SizedTable, cut_lineage
from crmstar.sources.tables import DEAL_EXTRACT_SCHEMA

_I, _L, _S, _D, _B, _TS = T.IntegerType(), T.LongType(), T.StringType(), T.DateType(), T.BooleanType(), T.TimestampType()
_MONEY, _PCT = T.DecimalType(18, 2), T.DecimalType(5, 2)


def _dim(id_col: str, label_col: str, ordered: bool = False) -> list[tuple]:
    cols = [(id_col, _I, False, "primary"), (label_col, _S, False, "unique")]
    if ordered:
        cols.append((label_col.replace("_name", "_sequence"), _I, True, ""))
    # The batch whose load added the member; null for members known before the first load.
    return cols + [("first_batch_id", _L, True, "")]


STAGING = "stg_crm_deals_raw"
FACTS = ("fact_deal", "fact_deal_status", "fact_deal_forecast")

# Table name -> [(column, type, nullable, key)]; key holds any of 'primary',
# 'unique' and 'foreign:<table>'. A foreign key points at the table's primary key.
TABLES: dict[str, list[tuple]] = {
    STAGING: [("file_name", _S, True, ""), ("line_no", _L, True, "")]
    + [(f.name, f.dataType, f.name != "load_dts", "") for f in DEAL_EXTRACT_SCHEMA.fields],
    "dim_org_size": _dim("org_size_id", "org_size_label"),
    "dim_owner": _dim("owner_id", "owner_name"),
    "dim_product": _dim("product_id", "product_name"),
    "dim_status": _dim("status_id", "status_name", ordered=True),
    "dim_stage": _dim("stage_id", "stage_name", ordered=True),
    "dim_industry": _dim("industry_id", "industry"),
    "dim_country": _dim("country_id", "country"),
    "fact_deal": [
        ("deal_id", _L, False, "primary"),
        ("source_id", _L, True, ""),
        ("batch_id", _L, True, ""),
        ("org_size_id", _I, False, "foreign:dim_org_size"),
        ("owner_id", _I, False, "foreign:dim_owner"),
        ("product_id", _I, False, "foreign:dim_product"),
        ("stage_id", _I, False, "foreign:dim_stage"),
        ("status_id", _I, True, "foreign:dim_status"),
        ("industry_id", _I, True, "foreign:dim_industry"),
        ("country_id", _I, True, "foreign:dim_country"),
        ("lead_acquisition_date", _D, True, ""),
        ("expected_close_date", _D, True, ""),
        ("actual_close_date", _D, True, ""),
        ("deal_value", _MONEY, True, ""),
        ("probability_pct", _PCT, True, ""),
        ("created_at", _TS, False, ""),
    ],
    "fact_deal_status": [
        ("deal_id", _L, False, "primary foreign:fact_deal"),
        ("source_id", _L, True, ""),
        ("status_id", _I, False, ""),
        ("status_sequence", _I, True, ""),
        ("is_won", _B, False, ""),
        ("is_lost", _B, False, ""),
        ("is_open", _B, False, ""),
        ("batch_id", _L, True, ""),
    ],
    "fact_deal_forecast": [
        ("deal_id", _L, False, "primary foreign:fact_deal"),
        ("source_id", _L, True, ""),
        ("expected_value", _MONEY, True, ""),
        ("risk_level", _S, True, ""),
        ("probability_bucket", _S, True, ""),
        ("is_late", _B, False, ""),
        ("batch_id", _L, True, ""),
    ],
}

CATALOGUE_SCHEMA = "table_name string, position int, column_name string, data_type string, nullable boolean, key string, table_rows bigint"

# What a commit did to a batch. `run_id` names the run folder that holds the batch's rows.
LOG_COUNTS = ("deliveries", "staged_rows", "fact_rows", "status_rows", "forecast_rows", "dropped_rows", "new_members")
LOG_SCHEMA = "batch_id bigint, action string, run_id string, " + ", ".join(f"{c} bigint" for c in LOG_COUNTS)
LOADED, WITHDRAWN = "loaded", "withdrawn"


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, n) for c, t, n, _ in TABLES[table]])


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def dimension_table(members: DataFrame, table: str) -> DataFrame:
    """The members of one dimension, in the columns its table declares."""
    values = {"id": "member_id", "sequence": "sequence", "first_batch_id": "first_batch_id"}
    picked = members.where(F.col("dimension") == table[len("dim_"):])
    if "first_batch_id" not in members.columns:
        picked = picked.withColumn("first_batch_id", F.lit(None))
    source = [values.get(c if c in values else c.rpartition("_")[2], "label") for c, _, _, _ in TABLES[table]]
    return picked.select(*[F.col(s).cast(t).alias(c) for s, (c, t, _, _) in zip(source, TABLES[table])])


def write_table(df: DataFrame, root: str, name: str, by: str | None = None) -> DataFrame:
    """Write df as a new table under root, partitioned by a column if named, and return the stored rows.

    Rebalancing first gives each partition value few files, and splits a value
    that holds a large share of the rows over several tasks.
    """
    path = os.path.join(root, name)
    if by is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(tables: dict[str, DataFrame], root: str, run: str = "") -> None:
    """Write several tables side by side (see write_table), into a run's folder of each if named."""
    with ThreadPoolExecutor(len(tables)) as pool:
        for done in [pool.submit(write_table, df, root, f"{name}/run={run}" if run else name) for name, df in tables.items()]:
            done.result()


def write_dimensions(members: DataFrame, root: str, run: str = "") -> None:
    """Write the members of each dimension to its declared table, in a run's folder if named."""
    write_tables({t: dimension_table(members, t).coalesce(1) for t in TABLES if t.startswith("dim_")}, root, run)


def broken_rows(rows: DataFrame, table: str, parents: dict[str, SizedTable]) -> DataFrame:
    """One row: row_count, and how many of them break a rule declared for the table.

    A row is broken if a required column is null, if another row has the same
    value in a key column (labels match ignoring case and trailing spaces), or if a
    reference points at no row of its parent. `parents` holds the parent tables'
    primary keys. A row that breaks several rules counts once. Only the columns that
    rules name are read; keys are compared by aggregation, so a value that many rows
    share doesn't gather them in one task.
    """
    broken: Column = F.lit(False)
    keys = []
    for column, _, nullable, roles in TABLES[table]:
        if not nullable:
            broken = broken | F.col(column).isNull()
        for role in roles.split():
            kind, _, parent = role.partition(":")
            if kind == "foreign":
                known = parents[parent].df.toDF("parent_key").distinct().withColumn(f"{column}_known", F.lit(True))
                rows = rows.join(parents[parent].for_join(known), F.col(column) == F.col("parent_key"), "left").drop("parent_key")
                broken = broken | (F.col(column).isNotNull() & F.col(f"{column}_known").isNull())
            else:
                keys.append(label_key(column) if kind == "unique" else F.col(column))
    rows = rows.select(broken.alias("broken"), *[k.alias(f"key_{n}") for n, k in enumerate(keys)])
    if not keys:
        return rows.agg(F.count("*").alias("row_count"), F.count_if("broken").alias("broken_rows"))
    for n in range(1, len(keys)):  # second keys exist only in dimensions, which are small
        rows = rows.withColumn("broken", F.col("broken") | (F.count("*").over(Window.partitionBy(f"key_{n}")) > 1))
    values = rows.groupBy("key_0").agg(F.count("*").alias("rows"), F.count_if("broken").alias("broken"))
    wrong = F.when(F.col("rows") > 1, F.col("rows")).otherwise(F.col("broken"))
    zero = F.lit(0).cast("bigint")
    return values.agg(F.coalesce(F.sum("rows"), zero).alias("row_count"), F.coalesce(F.sum(wrong), zero).alias("broken_rows"))


def check_tables(tables: dict[str, DataFrame], parents: dict[str, SizedTable]) -> DataFrame:
    """(table_name, row_count, broken_rows) for each of the given tables."""
    out = None
    for name, rows in tables.items():
        part = broken_rows(rows, name, parents).select(F.lit(name).alias("table_name"), "row_count", "broken_rows")
        out = part if out is None else out.unionByName(part)
    return out


def member_keys(dimensions: DataFrame) -> dict[str, SizedTable]:
    """The primary keys of the seven dimension tables, for checking references to them."""
    sizes = {r[0]: r[1] for r in dimensions.groupBy("dimension").count().collect()}
    return {
        f"dim_{d.name}": SizedTable(dimensions.where(F.col("dimension") == d.name).select("member_id"), sizes.get(d.name, 0))
        for d in DIMENSIONS
    }


@dataclass(frozen=True)
class Warehouse:
    """The declared tables under a root folder, as committed by the runs that share it."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.path("_commits"))

    def declare(self, members: DataFrame | None = None) -> None:
        """Create the tables and store the members known beforehand, unless a run has done so."""
        if self.log.version() > 0:
            return
        for name in (*TABLES, "load_log"):
            fs, path = hadoop_path(self.spark, self.path(name))
            fs.mkdirs(path)
        run = new_run_id()
        if members is not None:
            write_dimensions(members, self.root, run)
        self.log.append(1, "members", run)

    def load_log(self, version: int | None = None) -> DataFrame:
        """What every commit (up to a version, if given) did to its batches, with version and committed_at."""
        entries = self.log.entries().where("kind = 'batches'")
        if version is not None:
            entries = entries.where(F.col("version") <= version)
        rows = self.spark.read.schema(LOG_SCHEMA + ", commit string").parquet(self.path("load_log"))
        return rows.join(F.broadcast(entries.drop("kind")), "commit").drop("commit")  # one entry per run

    def commits(self, version: int | None = None) -> DataFrame:
        """The log row of each batch that the warehouse holds: its last one, unless that withdrew it."""
        log = self.load_log(version)
        last = log.groupBy("batch_id").agg(F.max_by(F.struct(*log.columns), "version").alias("last"))
        return last.select("last.*").where(F.col("action") == LOADED)

    def committed(self) -> DataFrame:
        """Committed batch ids, one row each."""
        return self.commits().select("batch_id")

    def dimensions(self) -> DataFrame:
        """Every committed member: dimension, member_id, label, sequence, is_new and first_batch_id."""
        runs = F.broadcast(self.log.entries().where("kind = 'members'").select(F.col("commit").alias("run")))
        out = None
        for d in DIMENSIONS:
            name = f"dim_{d.name}"
            schema = schema_of(name).add("run", "string")
            stored = self.spark.read.schema(schema).parquet(self.path(name))
            key, label = schema.fieldNames()[:2]
            part = stored.join(runs, "run").select(
                F.lit(d.name).alias("dimension"),
                F.col(key).alias("member_id"),
                F.col(label).alias("label"),
                (F.col(schema.fieldNames()[2]) if d.sequence else F.lit(None).cast("int")).alias("sequence"),
                F.col("first_batch_id").isNotNull().alias("is_new"),
                "first_batch_id",
            )
            out = part if out is None else out.unionByName(part)
        return out

    def add_members(self, candidates: DataFrame) -> SizedTable:
        """All dimensions, after adding those candidates (see member_candidates) that they lack.

        New members are committed at once, before any deal that uses them. If
        another run adds members first, the numbers are worked out again.
        """
        while True:
            version = self.log.version()
            known = cut_lineage(self.dimensions())
            extended = SizedTable.of(upsert_dimensions(None, known.drop("is_new", "first_batch_id"), candidates=candidates))
            new = extended.df.where("is_new")
            if not new.isEmpty():
                run = new_run_id()
                write_dimensions(new, self.root, run)
                if not self.log.append(version + 1, "members", run):
                    continue
            return SizedTable.of(known.unionByName(new))

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A staging or fact table: the committed rows of each batch, as of now or of a version."""
        return self.rows_of(name, self.held(version))

    def held(self, version: int | None = None) -> SizedTable:
        """The batches of the warehouse, each with the run whose rows count."""
        return SizedTable.of(self.commits(version).select("batch_id", F.col("run_id").alias("run")))

    def rows_of(self, name: str, batches: SizedTable) -> DataFrame:
        """The rows that the given runs wrote for the given batches (batch_id, run)."""
        schema = T.StructType([*schema_of(name).fields, T.StructField("run", _S)])
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        return rows.join(batches.for_join(), ["batch_id", "run"], "left_semi").select(*schema_of(name).fieldNames())

    def fact(self, name: str) -> DataFrame:
        """A fact table as committed by now."""
        return self.table(name)

    def change_batches(self, version: int, changes: DataFrame) -> bool:
        """Commit changes (rows of the load log) as the next version; False if another run was first."""
        commit = new_run_id()
        columns = [f.strip().split()[0] for f in LOG_SCHEMA.split(",")]
        changes.select(*columns).coalesce(1).write.mode("errorifexists").parquet(self.path(f"load_log/commit={commit}"))
        return self.log.append(version + 1, "batches", commit)

    def withdraw(self, batches: DataFrame) -> DataFrame:
        """Take batches (a batch_id column) out of the warehouse in one commit.

        Their rows are no longer read; the members they brought stay. Batches
        that the warehouse doesn't hold are passed over. Returns one row per staging
        and fact table: rows_before, rows_withdrawn and rows_after.
        """
        while True:
            version = self.log.version()
            held = cut_lineage(self.commits(version))
            gone = held.join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
            changes = gone.select("batch_id", F.lit(WITHDRAWN).alias("action"), "run_id", *LOG_COUNTS)
            if gone.isEmpty() or self.change_batches(version, changes):
                break
        runs = SizedTable.of(held.select("batch_id", F.col("run_id").alias("run")))
        marked = gone.select("batch_id", F.lit(True).alias("withdrawn"))
        out = None
        for name in (STAGING, *FACTS):
            stored = self.rows_of(name, runs).groupBy("batch_id").agg(F.count("*").alias("rows"))
            part = stored.join(marked, "batch_id", "left").agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
                F.coalesce(F.sum(F.when(F.col("withdrawn"), F.col("rows"))), F.lit(0)).alias("rows_withdrawn"),
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_withdrawn", (F.col("rows_before") - F.col("rows_withdrawn")).alias("rows_after"))
            out = part if out is None else out.unionByName(part)
        return out

    def inventory(self) -> DataFrame:
        """(table_name, row_count, broken_rows) of every declared table, from the stored rows."""
        members, held = cut_lineage(self.dimensions()), self.held()
        tables = {n: self.rows_of(n, held) if not n.startswith("dim_") else dimension_table(members, n) for n in TABLES}
        deals = tables["fact_deal"].select("deal_id")
        return check_tables(tables, {**member_keys(members), "fact_deal": SizedTable(deals, deals.count())})


def create_warehouse(spark: SparkSession, root: str, members: DataFrame | None = None) -> DataFrame:
    """Declare every table, store the known members, and write and return the catalogue.

    One row per declared column, with its type, nullability, key role and the
    table's row count.
    """
    warehouse = Warehouse(spark, root)
    warehouse.declare(members)
    counts = {r.table_name: r.row_count for r in warehouse.inventory().collect()}
    rows = [
        (name, i + 1, c, t.simpleString(), n, k, counts[name])
        for name, cols in TABLES.items()
        for i, (c, t, n, k) in enumerate(cols)
    ]
    return write_table(spark.createDataFrame(rows, CATALOGUE_SCHEMA).coalesce(1), root, "_catalogue")
