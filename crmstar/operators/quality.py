"""Data-quality checks on deal rows, the loaded facts and the dimensions.

Every check is an aggregation (map-side combined) or an anti join; none pairs
rows with each other, so a group of identical rows holding a third of the data
costs the same as any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmstar.functions import rules as R
from crmstar.operators.dimensions import DIMENSIONS, Dimension, existing_members, label_observations
from crmstar.operators.keys import shared_source_ids
from crmstar.operators.materialize import SizedTable
from crmstar.sources.tables import BUSINESS_COLUMNS

# Reasons a deal row is lost, in the order they are listed. The first five
# drop the row at load; the last two keep it in the facts but out of every
# dated report.
DROP_REASONS = ("no_org_size", "no_owner", "no_product", "no_stage", "label_too_long", "no_status", "no_lead_date")
LOAD_DROP_REASONS = DROP_REASONS[:5]


def _label_too_long() -> Column:
    cond = F.lit(False)
    for d in DIMENSIONS:
        cond = cond | F.coalesce(F.length(F.col(d.column)) > d.max_length, F.lit(False))
    return cond


def drop_reasons() -> Column:
    """Array of the reasons that apply to a deal row, in DROP_REASONS order."""
    conds = [
        F.col("org_size_label").isNull(),
        F.col("owner_name").isNull(),
        F.col("product_name").isNull(),
        F.col("stage_name").isNull(),
        _label_too_long(),
        F.col("status_name").isNull(),
        F.col("lead_acquisition_date").isNull(),
    ]
    tagged = F.array(*[F.when(c, F.lit(r)) for c, r in zip(conds, DROP_REASONS)])
    return F.filter(tagged, lambda x: x.isNotNull())


def dropped_deals(rows: DataFrame) -> DataFrame:
    """Deal rows the load or the dated reports lose, with every reason."""
    with_reasons = rows.withColumn("reasons", drop_reasons())
    at_load = F.arrays_overlap("reasons", F.array(*[F.lit(r) for r in LOAD_DROP_REASONS]))
    return with_reasons.where(F.size("reasons") > 0).select(
        "batch_id",
        "source_id",
        "owner_name",
        "lead_acquisition_date",
        "reasons",
        F.coalesce(at_load, F.lit(False)).alias("dropped_at_load"),
        "deal_value",
    )


def dropped_deal_summary(dropped: DataFrame) -> DataFrame:
    """Rows and value lost per (batch_id, reason); a row counts under each of its reasons."""
    return (
        dropped.select("batch_id", F.explode("reasons").alias("reason"), "deal_value")
        .groupBy("batch_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("deal_value"), F.lit(0).cast("decimal(28,2)")).alias("value"),
        )
    )


def _unpivot_counts(df: DataFrame, table: str, counts: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate pass, returned as rows (table_name, column_name, <value_name>)."""
    agg = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])
    pairs = F.array(
        *[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.col(name).alias(value_name)) for name in counts]
    )
    return agg.select(F.inline(pairs))


# Required (never null) columns of each fact table.
REQUIRED_FACT_COLUMNS = {
    "fact_deal": ("deal_id", "org_size_id", "owner_id", "product_id", "stage_id", "created_at"),
    "fact_deal_status": ("deal_id", "status_id", "is_won", "is_lost", "is_open"),
    "fact_deal_forecast": ("deal_id", "is_late"),
}


def fact_not_null_check(facts: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each required fact column; passed when there are none."""
    parts = [
        _unpivot_counts(facts[t], t, {c: F.count_if(F.col(c).isNull()) for c in cols}, "null_rows")
        for t, cols in REQUIRED_FACT_COLUMNS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def duplicate_values(df: DataFrame, key: Column | str, table: str, key_name: str) -> DataFrame:
    """(table_name, key_name, duplicate_values): key values held by more than one row."""
    k = R.col(key)
    dupes = df.groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("duplicate_values")).select(
        F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "duplicate_values"
    )


def duplicate_key_check(facts: dict[str, DataFrame], dimensions: DataFrame) -> DataFrame:
    """Primary and unique keys of the facts (deal_id) and dimensions (member_id, label)."""
    parts = [duplicate_values(facts[t], "deal_id", t, "deal_id") for t in REQUIRED_FACT_COLUMNS]
    for d in DIMENSIONS:
        members = dimensions.where(F.col("dimension") == d.name)
        parts.append(duplicate_values(members, "member_id", f"dim_{d.name}", "member_id"))
        parts.append(duplicate_values(members, R.label_key("label"), f"dim_{d.name}", "label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("duplicate_values") == 0)


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str, table: str) -> DataFrame:
    """Rows of child whose non-null key has no row in parent."""
    orphans = child.where(F.col(key).isNotNull()).join(
        parent.select(F.col(parent_key).alias(key)), key, "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "orphan_rows"
    )


def orphan_key_check(facts: dict[str, DataFrame], dimensions: SizedTable) -> DataFrame:
    """Foreign keys of the star schema: seven on fact_deal, deal_id on the other two facts."""
    parts = []
    deal = facts["fact_deal"]
    for d in DIMENSIONS:
        members = dimensions.for_join(dimensions.df.where(F.col("dimension") == d.name).select("member_id"))
        parts.append(orphan_rows(deal, f"{d.name}_id", members, "member_id", "fact_deal"))
    for t in ("fact_deal_status", "fact_deal_forecast"):
        parts.append(orphan_rows(facts[t], "deal_id", deal.select("deal_id"), "deal_id", t))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def audit_deals(rows: DataFrame) -> DataFrame:
    """Per batch, deal rows hit by rule quirks and odd but legal values."""
    p = F.col("probability_pct")
    status = F.col("status_name")
    won = R.label_in(status, R.WON_STATUSES)
    lost = R.label_in(status, R.LOST_STATUSES)
    closed = F.col("actual_close_date").isNotNull()
    lead = F.col("lead_acquisition_date")
    gap = ((p > 25) & (p < 26)) | ((p > 50) & (p < 51)) | ((p > 75) & (p < 76))
    checks = {
        "prob_in_bucket_gap": gap,
        "prob_null": p.isNull(),
        "prob_out_of_range": (p < 0) | (p > 100),
        "closed_no_outcome": closed & status.isNotNull() & ~won & ~lost,
        "won_label_open": won & ~closed,
        "negative_days": F.col("actual_close_date") < lead,
        "expected_before_lead": F.col("expected_close_date") < lead,
        "value_null": F.col("deal_value").isNull(),
    }
    return rows.groupBy("batch_id").agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in checks.items()]
    )


def match_back_counts(facts_with_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """For each fact, the staging rows the seven-attribute match pairs it with.

    Staging rows are first counted per match key, so the result is a join of
    each fact to one count, never the pairs themselves: n identical twins give
    n facts with n matches each, without n x n rows.
    """

    def key(df: DataFrame, owner: str, product: str) -> list[Column]:
        return [
            R.label_key(owner).alias("_owner"),
            R.label_key(product).alias("_product"),
            F.col("lead_acquisition_date").alias("_lead"),
            F.coalesce("expected_close_date", F.lit(R.MATCH_NULL_DATE)).alias("_expected"),
            F.coalesce("actual_close_date", F.lit(R.MATCH_NULL_DATE)).alias("_actual"),
            F.coalesce("deal_value", F.lit(R.MATCH_NULL_NUMBER).cast("decimal(18,2)")).alias("_value"),
            F.coalesce("probability_pct", F.lit(R.MATCH_NULL_NUMBER).cast("decimal(5,2)")).alias("_prob"),
        ]

    names = ["_owner", "_product", "_lead", "_expected", "_actual", "_value", "_prob"]
    staged = (
        rows.where(F.col("status_name").isNotNull() & F.col("lead_acquisition_date").isNotNull())
        .select(*key(rows, "owner_name", "product_name"))
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    facts = facts_with_rows.select("deal_id", "source_id", *key(facts_with_rows, "owner_name", "product_name"))
    matched = facts.join(staged, names, "left")
    return matched.select("deal_id", "source_id", F.coalesce("matches", F.lit(0).cast("bigint")).alias("matches"))


def twin_deals(rows: DataFrame) -> DataFrame:
    """Groups of two or more deal rows equal in every business column.

    Equal rows have equal hashes, so only rows whose hash comes twice are compared in full.
    """
    hashed = rows.withColumn("row_hash", F.xxhash64(*BUSINESS_COLUMNS))
    repeated = SizedTable.of(hashed.groupBy("row_hash").agg(F.count("*").alias("copies")).where("copies > 1").select("row_hash"))
    return (
        hashed.join(repeated.for_join(), "row_hash", "left_semi").groupBy(*BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("batch_id")).alias("batches"))
        .where(F.col("copies") >= 2)
        .select("source_id", "owner_name", "lead_acquisition_date", "deal_value", "copies", "batches")
    )


def source_id_conflicts(rows: DataFrame) -> DataFrame:
    """Source ids carried in two or more batches or in two or more versions.

    An id on a single row is neither, so only rows that share theirs are compared.
    """
    shared = SizedTable.of(shared_source_ids(rows))
    versions = (
        rows.join(shared.for_join(), "source_id", "left_semi")
        .groupBy(*BUSINESS_COLUMNS)
        .agg(F.collect_set("batch_id").alias("_batches"))
    )
    status_key = F.struct(R.label_key("status_name").alias("k"))
    per_id = versions.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_batches")))).alias("batches"),
        (F.count_distinct(status_key) > 1).alias("status_changed"),
    )
    return per_id.where((F.size("batches") >= 2) | (F.col("versions") >= 2)).select(
        "source_id",
        "batches",
        "versions",
        F.array_min("batches").alias("first_batch_id"),
        F.array_max("batches").alias("last_batch_id"),
        "status_changed",
    )


def replayed_batches(extract: DataFrame) -> DataFrame:
    """Batches delivered more than once, and whether every delivery holds the same rows."""
    per_delivery = extract.groupBy("batch_id", "load_dts").agg(F.count(F.lit(1)).alias("rows"))
    per_batch = per_delivery.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("load_dts").alias("first_load_dts"),
        F.max("load_dts").alias("last_load_dts"),
        F.transform(F.array_sort(F.collect_list(F.struct("load_dts", "rows"))), lambda s: s["rows"]).alias(
            "rows_per_delivery"
        ),
    )
    # Stored and counted, so that the rows of other batches are left out before any shuffle.
    found = SizedTable.of(per_batch.where(F.col("deliveries") >= 2))
    replayed = found.df
    # Same multiset in every delivery: each distinct row appears in all
    # deliveries of its batch, the same number of times in each.
    copies = (
        extract.join(found.for_join(replayed.select("batch_id")), "batch_id", "left_semi")
        .groupBy("batch_id", "load_dts", *BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spread = copies.groupBy("batch_id", *BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("held_by"), F.min("n").alias("lo"), F.max("n").alias("hi")
    )
    same_rows = (
        spread.join(found.for_join(replayed.select("batch_id", "deliveries")), "batch_id")
        .groupBy("batch_id")
        .agg(F.min((F.col("held_by") == F.col("deliveries")) & (F.col("lo") == F.col("hi"))).alias("identical"))
    )
    return replayed.join(same_rows, "batch_id", "left").select(
        "batch_id",
        "deliveries",
        "first_load_dts",
        "last_load_dts",
        "rows_per_delivery",
        F.coalesce("identical", F.lit(True)).alias("identical"),
    )


def label_spelling_variants(rows: DataFrame, members: DataFrame, dims: tuple[Dimension, ...] = DIMENSIONS) -> DataFrame:
    """Members spelled in two or more ways, with the spelling the warehouse keeps.

    The kept spelling is the warehouse member's, else the smallest trimmed
    spelling in the lowest batch holding the member. Distinct spellings per
    batch are counted first (a hash aggregate), so the string work that
    follows runs over a few rows per batch, not over every deal row.
    """
    spellings = (
        label_observations(rows, dims, apply_limits=False)
        .groupBy("dimension", "key", "batch_id", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per = spellings.groupBy("dimension", "key").agg(
        F.array_sort(F.collect_set("label")).alias("spellings"),
        F.sum("rows").alias("rows"),
        F.min(F.struct("batch_id", F.rtrim("label").alias("label"))).alias("_first"),
    )
    variants = per.where(F.size("spellings") >= 2)
    existing = F.broadcast(existing_members(members).select("dimension", "key", F.col("label").alias("_kept")))
    return variants.join(existing, ["dimension", "key"], "left").select(
        "dimension",
        F.coalesce("_kept", F.col("_first.label")).alias("stored_label"),
        "spellings",
        F.col("rows").cast("bigint").alias("rows"),
    )


def staging_column_profile(extract: DataFrame) -> DataFrame:
    """Per batch and staging column: rows, nulls and distinct non-null values."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in BUSINESS_COLUMNS]
    )
    return (
        extract.select("batch_id", F.inline(pairs))
        .groupBy("batch_id", "column_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )


def reconcile_expected_value(deals: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per acquisition month: the deals' unrounded expected value against what the forecast fact stores.

    A deal without a stored value where one is due counts as differing.
    """
    paired = deals.select(
        "deal_id", "lead_acquisition_date", R.expected_value("deal_value", "probability_pct").alias("report")
    ).join(forecast.select("deal_id", F.col("expected_value").alias("stored")), "deal_id", "left")
    stored, report = F.coalesce(F.sum("stored"), F.lit(0)), F.coalesce(F.sum("report"), F.lit(0))
    return paired.groupBy(R.month_start("lead_acquisition_date").alias("month_start")).agg(
        report.cast("decimal(38,6)").alias("report_value"),
        stored.cast("decimal(28,2)").alias("stored_value"),
        (stored - report).cast("decimal(38,6)").alias("difference"),
        F.count_if(~F.col("stored").eqNullSafe(F.col("report"))).alias("deals_differing"),
    )


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 0.0) -> DataFrame:
    """Rows missing on one side or differing in a value column, between two versions of a table.

    Keys match null-safely. A numeric pair differs when it is further apart
    than tolerance; any other pair when it is not null-safe equal. Rows
    present on both sides list their differing columns; rows present on one
    side only are marked only_left or only_right.
    """
    values = [c for c in left.columns if c not in keys]
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.withColumn("_present", F.lit(True)).alias("l").join(right.withColumn("_present", F.lit(True)).alias("r"), cond, "full_outer")
    numeric = {f.name for f in left.schema.fields if f.dataType.typeName() in ("decimal", "double", "float", "integer", "long", "short")}
    diffs = []
    for c in values:
        lv, rv = F.col(f"l.{c}"), F.col(f"r.{c}")
        if c in numeric:
            differs = F.when(lv.isNull() != rv.isNull(), True).otherwise(F.coalesce(F.abs(lv - rv) > tolerance, F.lit(False)))
        else:
            differs = ~lv.eqNullSafe(rv)
        diffs.append(F.when(differs, F.lit(c)))
    status = (
        F.when(F.col("r._present").isNull(), F.lit("only_left"))
        .when(F.col("l._present").isNull(), F.lit("only_right"))
        .otherwise(F.lit("differs"))
    )
    differing = F.filter(F.array(*diffs), lambda x: x.isNotNull()) if diffs else F.array().cast("array<string>")
    out = joined.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        status.alias("status"),
        F.when(status == "differs", differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )
    return out.where((F.col("status") != "differs") | (F.size("differing_columns") > 0))


# The same checks in DuckDB SQL over the input tables, used to test the jobs.

DEAL_ROWS_SQL = """WITH firsts AS (
  SELECT batch_id, min(load_dts) AS load_dts FROM deal_extract GROUP BY batch_id
), deal_rows AS (
  SELECT e.* FROM deal_extract e JOIN firsts f ON e.batch_id = f.batch_id AND e.load_dts = f.load_dts
)
"""

_BUSINESS = ", ".join(BUSINESS_COLUMNS)
_TOO_LONG_SQL = " OR ".join(f"coalesce(length({d.column}) > {d.max_length}, false)" for d in DIMENSIONS)
_REASONS_SQL = (
    "list_filter(["
    "CASE WHEN org_size_label IS NULL THEN 'no_org_size' END, "
    "CASE WHEN owner_name IS NULL THEN 'no_owner' END, "
    "CASE WHEN product_name IS NULL THEN 'no_product' END, "
    "CASE WHEN stage_name IS NULL THEN 'no_stage' END, "
    f"CASE WHEN {_TOO_LONG_SQL} THEN 'label_too_long' END, "
    "CASE WHEN status_name IS NULL THEN 'no_status' END, "
    "CASE WHEN lead_acquisition_date IS NULL THEN 'no_lead_date' END"
    "], lambda x: x IS NOT NULL)"
)
_DROPPED_SQL = DEAL_ROWS_SQL + f""", dropped AS (
  SELECT batch_id, source_id, owner_name, lead_acquisition_date, deal_value, {_REASONS_SQL} AS reasons FROM deal_rows
)
"""

DROPPED_DEALS_SQL = _DROPPED_SQL + """SELECT batch_id, source_id, owner_name, lead_acquisition_date, reasons,
  len(list_intersect(reasons, ['no_org_size', 'no_owner', 'no_product', 'no_stage', 'label_too_long'])) > 0 AS dropped_at_load
FROM dropped WHERE len(reasons) > 0"""

DROPPED_DEAL_SUMMARY_SQL = _DROPPED_SQL + """SELECT batch_id, reason, count(*) AS rows,
  CAST(coalesce(sum(deal_value), 0) AS DECIMAL(28,2)) AS value
FROM (SELECT batch_id, unnest(reasons) AS reason, deal_value FROM dropped) GROUP BY 1, 2"""

_WON_SQL = "lower(rtrim(status_name, ' ')) IN ('closed won', 'won', 'closed deal')"
_LOST_SQL = "lower(rtrim(status_name, ' ')) IN ('closed lost', 'lost', 'churned customer')"
AUDIT_DEALS_SQL = DEAL_ROWS_SQL + f"""SELECT batch_id,
  count(*) FILTER (WHERE (probability_pct > 25 AND probability_pct < 26) OR (probability_pct > 50 AND probability_pct < 51)
                      OR (probability_pct > 75 AND probability_pct < 76)) AS prob_in_bucket_gap,
  count(*) FILTER (WHERE probability_pct IS NULL) AS prob_null,
  count(*) FILTER (WHERE probability_pct < 0 OR probability_pct > 100) AS prob_out_of_range,
  count(*) FILTER (WHERE actual_close_date IS NOT NULL AND status_name IS NOT NULL AND NOT ({_WON_SQL}) AND NOT ({_LOST_SQL})) AS closed_no_outcome,
  count(*) FILTER (WHERE {_WON_SQL} AND actual_close_date IS NULL) AS won_label_open,
  count(*) FILTER (WHERE actual_close_date < lead_acquisition_date) AS negative_days,
  count(*) FILTER (WHERE expected_close_date < lead_acquisition_date) AS expected_before_lead,
  count(*) FILTER (WHERE deal_value IS NULL) AS value_null
FROM deal_rows GROUP BY batch_id"""

TWIN_DEALS_SQL = DEAL_ROWS_SQL + f"""SELECT source_id, owner_name, lead_acquisition_date, deal_value, count(*) AS copies,
  list_sort(list_distinct(list(batch_id))) AS batches
FROM deal_rows GROUP BY {_BUSINESS} HAVING count(*) >= 2"""

SOURCE_ID_CONFLICTS_SQL = DEAL_ROWS_SQL + f""", per AS (
  SELECT source_id, list_sort(list_distinct(list(batch_id))) AS batches,
    count(DISTINCT ({_BUSINESS})) AS versions,
    count(DISTINCT {{'k': lower(rtrim(status_name, ' '))}}) > 1 AS status_changed
  FROM deal_rows WHERE source_id IS NOT NULL GROUP BY source_id
)
SELECT source_id, batches, versions, list_min(batches) AS first_batch_id, list_max(batches) AS last_batch_id, status_changed
FROM per WHERE len(batches) >= 2 OR versions >= 2"""

REPLAYED_BATCHES_SQL = f"""WITH d AS (
  SELECT batch_id, load_dts, count(*) AS n FROM deal_extract GROUP BY 1, 2
), b AS (
  SELECT batch_id, count(*) AS deliveries, min(load_dts) AS first_load_dts, max(load_dts) AS last_load_dts,
    list(n ORDER BY load_dts) AS rows_per_delivery
  FROM d GROUP BY batch_id HAVING count(*) >= 2
), c AS (
  SELECT batch_id, load_dts, {_BUSINESS}, count(*) AS n FROM deal_extract WHERE batch_id IN (SELECT batch_id FROM b)
  GROUP BY ALL
), s AS (
  SELECT batch_id, {_BUSINESS}, count(*) AS held_by, min(n) AS lo, max(n) AS hi FROM c GROUP BY ALL
)
SELECT b.batch_id, deliveries, first_load_dts, last_load_dts, rows_per_delivery,
  (SELECT bool_and(s.held_by = b.deliveries AND s.lo = s.hi) FROM s WHERE s.batch_id = b.batch_id) AS identical
FROM b"""

STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM deal_extract GROUP BY batch_id"
    for c in BUSINESS_COLUMNS
)

_OBS_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{d.name}' AS dimension, {d.column} AS label FROM deal_rows WHERE {d.column} IS NOT NULL"
    for d in DIMENSIONS
)
LABEL_SPELLING_VARIANTS_SQL = DEAL_ROWS_SQL + f""", obs AS ({_OBS_SQL}
), per AS (
  SELECT dimension, lower(rtrim(label, ' ')) AS key, list_sort(list_distinct(list(label))) AS spellings, count(*) AS rows,
    arg_min(rtrim(label, ' '), (batch_id, rtrim(label, ' '))) AS first_label
  FROM obs GROUP BY 1, 2
)
SELECT p.dimension, coalesce(m.label, p.first_label) AS stored_label, p.spellings, p.rows
FROM per p LEFT JOIN warehouse_members m ON m.dimension = p.dimension AND lower(rtrim(m.label, ' ')) = p.key
WHERE len(p.spellings) >= 2"""


def _fact_checks_sql() -> tuple[str, str, str]:
    from crmstar.operators.facts import _loaded_sql

    base = _loaded_sql() + """, fd AS (SELECT *, TIMESTAMP '2000-01-01' AS created_at FROM loaded),
fs AS (SELECT deal_id, status_id, true AS is_won, true AS is_lost, true AS is_open FROM loaded WHERE status_id IS NOT NULL),
ff AS (SELECT deal_id, false AS is_late FROM loaded)
"""
    tables = {"fact_deal": "fd", "fact_deal_status": "fs", "fact_deal_forecast": "ff"}
    nulls = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {tables[t]}"
        for t, cols in REQUIRED_FACT_COLUMNS.items()
        for c in cols
    )
    dupe_parts = [
        f"SELECT '{t}' AS table_name, 'deal_id' AS key_name, (SELECT count(*) FROM (SELECT deal_id FROM {a} GROUP BY 1 HAVING count(*) > 1)) AS duplicate_values"
        for t, a in tables.items()
    ]
    for d in DIMENSIONS:
        for key_name, expr in (("member_id", "member_id"), ("label", "lower(rtrim(label, ' '))")):
            dupe_parts.append(
                f"SELECT 'dim_{d.name}', '{key_name}', (SELECT count(*) FROM (SELECT {expr} FROM dims "
                f"WHERE dimension = '{d.name}' GROUP BY 1 HAVING count(*) > 1))"
            )
    dupes = "SELECT *, duplicate_values = 0 AS passed FROM (" + " UNION ALL ".join(dupe_parts) + ")"
    orphan_parts = [
        f"SELECT 'fact_deal' AS table_name, '{d.name}_id' AS column_name, count(*) AS orphan_rows FROM fd "
        f"WHERE {d.name}_id IS NOT NULL AND {d.name}_id NOT IN (SELECT member_id FROM dims WHERE dimension = '{d.name}')"
        for d in DIMENSIONS
    ] + [
        f"SELECT '{t}', 'deal_id', count(*) FROM {tables[t]} WHERE deal_id NOT IN (SELECT deal_id FROM fd)"
        for t in ("fact_deal_status", "fact_deal_forecast")
    ]
    orphans = "SELECT *, orphan_rows = 0 AS passed FROM (" + " UNION ALL ".join(orphan_parts) + ")"
    return base + nulls, base + dupes, base + orphans


FACT_NOT_NULL_CHECK_SQL, DUPLICATE_KEY_CHECK_SQL, ORPHAN_KEY_CHECK_SQL = _fact_checks_sql()
