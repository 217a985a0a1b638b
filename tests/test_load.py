"""The warehouse load: laws between its counts, checks before commit, and replay."""

import glob
import os
from collections import Counter

from crmstar.operators.dimensions import DIMENSIONS
from crmstar.operators.facts import load_time
from crmstar.operators.materialize import SizedTable
from crmstar.plans.refresh import refresh_reports
from crmstar.plans.view import deal_view
from crmstar.plans.warehouse import TABLES, Warehouse, broken_rows


def deals(wh):
    """Each committed deal by its batch and contents, with its keys."""
    return sorted(tuple(r) for r in wh.fact("fact_deal").drop("created_at").collect())


def contents(wh):
    """Every row of every declared table, load times aside."""
    stored = {name: wh.table(name).drop("created_at") for name in TABLES if not name.startswith("dim_")}
    stored["dimensions"] = wh.dimensions()
    return {name: Counter(tuple(r) for r in rows.collect()) for name, rows in stored.items()}


def test_damaged_rows_are_counted_once(spark):
    row = "SELECT {0} AS deal_id, 1L AS source_id, 1L AS batch_id, {1} AS org_size_id, 1 AS owner_id, 1 AS product_id, 1 AS stage_id, " \
          "{2} AS status_id, CAST(NULL AS int) AS industry_id, CAST(NULL AS int) AS country_id, current_timestamp() AS created_at"
    damaged = [(1, 1, 1), (2, "NULL", 1), (3, "NULL", 99), (4, 1, 99), (5, 1, 1), (5, 1, 1), (5, 99, 1), (6, 1, "NULL")]
    rows = spark.sql(" UNION ALL ".join(row.format(*r) for r in damaged))
    ids = SizedTable(spark.sql("SELECT 1 AS member_id"), 1)
    (found,) = broken_rows(rows, "fact_deal", {f"dim_{d.name}": ids for d in DIMENSIONS}).collect()
    assert (found.row_count, found.broken_rows) == (8, 6)
    members = spark.sql("SELECT * FROM VALUES (1, 'Ann', 1L), (2, 'ann ', 1L), (3, 'Bob', 1L), (3, 'Cid', 1L), (4, 'Dan', 1L), (5, NULL, 1L) "
                        "AS t(owner_id, owner_name, first_batch_id)")
    assert tuple(broken_rows(members, "dim_owner", {}).first()) == (6, 5)
