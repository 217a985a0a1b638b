"""Deal keys: unique, above every source id, and the same in any partitioning."""

import os
from collections import Counter

from pyspark.sql import functions as F

from crmstar.operators.indexing import with_position
from crmstar.operators.keys import assign_deal_keys
from crmstar.plans.inputs import DealInputs
from crmstar.sources.tables import BUSINESS_COLUMNS
from fixtures import edge_rows, write_tables


def _keys(spark, tables, partitions):
    inputs = DealInputs(spark, tables)
    rows = inputs.rows.repartition(partitions)
    return assign_deal_keys(rows)


def test_keys_unique_and_generated_above_source_ids(spark, data_root):
    tables = os.path.join(data_root, "odd")
    keyed = _keys(spark, tables, 3)
    inputs = DealInputs(spark, tables)
    assert keyed.count() == inputs.rows.count()
    assert keyed.where(F.col("deal_id").isNull()).count() == 0
    assert keyed.select("deal_id").distinct().count() == keyed.count()
    top = inputs.extract.agg(F.max("source_id")).first()[0]
    assert keyed.where("is_generated AND deal_id <= %d" % top).count() == 0
    shared = inputs.rows.where("source_id IS NOT NULL").groupBy("source_id").count().where("count > 1")
    own = keyed.where("NOT is_generated")
    assert own.join(shared, "source_id", "left_semi").count() == 0
    assert own.where("deal_id != source_id").count() == 0


def test_keys_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "odd")
    cols = ["batch_id", *BUSINESS_COLUMNS, "deal_id"]
    a = Counter(tuple(r) for r in _keys(spark, tables, 1).select(*cols).collect())
    b = Counter(tuple(r) for r in _keys(spark, tables, 7).select(*cols).collect())
    assert a == b


def test_positions_are_consecutive_even_for_one_huge_tie_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.lit("same").alias("v"))
    placed = with_position(df.repartition(5), ["k", "v"], "pos").collect()
    assert sorted(r.pos for r in placed) == list(range(5000))
    ones = sorted(r.pos for r in placed if r.k == 1)
    assert ones == list(range(5000 - len(ones), 5000))


def test_any_batch_id_gets_keys(spark, scratch_dir):
    batches = [-3, 7, 7 + (1 << 32), 100_700_000_000, (1 << 63) - 1]
    inputs = DealInputs(spark, write_tables(scratch_dir, [{**r, "source_id": None} for b in batches for r in edge_rows(b)]))
    whole = {r.deal_id: r.batch_id for r in assign_deal_keys(inputs.rows).collect()}
    assert len(whole) == len(batches) * len(edge_rows()) and min(whole) >= 1 << 62
    # Loaded one after the other, the batches that share a range get the same keys as together.
    first = assign_deal_keys(inputs.rows.where("batch_id = 7"))
    second = assign_deal_keys(inputs.rows.where(f"batch_id = {batches[2]}"), taken=first.select("deal_id"))
    for part, batch in ((first, 7), (second, batches[2])):
        assert {r.deal_id for r in part.collect()} == {k for k, b in whole.items() if b == batch}
