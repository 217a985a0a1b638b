"""Operators checked against brute force on small made-up rows, odd rows included."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from crmstar.operators import quality as Q
from crmstar.operators.dimensions import SequenceConflictError, upsert_dimensions
from crmstar.operators.facts import loadable
from crmstar.operators.keys import assign_deal_keys
from crmstar.plans.inputs import DealInputs
from fixtures import edge_rows, write_tables


def test_match_back_counts_equal_brute_force(spark, data_root):
    inputs = DealInputs(spark, os.path.join(data_root, "odd"))
    keyed = assign_deal_keys(inputs.rows)
    got = {r.deal_id: r.matches for r in Q.match_back_counts(loadable(keyed), inputs.rows).collect()}
    facts = loadable(keyed).collect()
    staged = [r for r in inputs.rows.collect() if r.status_name is not None and r.lead_acquisition_date is not None]

    def key(r):
        k = lambda s: None if s is None else s.rstrip(" ").lower()
        return (
            k(r.owner_name),
            k(r.product_name),
            r.lead_acquisition_date,
            r.expected_close_date or date(1900, 1, 1),
            r.actual_close_date or date(1900, 1, 1),
            r.deal_value if r.deal_value is not None else Decimal(0),
            r.probability_pct if r.probability_pct is not None else Decimal(0),
        )

    counts = Counter(key(r) for r in staged)
    for f in facts:
        want = 0 if f.lead_acquisition_date is None else counts[key(f)]
        assert got[f.deal_id] == want


def test_twins_and_replays(spark, tmp_path):
    base = edge_rows()[0]
    twin = dict(base, source_id=None)
    later = dict(base, batch_id=2, load_dts=base["load_dts"].replace(day=2))
    rows = [twin, twin, dict(base, source_id=7), later, dict(later, load_dts=base["load_dts"].replace(day=3))]
    folder = write_tables(str(tmp_path), rows)
    inputs = DealInputs(spark, folder)
    twins = Q.twin_deals(inputs.rows).collect()
    assert [(t.copies, t.batches) for t in twins] == [(2, [1])]
    replayed = Q.replayed_batches(inputs.extract).collect()
    assert [(r.batch_id, r.deliveries, r.identical) for r in replayed] == [(2, 2, True)]
    keyed = assign_deal_keys(inputs.rows).collect()
    assert len(keyed) == 4 and len({k.deal_id for k in keyed}) == 4
    assert sum(k.is_generated for k in keyed) == 2


def test_new_status_with_two_sequences_fails(spark, tmp_path):
    base = edge_rows()[0]
    rows = [dict(base, source_id=1, status_name="Paused", status_sequence=8), dict(base, source_id=2, status_name="paused ", status_sequence=9)]
    folder = write_tables(str(tmp_path), rows)
    inputs = DealInputs(spark, folder)
    with pytest.raises(SequenceConflictError):
        upsert_dimensions(inputs.rows, inputs.members)


def test_existing_status_with_odd_sequence_is_ignored(spark, tmp_path):
    base = edge_rows()[0]
    members = [{"dimension": "status", "member_id": 5, "label": "Paused", "sequence": 8}]
    rows = [dict(base, source_id=1, status_name="Paused", status_sequence=9), dict(base, source_id=2, owner_name="Agent Z")]
    folder = write_tables(str(tmp_path), rows, members)
    inputs = DealInputs(spark, folder)
    dims = {(r.dimension, r.label): r for r in upsert_dimensions(inputs.rows, inputs.members).collect()}
    assert dims[("status", "Paused")].member_id == 5 and not dims[("status", "Paused")].is_new
    assert dims[("owner", "Agent A")].member_id == 1 and dims[("owner", "Agent Z")].member_id == 2


def _delivery_files(spark, folder, out, parts=1):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(folder, "deal_extract.parquet"))
    keys = sorted({(r["load_dts"], r["batch_id"]) for r in table.select(["batch_id", "load_dts"]).to_pylist()})
    os.makedirs(out)
    for i, (t, b) in enumerate(keys):
        rows = [r for r in table.to_pylist() if r["batch_id"] == b and r["load_dts"] == t]
        for k in range(parts):
            path = os.path.join(out, f"part-{i:04d}-{k}.parquet")
            pq.write_table(table.from_pylist(rows[k::parts], schema=table.schema), path)
            os.utime(path, (1_700_000_000 + i * parts + k, 1_700_000_000 + i * parts + k))
    return out
