"""Conversation and vector operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmstar.llm.dialogue_repair import find_repairs, repaired_turns
from crmstar.llm.prefixes import prefix_tree
from crmstar.llm.running import running
from crmstar.llm.search import nearest

# All turns are made up for these tests.
LONG = "a long answer " * 20_000 + "."
TURNS = [
    (0, 0, "system", "Be brief."), (0, 1, "user", "Hi?"), (0, 2, "assistant", "Hello."), (0, 3, "user", "Bye."), (0, 4, "assistant", "Bye!"),
    (1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello."),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hi?"), (2, 2, "assistant", "Hello."), (2, 3, "user", "Bye."), (2, 4, "assistant", "Bye!"),
    (3, None, "user", "No number."), (3, 2, "assistant", None), (3, 5, None, "Who says this?"), (3, 5, None, "Who says this?"),
    (4, 0, "assistant", "An answer first"), (4, 1, "assistant", "And another."), (4, 1, "user", " \n"),
    (6, 0, "system", LONG), (6, 1, "system", "Twice."),
    (7, 7, "", ""), (8, 3, "user", "No end"),
    (None, 1, "user", "Lost."),
]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(*t, "kept", 1, 2) for t in TURNS]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string, depth int, position int")


def in_order():
    talks = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(v)] for c, v in talks.items()}


def test_prefix_tree_equals_brute_force(turns):
    talks = in_order()
    heads = {c: c % 4 for c in talks}
    rebuilt = {c: talks.get(c - c % 3, [])[: heads[c]] + talks[c][heads[c] :] for c in talks}
    members = defaultdict(list)
    for c, talk in rebuilt.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(c)
    want = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        want.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    got = [tuple(r) for r in prefix_tree(turns, F.col("conv_id") - F.col("conv_id") % 3, F.col("conv_id") % 4).collect()]
    assert len(got) == len(want) and set(got) == want


def test_running_totals_cross_blocks(spark):
    rows = spark.range(10_000).select((F.col("id") % 2).alias("g"), F.floor(F.col("id") / 2).alias("at"), F.lit(1).cast("bigint").alias("n"))
    got = running(rows, "g", -F.col("at"), ["n"], F.sum, lambda a, b: a + b)
    assert got.where("n != 5000 - at").count() == 0 and got.count() == 10_000


def cheapest(talk):
    """(cost, audit, repaired turns) by trying every edit of every turn, keeping whole audits."""
    follows, produced = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def insertions(states):
        for _ in range(4):
            for state, (cost, audit, out) in list(states.items()):
                new = produced[state]
                way = (cost + 3, audit + "I", [*out, f"{names[new]}:"])
                if new not in states or way[:2] < states[new][:2]:
                    states[new] = way
        return states

    states, seen = {"": (0, "", [])}, set()
    for role, text in talk:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        must_go = not bare or (role, text) in seen
        seen.add((role, text))
        extra = 0 if bare[-1:] in (".", "!", "?") else 3
        ways = []
        for state, (cost, audit, out) in insertions(states).items():
            ways.append((cost + 4, audit + "D", out, state))
            if not must_go:
                if role and role[0] in follows[state]:
                    ways.append((cost + extra, audit + "K", [*out, f"{role}:{text}"], role[0]))
                new = produced[state]
                ways.append((cost + extra + 3, audit + "R", [*out, f"{names[new]}:{text}"], new))
        states = {s: min(w[:3] for w in ways if w[3] == s) for s in {w[3] for w in ways}}
    return min(way for state, way in insertions(states).items() if state in ("", "a"))


def test_repairs_are_the_cheapest_edits(spark, turns):
    random = np.random.default_rng(5)
    texts = ["Yes.", "No.", "Well", "", "Why?", " "]
    rows = [(c, t, str(random.choice(["system", "user", "assistant", "tool"])), str(random.choice(texts))) for c in range(100, 250) for t in range(random.integers(1, 9))]
    talks = in_order()
    for c, _, role, text in rows:
        talks.setdefault(c, []).append((role, text))
    every = turns.unionByName(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), allowMissingColumns=True)
    repairs = find_repairs(every, spark.sql("SELECT 9L AS conv_id UNION ALL SELECT conv_id FROM {t}", t=every))
    found = {r.conv_id: r for r in repairs.collect()}
    assert set(found) == {*talks, 9}
    assert tuple(found[9])[1:8] == (0, 0, 0, 0, 0, 0, "")
    mended = defaultdict(list)
    for r in repaired_turns(every, repairs).orderBy("conv_id", "position").collect():
        mended[r.conv_id].append(f"{r.role}:{r.text}")
    for c, talk in talks.items():
        cost, audit, out = cheapest(talk)
        assert (found[c].cost, found[c].audit) == (cost, audit)
        assert found[c].repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert mended[c] == out
    assert tuple(found[3])[1:6] == (2, 1, 1, 0, 2)  # numbers 3 and 4 are missing
    assert tuple(found[4])[1:6] == (0, 1, 0, 1, 1)


def test_nearest_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = {i: list(map(float, random.normal(size=12).astype("f4"))) for i in range(600)}
    vectors |= {i: vectors[7] for i in range(600, 700)}  # many equal vectors
    vectors |= {700: None, 701: [], 702: [None] * 12, 703: [math.inf] * 12, 704: [math.nan] * 12, 705: [1.0] * 3, 706: [-5.0] * 14, 710: [0.0] * 12}
    df = spark.createDataFrame([(i, v, i) for i, v in vectors.items()] + [(None, [1.0] * 12, 0)], "vec_id bigint, embedding array<float>, score int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in nearest(df.repartition(3), F.col("vec_id") % 10 == 0).collect()) == sorted(want)
    few = df.where("vec_id < 3")
    assert [r.vec_id for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] in ([1, 2], [2, 1])


def test_empty_tables_give_no_rows(spark, turns):
    none = turns.limit(0)
    assert prefix_tree(none, F.col("conv_id"), F.lit(2)).count() == 0
    assert find_repairs(none).count() == 0 and find_repairs(none, none).count() == 0
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.col("vec_id") == 0).count() == 0
