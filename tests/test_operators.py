"""Operators against brute-force versions on small made-up inputs that
include NULLs, copies and a hot key."""

import random
import tempfile
import time
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyrank.functions.text import tokenize
from tallyrank.functions.time import duration_seconds
from tallyrank.operators import ranking
from tallyrank.operators.heavy import heavy_hitters
from tallyrank.operators.lateness import with_prior_max
from tallyrank.operators.ordering import with_global_position, with_group_position
from tallyrank.operators.ranking import distinct_score_rank, top_n
from tallyrank.operators.windows import sliding_counts
from tallyrank.sinks.boards import BoardStore


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for offset in range(1, 400):
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 1000)
        rows.append((offset, ts))
        if rnd.random() < 0.1:
            rows.append((offset, ts))  # a landed copy shares the offset
    df = spark.createDataFrame(rows, "o long, t long")
    got = {(r.o, r.t, r.m) for r in with_prior_max(df, "o", "t", "m").collect()}
    expected = set()
    for o, t in rows:
        earlier = [x for p, x in rows if p < o and x is not None]
        expected.add((o, t, max(earlier) if earlier else None))
    assert got == expected


def test_global_position_is_a_dense_total_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), i) for i in range(500)]  # many ties on the first key
    df = spark.createDataFrame(rows, "t long, id long")
    got = [(r.t, r.id, r.position) for r in with_global_position(df, ["t", "id"], partitions=5).collect()]
    expected = [(t, i, p) for p, (t, i) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == expected


def test_top_n_and_distinct_scores(spark):
    df = spark.createDataFrame([(1, k, c) for k, c in [(5, 3), (4, 2), (3, 2), (2, 1), (1, 3)]],
                               "w long, k long, c long")
    top = [(r.rank, r.k) for r in top_n(df, ["w"], "c", "k", 3).orderBy("rank").collect()]
    assert top == [(0, 1), (1, 5), (2, 3)]
    bottom = [(r.rank, r.c, r.k) for r in distinct_score_rank(df, ["w"], "c", "k").orderBy("rank").collect()]
    assert bottom == [(0, 1, 2), (1, 2, 3), (2, 3, 1)]


def test_heavy_hitters_bounds_with_a_hot_key(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(3):
        for _ in range(20000):
            r = rnd.random()
            key = 0 if r < 0.33 else (rnd.randint(1, 30) if r < 0.6 else rnd.randint(31, 50000))
            rows.append((g, key))
    df = spark.createDataFrame(rows, "g long, k long").repartition(6)
    support, error = 0.01, 0.002
    got = heavy_hitters(df, ["g"], "k", support, error).toPandas()
    truth = pd.DataFrame(rows, columns=["g", "k"]).value_counts().rename("c").reset_index()
    totals = truth.groupby("g")["c"].sum().rename("n").reset_index()
    merged = truth.merge(totals, on="g").merge(got, on=["g", "k"], how="left")
    assert (merged[merged.c >= support * merged.n].est_count.notna()).all()
    assert merged[merged.c < (support - 2 * error) * merged.n].est_count.isna().all()
    hits = merged[merged.est_count.notna()]
    assert ((hits.c - hits.est_count).abs() <= error * hits.n).all()
    assert (hits.group_total == hits.n).all()


def test_board_store_replay_changes_nothing(spark):
    writes = spark.createDataFrame([
        (1, 1, "topN:1", 1.0, "a"), (1, 2, "topN:1", 2.0, "b"), (2, 1, "topN:1", 1.0, "c"),
        (2, 2, "topN:2", 5.0, "d"), (3, 1, "topN:1", 2.0, "e"),
    ], "batch_id long, write_seq long, set_key string, score double, member string")
    store = BoardStore(spark, tempfile.mkdtemp(prefix="boards-") + "/store", buckets=4)
    store.publish(writes.where("batch_id <= 2"), ["batch_id", "write_seq"])
    store.publish(writes.where("batch_id = 3"), ["batch_id", "write_seq"])
    first = sorted(tuple(r) for r in store.read_sets().collect())
    store.publish(writes.where("batch_id = 2"), ["batch_id", "write_seq"])  # replayed batch
    assert sorted(tuple(r) for r in store.read_sets().collect()) == first
    assert first == [("topN:1", 0, 1.0, "c"), ("topN:1", 1, 2.0, "e"), ("topN:2", 0, 5.0, "d")]


def test_group_position_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 40), rnd.randint(0, 30), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g long, score long, id long")
    got = {r.id: r.pos for r in with_group_position(df, ["g"], ["score", "id"], "pos").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((s, i) for gg, s, i in rows if gg == g)
        expected.update({i: p for p, (_, i) in enumerate(members)})
    assert got == expected


def test_only_large_partitions_are_ranked_in_the_global_order(spark, monkeypatch):
    in_global_order = []

    def recorded(df, *args):
        in_global_order.extend(df.collect())
        return with_group_position(df, *args)

    monkeypatch.setattr(ranking, "with_group_position", recorded)
    monkeypatch.setattr(ranking, "TASK_ROWS", 100)
    rnd = random.Random(6)
    groups = [7] * 300 + [None] * 20 + [rnd.randint(10, 40) for _ in range(600)]
    rows = [(rnd.choice([None, 1, 2, 3]), g, i) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows + rows[-5:], "score long, g long, id long")
    got = top_n(df, ["g"], "score", "id", None)
    assert got.columns == ["g", "score", "id", "rank"]
    expected = []
    for g in set(groups) - {None}:  # rows without a key are in no partition
        members = sorted(((s, i) for s, gg, i in rows + rows[-5:] if gg == g), key=lambda m: (-(m[0] or 0), m[1]))
        expected += [(g, s, i, place) for place, (s, i) in enumerate(members)]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)
    assert {r.g for r in in_global_order} == {7}
    assert top_n(df.where("false"), ["g"], "score", "id", None).count() == 0


def test_prior_max_spreads_rows_beside_an_outlier(spark):
    """One far position does not put all other rows into one block."""
    rows = [(i, (i * 7919) % 1000) for i in range(5000)] + [(10**18, 5)]
    got = with_prior_max(spark.createDataFrame(rows, "o long, t long").repartition(3), "o", "t", "m")
    most, expected = None, {}
    for position, value in rows:
        expected[position] = most
        most = value if most is None else max(most, value)
    assert {r.o: r.m for r in got.collect()} == expected
    sizes = spark.createDataFrame(rows, "o long, t long").repartitionByRange(4, "o").groupBy(
        F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 2500


def test_tokeniser_is_linear_in_separators(spark):
    started = time.time()
    line = "a" + "\u4e00" * 1_000_000 + "b"
    assert spark.createDataFrame([(line,)], "v string").select(tokenize("v")).first()[0] == ["a", "b"]
    assert time.time() - started < 20


@pytest.mark.parametrize("size, slide", [("30 minutes", "5 minutes"), ("25 minutes", "10 minutes"), ("1 hour", "1 hour")])
def test_sliding_counts_equal_those_of_each_window(spark, size, slide):
    rows = [(k, t) for k in (1, 2) for t in (-301, -300, -1, 0, 299, 300, 1700, 1700, 1800, 5000 * k, None, 2**62)]
    got = sliding_counts(spark.createDataFrame(rows, "k long, ts long"), "ts", ["k"], size, slide, task_rows=5)
    length, step = duration_seconds(size), duration_seconds(slide)
    expected = Counter((k, (start + length) * 1000) for k, t in rows if t is not None and t < 2**60
                       for start in range(t // step * step, t - length, -step))
    assert {(r.k, r.window_end_ms): r.n for r in got.collect()} == expected
