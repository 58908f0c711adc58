"""Small hand-built cases with known answers: window edges, ties, the top-N
cut, board upserts, weekly boundaries and distinct scores, the tokeniser's
edge rules and the strict CSV rules.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from tallyrank.functions.text import tokenize
from tallyrank.operators.upsert import last_write_wins
from tallyrank.plans.hot_items import item_board_writes, top_items
from tallyrank.plans.weekly import bottom_distinct, tenant_week_counts, week_board_writes
from tallyrank.sources import machines as M

LOG = "log_offset long, user_id long, item_id long, category_id int, behavior string, ts long"


def behavior(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], LOG)


def test_hot_items_edges_ties_and_cut(spark):
    # 1704067200 is 2024-01-01 00:00:00 UTC
    log = behavior(spark, [
        (1, 10, 1, "pv", 1704067200), (2, 10, 1, "pv", 1704067499), (3, 20, 2, "pv", 1704067500),
        (4, 20, 2, "buy", 1704067560), (5, 30, 2, "pv", 1704067620), (6, 10, 1, "pv", 1704069000),
    ])
    ranked = top_items(log, n=2)
    got = {(r.window_end_ms, r.rank, r.item_id, r.view_count) for r in ranked.collect()}
    base = 1704067200000
    minute = 60_000
    expected = {(base + 5 * minute, 0, 10, 2)}
    for m in (10, 15, 20, 25, 30):
        expected |= {(base + m * minute, 0, 10, 2), (base + m * minute, 1, 20, 1)}
    expected |= {(base + 35 * minute, 0, 10, 1), (base + 35 * minute, 1, 20, 1)}
    for m in (40, 45, 50, 55, 60):
        expected.add((base + m * minute, 0, 10, 1))
    assert got == expected
    assert len(got) == 18

    board = last_write_wins(item_board_writes(ranked), ["window_end_ms", "rank"])
    members = {(r.set_key, r.score, r.member) for r in board.collect()}
    assert members == {
        ("topN:10", 1.0, '{"itemId":10,"key":10,"rank":0,"scored":1.0,"viewCount":1}'),
        ("topN:10", 2.0, '{"itemId":10,"key":10,"rank":0,"scored":2.0,"viewCount":2}'),
        ("topN:20", 1.0, '{"itemId":20,"key":20,"rank":1,"scored":1.0,"viewCount":1}'),
    }


def test_off_spec_behaviours_are_not_views(spark):
    log = behavior(spark, [(1, 7, 1, b, 1704067200) for b in ["PV", " pv", "pv ", '"pv"', None, "pv"]])
    assert [r.view_count for r in top_items(log).collect()] == [1] * 6


def test_weekly_boundaries_orphans_and_distinct_scores(spark):
    tenants = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, name string")
    rows = [
        (0, 1, "2024-01-03 12:00:00"), (1, 1, "2024-01-03 23:59:59.999"), (2, 1, "2024-01-04 00:00:00"),
        (3, 1, "2024-01-05 00:00:00"), (4, 2, "2024-01-05 00:00:00"), (5, 2, "2024-01-06 00:00:00"),
        (6, 3, "2024-01-06 00:00:00"), (7, 3, "2024-01-07 00:00:00"), (8, 3, "2024-01-08 00:00:00"),
        (9, 9, "2024-01-09 00:00:00"), (10, None, "2024-01-10 00:00:00"),
    ]
    machines = (spark.createDataFrame(rows, "id long, tenant_id long, t string")
                .select("id", "tenant_id", F.lit("m").alias("machine_name"), F.lit(None).cast("int").alias("category_id"),
                        F.lit(None).cast("int").alias("brand_id"), F.lit(None).cast("int").alias("model_id"),
                        F.lit(None).cast("string").alias("factory_company"), F.lit(None).cast("long").alias("machine_age"),
                        F.lit(None).cast("double").alias("origin_worth"),
                        F.to_utc_timestamp(F.col("t").cast("timestamp_ntz"), "UTC").alias("created_at")))
    counts = tenant_week_counts(M.enrich(machines, tenants))
    got = {(r.window_start_ms, r.tenant_id, r.tenant_name, r.machine_count) for r in counts.collect()}
    assert got == {
        (1703721600000, 1, "A", 1),
        (1704326400000, 0, None, 1), (1704326400000, 1, "A", 2), (1704326400000, 2, "B", 2),
        (1704326400000, 3, "C", 3), (1704326400000, 9, None, 1),
    }
    ranked = bottom_distinct(counts)
    assert [(r.window_start_ms, r.rank, r.tenant_id, r.machine_count)
            for r in ranked.orderBy("window_start_ms", "rank").collect()] == [
        (1703721600000, 0, 1, 1),
        (1704326400000, 0, 0, 1), (1704326400000, 1, 1, 2), (1704326400000, 2, 3, 3),
    ]
    member = (week_board_writes(ranked).where("window_start_ms = 1704326400000 AND rank = 1")
              .first().member)
    assert member == ('{"endTime":1704326400000,"key":1704326400000,"machineCount":2,"scored":2.0,'
                      '"startTime":1704931200000,"tenantName":"A"}')


def test_member_name_is_escaped_and_left_out_when_null(spark):
    df = spark.createDataFrame([(0, 604800000, 1, 'Q"uote\\ 中\n'), (0, 604800000, 2, None)],
                               "window_start_ms long, window_end_ms long, machine_count long, tenant_name string")
    ranked = df.withColumn("rank", F.col("machine_count") - 1).withColumn("tenant_id", F.lit(1))
    members = [r.member for r in week_board_writes(ranked).orderBy("rank").collect()]
    assert members[0].endswith(',"tenantName":"Q\\"uote\\\\ 中\\n"}')
    assert '"tenantName"' not in members[1]


@pytest.mark.parametrize("line,tokens", [
    ("Hello, World!", ["hello", "world"]),
    (" a b", ["", "a", "b"]),
    ("", [""]),
    ("!!!", []),
    ("a_b 1x", ["a_b", "1x"]),
    ("café 中文 x", ["caf", "x"]),
    ("a\r", ["a"]),
    ("İx", ["i", "x"]),
    ("\ta\tb\t", ["", "a", "b"]),
])
def test_tokeniser_edge_rules(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "value string").select(tokenize("value").alias("t")).first().t
    assert got == tokens


def test_keyset_page_after_a_cursor(spark, sf0001):
    from result_tables import assert_same_rows, duck
    from tallyrank.plans.weekly import ENRICHED_MACHINES_SQL, keyset_page

    expected = duck(f"""
        SELECT e.* FROM ({ENRICHED_MACHINES_SQL}) e
        WHERE e.id IN (SELECT id FROM machine WHERE id > 150 ORDER BY id LIMIT 25)""", sf0001)
    assert_same_rows(keyset_page(spark, sf0001, cursor=150, page_size=25), expected)
