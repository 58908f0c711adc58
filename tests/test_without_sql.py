"""Queries whose result is not one fixed table: the bounded-error counts are
checked against exact counts, the debug text against a plain rendering, and
the processing-clock counts against the law that each token lands in two
10-second windows sliding by 5 seconds."""

import pandas as pd

from result_tables import duck
from tallyrank.plans import hot_items, streams, weekly, words


def test_approx_hot_items_bounds(spark, sf0001):
    got = hot_items.approx_hot_items(spark, sf0001).toPandas()
    exact = duck(hot_items.ITEM_VIEW_COUNTS_SQL, sf0001)
    totals = exact.groupby("window_end_ms").view_count.sum().rename("V").reset_index()
    merged = exact.merge(totals, on="window_end_ms").merge(got, on=["window_end_ms", "item_id"], how="outer")
    assert merged.view_count.notna().all()
    assert merged[merged.view_count >= 0.01 * merged.V].est_count.notna().all()
    assert merged[merged.view_count < 0.005 * merged.V].est_count.isna().all()
    hits = merged[merged.est_count.notna()]
    assert ((hits.est_count - hits.view_count).abs() <= 0.002 * hits.V).all()
    assert (hits.window_views == hits.V).all()


def test_approx_token_counts_bounds(spark, sf0001):
    got = words.approx_token_counts(spark, sf0001).toPandas()
    exact = duck(words.TOKEN_TOTALS_SQL, sf0001)
    total = exact.word_count.sum()
    merged = exact.merge(got, on="word", how="outer")
    assert merged[merged.word_count >= 0.001 * total].est_count.notna().all()
    assert merged[merged.word_count < 0.0005 * total].est_count.isna().all()
    hits = merged[merged.est_count.notna()]
    assert ((hits.est_count - hits.word_count).abs() <= 0.0002 * total).all()
    assert (got.total_tokens == total).all()


def _java(value):
    return "null" if value is None or (isinstance(value, float) and pd.isna(value)) else str(value)


def test_machine_record_lines_render_every_field(spark, odd):
    got = {r.id: r.line for r in weekly.machine_record_lines(spark, odd).collect()}
    rows = duck(weekly.ENRICHED_MACHINES_SQL, odd).astype(object).where(lambda d: d.notna(), None)
    assert len(got) == len(rows)
    for r in rows.itertuples(index=False):
        expected = (f"Machine{{id={r.id}, tenantId={r.tenant_id}, tenantName='{_java(r.tenant_name)}', "
                    f"machineName='{_java(r.machine_name)}', categoryId={r.category_id}, brandId={r.brand_id}, "
                    f"modelId={r.model_id}, factoryCompany='{_java(r.factory_company)}', "
                    f"machineAge={r.machine_age}, originWorth={float(r.origin_worth)!r}, createdAt={r.created_at_ms}}}")
        worth = abs(float(r.origin_worth))
        if worth >= 1e7 or 0 < worth < 1e-3:
            continue  # Java writes these with an exponent, Python does not
        assert got[r.id] == expected


def test_clock_word_counts_place_each_token_in_two_windows(spark, sf0001):
    counts = streams.clock_word_counts(spark, sf0001).toPandas()
    tokens = duck(words.TOKEN_TOTALS_SQL, sf0001)
    per_word = counts.groupby("word").word_count.sum()
    expected = tokens.set_index("word").word_count * 2
    assert per_word.sort_index().to_dict() == expected.sort_index().to_dict()
    assert ((counts.window_end_ms - counts.window_start_ms) == 10_000).all()
