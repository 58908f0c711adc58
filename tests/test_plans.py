"""Physical plans: filters reach the scan, only needed columns are read, the
top-N cut runs before the shuffle, and no Python runs in the hot path."""

from tallyrank.plans import boards, delays, hot_items, weekly, words
from tallyrank.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_pushes_the_view_filter_and_cuts_early(spark, sf0001):
    plan = plan_of(hot_items.top_items(read_table(spark, sf0001, "behavior_log")))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert plan.count("WindowGroupLimit") >= 2  # partial before the shuffle, final after
    assert "Python" not in plan


def test_views_are_counted_before_they_expand_into_windows(spark, sf0001):
    plan = plan_of(hot_items.item_view_counts(read_table(spark, sf0001, "behavior_log")))
    assert "Expand" not in plan
    below = plan.partition("Generate")[2]  # what runs before the rows are multiplied
    assert below.count("Exchange") == 2 and "HashAggregate" in below


def test_viewers_are_counted_before_they_expand_into_windows(spark, sf0001):
    plan = plan_of(hot_items.unique_viewer_hot_items(spark, sf0001))
    assert "Expand" not in plan and "HashAggregate" in plan.partition("Generate")[2]


def test_delays_are_compared_without_shuffling_a_view_once_for_each_window(spark, sf0001):
    assert "Expand" not in plan_of(delays.lateness_tradeoff(spark, sf0001))


def test_machine_reads_push_the_cursor(spark, sf0001):
    plan = plan_of(weekly.machine_enrichment(spark, sf0001))
    assert "GreaterThan(id,0)" in plan
    assert "IsNotNull(created_at)" in plan


def test_word_counts_stay_in_the_jvm(spark, sf0001):
    plan = plan_of(words.sliding_word_counts(spark, sf0001))
    assert "Python" not in plan
    assert "Generate" in plan


def test_tasks_that_rank_categories_follow_the_number_of_views(spark, sf0001, monkeypatch):
    monkeypatch.setattr(hot_items, "task_count", lambda views: 7)
    assert hot_items.hot_items_per_category(spark, sf0001).rdd.getNumPartitions() == 7


def test_board_changes_rank_the_log_once(spark, sf0001):
    assert plan_of(boards.leaderboard_changes(spark, sf0001)).count("FileScan") == 1


def test_windows_of_new_rows_come_from_distinct_panes(spark, sf0001):
    plan = plan_of(hot_items.affected_windows(read_table(spark, sf0001, "behavior_log")))
    assert plan.rindex("HashAggregate") > plan.rindex("Expand")  # the step nearest to the scan comes last


def test_a_merge_reads_late_rows_only_to_find_their_windows(spark, sf0001, monkeypatch):
    log, merged = read_table(spark, sf0001, "behavior_log"), []
    monkeypatch.setattr(hot_items, "merge_windows", lambda table, *frames: merged.extend(frames))
    hot_items.merge_late_rows(None, log, log.where("log_offset > 500"))
    recomputed, affected = [df.inputFiles() for df in merged]
    assert not any("behavior_log" in path for path in affected)
    assert plan_of(merged[0]).count("behavior:string") == 1 and any("behavior_log" in path for path in recomputed)
