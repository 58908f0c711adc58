"""Chances that carted items are bought, on made-up logs."""

import random

from tallyrank.plans import purchases
from tallyrank.plans.purchases import predict_purchases
from tallyrank.sources.schemas import BEHAVIOR_LOG

DAY = 86_400


def _log(spark, rows):
    return spark.createDataFrame([(i, u, item, 1, b, ts) for i, (u, item, b, ts) in enumerate(rows)], BEHAVIOR_LOG)


def test_returning_buyers_are_told_from_others(spark, tmp_path):
    dice, rows = random.Random(3), []
    for user in range(60):
        for day in range(40):
            at = day * DAY + dice.randrange(DAY // 2)
            rows.append((user, user % 7, "cart", at))
            if dice.random() < (0.9 if user % 3 == 0 else 0.05):
                rows.append((user, user % 7, "buy", at + dice.randrange(DAY // 3)))
    rows.append((1, 1, None, None))
    over, still_open = predict_purchases(_log(spark, rows), str(tmp_path))
    found = over.collect()
    carts = {i: ts for i, (_, _, b, ts) in enumerate(rows) if b == "cart"}
    last = max(ts for *_, ts in rows if ts is not None)
    assert {r.log_offset for r in found} == {i for i, ts in carts.items() if last - 14 * DAY <= ts <= last - DAY}
    assert {r.log_offset for r in still_open.collect()} == {i for i, ts in carts.items() if ts > last - DAY}
    share = sum(r.bought for r in found) / len(found)
    error = sum((r.probability - r.bought) ** 2 for r in found) / len(found)
    assert error < 0.6 * share * (1 - share)


def test_nothing_to_learn_from(spark, tmp_path):
    over, still_open = predict_purchases(_log(spark, [(1, 1, "cart", 5), (1, 1, "pv", 5 + DAY), (2, 1, "cart", DAY)]),
                                         f"{tmp_path}/young")
    assert [(r.log_offset, r.bought, r.probability) for r in over.collect()] == [(0, False, 0.0)]
    assert [(r.log_offset, r.probability) for r in still_open.collect()] == [(2, 0.0)]
    assert predict_purchases(_log(spark, []), f"{tmp_path}/empty")[0].count() == 0


def test_tasks_that_count_activity_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(purchases, "task_count", lambda rows: 7)
    log = _log(spark, [(1, 1, "pv", 5), (1, 1, "cart", DAY), (1, 2, "buy", DAY), (1, 1, "cart", 3 * DAY)])
    rows = purchases.dated_rows(log.union(log))  # copies count once
    assert rows.rdd.getNumPartitions() == 7
    carts = log.where("behavior = 'cart'").select("log_offset", "user_id", "item_id", "ts")
    found = purchases.with_recent_activity(carts, rows).orderBy("ts").collect()
    assert [[round(2.718281828459045 ** r[sign] - 1) for sign in purchases.SIGNS] for r in found] == [
        [1, 0, 1, 0, 1, 0], [2, 0, 3, 1, 2, 0]]
