"""Spelling variants against comparing all pairs of words, on small made-up texts."""

import random
from collections import Counter

import pytest

from tallyrank.llm.spellings import count_words, spelling_variants, with_trie_nodes


@pytest.fixture
def many_ranges(spark):
    """Words dealt out over many partitions, so that tries span several of them."""
    settings = {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _by_pairs(counts, min_length, min_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    usual = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in usual.items() if words[v] >= ratio * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def test_forms_equal_those_of_all_pairs(spark, many_ranges):
    dice = random.Random(3)
    words = {"".join(dice.choices("aabé", k=dice.randint(2, 6))) for _ in range(300)} | {"a" * 300, "a" * 301}
    counts = Counter({w: dice.choice([1, 2, 2, 9, 40, 300]) for w in sorted(words)})
    tokens = list(counts.elements())
    dice.shuffle(tokens)
    texts = [(i, dice.choice([" ", "-", "1"]).join(tokens[i::40])) for i in range(40)] + [(98, None), (99, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs, min_length=2, min_count=2, ratio=3).collect()}
    assert found == _by_pairs(counts, 2, 2, 3)


def test_only_plain_capitals_are_lowered_and_copies_count(spark):
    docs = spark.createDataFrame([("Ab ÀB ab_ab",), ("Ab ÀB ab_ab",), (None,), ("",), ("×7",)], "text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"ab": 6, "Àb": 2, "×": 1}


def test_words_are_counted_in_memory_that_spark_manages(spark):
    """Counts held by Python workers come on top of an executor's own memory and can't be spilled."""
    counts = count_words(spark.createDataFrame([("word",)], "text string"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "MapInArrow" not in plan


def test_nodes_stand_for_prefixes(spark, many_ranges):
    dice = random.Random(4)
    words = {"".join(dice.choices("ab", k=dice.randint(1, 9))) for _ in range(400)}
    nodes = {}
    for row in with_trie_nodes(spark.createDataFrame([(w,) for w in words], "word string")).collect():
        for length, node in enumerate(row.nodes):
            assert nodes.setdefault(node, row.word[:length]) == row.word[:length]
    assert len(nodes) == len({w[:i] for w in words for i in range(len(w) + 1)})


def test_no_words_at_all(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    clashing = spark.createDataFrame([(1, "word", 5, 7)] * 5, "n long, text string, place long, word long")
    assert [tuple(r) for r in spelling_variants(clashing, min_length=4).collect()] == [("word", 5, 0, None, None, "word")]
