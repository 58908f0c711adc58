"""Exact and near duplicates, repeated lines and passages against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyrank.llm import near_duplicates, repeated_passages
from tallyrank.llm.components import connected_components
from tallyrank.llm.exact_duplicates import exact_duplicate_groups
from tallyrank.llm.near_duplicates import near_duplicate_groups
from tallyrank.llm.repeated_lines import without_repeated_lines
from tallyrank.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, kept string, n long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines, blanks, nulls and a very long text."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, line = say(60), "A line that many documents hold"
    texts = [None, "", " \t\n", "one", "ONE", "É one", "é one", "x " * 30_000]
    for _ in range(12):
        base = say(rng.choice([3, 40, 200]))
        texts += [base, base, base.upper(), base + " end", f"{base}\n{line}", f"{say(9)} {shared} {say(9)}"]
    return [(i, text, "clash", 1) for i, text in enumerate(texts)]


def fold(text):
    return (text or "").encode().lower()


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("chunk_hash", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "clashing hash"])
def test_exact_duplicates(spark, rows, chunk_hash):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[fold(text)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    found = exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA), chunk_hash).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(spark, rows, words):
    sets = {}
    for i, text, *_ in rows:
        own = fold(text).split()
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_a_large_bucket_is_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    component = {i: 0 if i < 90 else i for i in range(300)}
    placed = spark.createDataFrame([(1, i, c, 0) for i, c in component.items()],
                                   "bucket long, doc_id long, component long, main long")
    pairs = defaultdict(list)
    for r in near_duplicates._block_pairs(placed).collect():
        pairs[r.hosts, r.guests].append((r.doc_id, r.guest))
    assert max(map(len, pairs.values())) < 4 * 20
    met = Counter()
    for (hosts, guests), members in pairs.items():
        for a, a_guest in members:
            met.update((min(a, b), max(a, b)) for b, b_guest in members
                       if (a < b if hosts == guests else a_guest and not b_guest))
    assert met == Counter((a, b) for a in range(300) for b in range(max(a + 1, 90), 300))


def test_links_between_members_that_are_unlike_the_smallest(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    # made-up texts: all share a template, and each pair (2k, 2k + 1) most of the rest
    template = [f"t{i}" for i in range(300)]
    texts = [" ".join(template + [f"p{i // 2}x{k}" for k in range(110)] + [f"d{i}x{k}" for k in range(8)]) for i in range(60)]
    found = near_duplicate_groups(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i in range(60)}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (11, 10)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 160), 100)}


def test_repeated_lines(spark, rows):
    key = lambda line: line.strip(b" \t\n\r\x0b\x0c").lower()
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").encode().split(b"\n"):
            holders[key(line)].add(i)
    expected = set()
    for i, text, *_ in rows:
        lines = (text or "").encode().split(b"\n")
        kept = [x for x in lines if len(key(x).decode()) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.add((i, len(lines), len(lines) - len(kept), b"\n".join(kept).decode()))
    assert {tuple(r) for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


@pytest.mark.parametrize("window", [3, 20])
def test_repeated_passages(spark, rows, window):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        hit = Counter()
        for k in range(len(words) - window + 1):
            own = tuple(words[k:k + window])
            if own in seen:
                hit.update(range(k, k + window))
            seen.add(own)
        expected[i] = (len(words), len(hit), b" ".join(w for k, w in enumerate(words) if k not in hit).decode())
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_a_phrase_in_very_many_windows_is_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", 500)
    compare = repeated_passages._repeated_runs

    def counted(table):
        assert sum(len(h) // 8 for h in table.column("hashes").to_pylist() if h) < 1000
        return compare(table)

    monkeypatch.setattr(repeated_passages, "_repeated_runs", counted)
    # made-up log lines: one phrase with changing numbers between; the last document repeats the first
    texts = [" ".join(f"the job has ended with {i * 100 + k}" for k in range(100)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate([*texts, texts[0]])], SCHEMA)
    found = without_repeated_passages(docs, 10).collect()
    assert {r.doc_id: r.n_removed for r in found} == {**dict.fromkeys(range(20), 0), 20: 600}


@pytest.mark.parametrize("operator", [exact_duplicate_groups, near_duplicate_groups, without_repeated_lines,
                                      without_repeated_passages])
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "some words without an id", None, None), (1, None, None, None), (1, None, None, None)]
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == 3
