"""Spelling variants: frequent words that differ by one letter, and which of them is the usual form.

Every word is a path in a trie of all words and, read backwards, in a second one.
All nodes of both are numbered.  A word with one letter skipped is then a pair of
numbers: the node before the letter and the backward node after it.  Words that
share such a pair differ in that letter only, and a word whose own nodes around a
position are the pair lacks the letter.  So neighbours meet on pairs of integers,
however long the words are, and no two words are compared.  A pair is shared by
at most one word for each letter and the one without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.tables import written
from tallyrank.session import shared_root

#: Maximal runs of these characters are words.
LETTERS = "A-Za-zÀ-ÿ"

_INDEX_BITS = 33  # ids hold a row's place in its partition in these, the partition above


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of the whole texts of ``docs(text)`` with A-Z lower-cased.

    Spark's own functions count them, in memory that it manages and can spill.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]+"), F.lit(0))
    lowered = F.translate("word", ascii_uppercase, ascii_lowercase)
    return (docs.select(F.explode(runs).alias("word")).select(lowered.alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


class _Trie:
    """Numbers the nodes of rising words as they appear; those of the first word are 0, 1, 2 ..."""

    def __init__(self):
        self.word, self.path, self.fresh = "", [0], 1

    def add(self, word: str) -> list[int]:
        """The nodes of ``word`` from the root to its end."""
        known = _shared(self.word, word)
        new = len(word) - known
        self.path = self.path[:known + 1] + list(range(self.fresh, self.fresh + new))
        self.word, self.fresh = word, self.fresh + new
        return self.path


def _shared(a: str, b: str) -> int:
    """How many letters ``a`` and ``b`` have in common at the start."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _renumbered(path: list[int], part: int, taken: list[int]) -> list[int]:
    """Numbers of a range as numbers of the whole trie; the range takes over ``taken`` for its first ones."""
    return [taken[x] if x < len(taken) else part << _INDEX_BITS | x for x in path]


def with_trie_nodes(words: DataFrame) -> DataFrame:
    """Add ``nodes``: the numbers of the trie nodes from the root to the end of each distinct ``word``.

    The words are dealt out by ranges of rising words, each of which numbers its
    own nodes.  With the ranges before it a range shares only nodes of its first
    word, down to the letter where the last word before it differs; it takes over
    their numbers.  For that, one path for each range passes through the driver.
    ``place`` is added as well: a number that rises with the word.
    """
    shared_root(words.sparkSession)
    placed = (words.repartitionByRange("word").sortWithinPartitions("word")
              .withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first, part = _Trie(), None, None
        for batch in batches:
            for word in batch.column("word").to_pylist():
                first = word if first is None else first
                trie.add(word)
            if batch.num_rows:
                part = batch.column("place")[0].as_py() >> _INDEX_BITS
        if first is not None:
            yield pa.record_batch([[part], [first], [trie.word], [trie.path]], schema=_EDGES)

    taken: dict[int, list[int]] = {}
    last, path = "", [0]
    for edge in sorted(placed.select("word", "place").mapInArrow(edges, EDGE_COLUMNS).collect()):
        taken[edge.part] = path[:_shared(last, edge.first) + 1]
        last, path = edge.last, _renumbered(edge.path, edge.part, taken[edge.part])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie()
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("place")[0].as_py() >> _INDEX_BITS
            paths = [_renumbered(trie.add(w), part, taken[part]) for w in batch.column("word").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(paths, pa.list_(pa.int64()))],
                                  [*batch.schema.names, "nodes"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    return placed.mapInArrow(number, f"{names}, nodes array<long>")


EDGE_COLUMNS = "part long, first string, last string, path array<long>"
_EDGES = pa.schema([("part", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("path", pa.list_(pa.int64()))])

# what a word is to a pair of nodes: it has no letter between them, has one, or has one that the next letter repeats
_LACKS, _HAS, _REPEATS = 0, 1, 2


def spelling_neighbours(words: DataFrame) -> DataFrame:
    """``place, word, n, n_near, nearest`` of the distinct ``words(word, n)``.

    Two words are near if one inserted, deleted or replaced letter tells them apart.
    ``n_near`` is 0 if there is none; ``nearest`` is ``struct<n, place>`` of the near
    word with the largest ``n`` (ties: the first in code-point order), with the sign
    of its place turned.
    """
    forward = written(with_trie_nodes(words), "word-tries")
    backward = with_trie_nodes(forward.select(F.reverse("word").alias("word"), F.col("place").alias("of")))
    both = forward.join(backward.select(F.col("of").alias("place"), F.reverse("nodes").alias("after")), "place")
    # in a run of equal letters, skipping any of them gives the same word: the last one stands for all
    letters = F.split("word", "")
    kind = F.zip_with(F.slice(letters, 1, F.length("word")), F.slice(letters, 2, F.length("word")),
                      lambda a, b: F.when(a == b, _REPEATS).otherwise(_HAS))
    size = F.length("word")
    skipped = F.arrays_zip(F.slice("nodes", 1, size).alias("p"), F.slice("after", 2, size).alias("s"), kind.alias("kind"))
    beside = F.arrays_zip(F.col("nodes").alias("p"), F.col("after").alias("s"),
                          F.array_repeat(F.lit(_LACKS), size + 1).alias("kind"))
    pairs = both.select("place", "n", F.inline(F.concat(skipped, beside)).alias("p", "s", "kind"))

    meeting = (pairs.groupBy("p", "s").agg(F.collect_list(F.struct("n", "place", "kind")).alias("words"))
               .where(F.size("words") > 1).select("words", F.explode("words").alias("w")))

    def near(other: F.Column) -> F.Column:
        here, there = F.col("w.kind"), other["kind"]
        return (other["place"] != F.col("w.place")) & (
            ((here != _LACKS) & (there != _LACKS)) | (here + there == _LACKS + _HAS))

    found = meeting.select("w.place", F.transform(F.filter("words", near), lambda o: F.struct(
        o["n"].alias("n"), (-o["place"]).alias("place"))).alias("near"))
    best = found.where(F.size("near") > 0).groupBy("place").agg(
        F.sum(F.size("near")).alias("n_near"), F.max(F.array_max("near")).alias("nearest"))
    return forward.drop("nodes").join(best, "place", "left").withColumn(
        "n_near", F.coalesce("n_near", F.lit(0)).cast("long"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every frequent word of ``docs(text)``.

    Words have at least ``min_length`` letters and stand at least ``min_count``
    times in all texts together.  A word's ``form`` is the most frequent near word,
    if that stands at least ``ratio`` times as often; ``root`` is where the forms
    lead, the word itself if it has none.  Null and empty texts have no words;
    repeated rows count each.  Returns ``word, n, n_near, form, form_n, root``.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever more frequent words")
    words = count_words(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    usual = F.col("nearest.n") >= F.col("n") * ratio
    known = written(spelling_neighbours(words).select(
        "place", "word", "n", "n_near", F.when(usual, -F.col("nearest.place")).alias("form_place"),
        F.when(usual, F.col("nearest.n")).alias("form_n")), "spellings")
    # each round doubles how many forms are followed; counts grow by the ratio with each form
    roots = known.where("form_place is not null").select("place", F.col("form_place").alias("root_place"))
    steps, most = 1, known.agg(F.max("n")).first()[0] or 0
    while min_count * ratio ** (steps + 1) <= most:
        further = roots.select(F.col("place").alias("root_place"), F.col("root_place").alias("further"))
        roots = written(roots.join(further, "root_place", "left").select(
            "place", F.coalesce("further", "root_place").alias("root_place")), "spelling-roots")
        steps *= 2
    names = known.select("place", "word")
    forms = names.select(F.col("place").alias("form_place"), F.col("word").alias("form"))
    ends = names.select(F.col("place").alias("root_place"), F.col("word").alias("root"))
    return (known.join(forms, "form_place", "left").join(roots, "place", "left").join(ends, "root_place", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
