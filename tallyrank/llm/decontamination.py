"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Texts are normalised to lower-case words of letters, digits and non-ASCII
characters.  Every run of ten item words is one pattern of the automaton,
which finds all of them in one pass over a document.  Hits are reported as
words and as places in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table
from tallyrank.llm.words import FOLD_CASE

#: Characters of item text in one automaton; more items are searched in further passes.
AUTOMATON_CHARS = 8_000_000

_NORMAL = bytes(FOLD_CASE[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

FOUND = "array<struct<first:int,last:int,item:string>>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def build_automaton(items: list[tuple[str, bytes]], window: int) -> ahocorasick.Automaton | None:
    """An automaton of all windows of the items; None if no item has a word.

    A pattern is a window's words, each between spaces, as bytes read as
    Latin-1.  Its value is its length in words and the items that hold it.
    """
    holders = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders[tuple(words[i:i + window])].add(item)
    if not holders:
        return None
    automaton = ahocorasick.Automaton()
    for words, own in holders.items():
        automaton.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), sorted(own)))
    automaton.make_automaton()
    return automaton


def find_windows(words: list[bytes], automaton: ahocorasick.Automaton) -> list[dict]:
    """Maximal runs of words covered by windows of one item: first, last (exclusive), item."""
    line = b" " + b" ".join(words) + b" "
    hits = list(automaton.iter(line.decode("latin-1")))
    if not hits:
        return []
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    runs: dict[str, list[list[int]]] = defaultdict(list)
    for last, (end, (length, items)) in zip(np.searchsorted(spaces, [end for end, _ in hits]).tolist(), hits):
        for item in items:
            own = runs[item]
            if own and last - length <= own[-1][1]:
                own[-1][0], own[-1][1] = min(own[-1][0], last - length), last
            else:
                own.append([last - length, last])
    return [{"first": a, "last": b, "item": item} for item, own in runs.items() for a, b in own]


def _summary(text: bytes, n_words: int, found: list[dict]) -> dict:
    """Word count, hit words and passages (places in the original text) of one document."""
    hit = np.zeros(n_words + 1, dtype=np.int8)
    for run in found:
        hit[run["first"]:run["last"]] = 1
    passages = []
    if found:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit))))
        places = [m.span() for m in _WORD.finditer(text.decode())]
        passages = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
    return {"n_words": n_words, "n_hit": int(hit.sum()), "items": sorted({run["item"] for run in found}),
            "passages": passages}


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where ``items(item_id, text)`` occur in the whole texts of ``docs(doc_id, text)``.

    An item occurs where ``window`` of its consecutive words do, or all its
    words if it has fewer.  Returns for every row of ``docs``: ``doc_id,
    n_words, n_hit`` (words inside an occurrence), ``items`` (ids as strings,
    sorted) and ``passages`` (start and end in characters of the original
    text).  Null and empty texts have no words, on either side; an item
    without an id is reported with an empty one.  Other columns are ignored and
    repeated rows are each returned.

    Items are sent to the tasks in blocks of at most ``AUTOMATON_CHARS``
    characters or one item, with one automaton and one pass over the documents
    for each block.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where(
        "text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // AUTOMATON_CHARS if size > AUTOMATON_CHARS else 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    schema = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                        ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    found_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("item", pa.string())]))

    def scan(number: int):
        own = [(r.item_id, r.text.encode()) for r in items.where(block == number).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(own)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(shared.value, window)
            for batch in batches:
                texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
                before = batch.column("found").to_pylist()
                words = [normal_words(t) for t in texts]
                found = [a + (find_windows(w, automaton) if automaton else []) for a, w in zip(before, words)]
                if number < blocks - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id"), batch.column("text"), pa.array(found, found_type)],
                        ["doc_id", "text", "found"])
                else:
                    rows = [_summary(t, len(w), f) for t, w, f in zip(texts, words, found)]
                    told = pa.RecordBatch.from_pylist(rows, schema)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *told.columns],
                                                     ["doc_id", *schema.names])

        return search

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.array().cast(FOUND).alias("found"))
    for number in range(blocks - 1):
        rows = rows.mapInArrow(scan(number), f"doc_id long, text string, found {FOUND}")
    return rows.mapInArrow(scan(blocks - 1), "doc_id long, n_words long, n_hit long, items array<string>, "
                                             "passages array<struct<start:long,end:long>>")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in ``documents``, as one row per document."""
    found = find_benchmark_passages(corpus_table(spark, data_dir, "documents"),
                                    corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "passages")
