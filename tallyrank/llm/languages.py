"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, most
frequent first.  A text gets the language whose profile has the text's own
most frequent n-grams least out of place (Cavnar and Trenkle, "N-Gram-Based
Text Categorization").
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table
from tallyrank.llm.words import runs

PROFILE_SIZE = 400
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each code point; 0 where it is no letter."""
    lower = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(0x110000))
    return np.fromiter((ord(x[0]) for x in lower), dtype=np.uint32, count=0x110000)


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters, as numbers, and how often each occurs.

    Anything between letters counts as one word end, which may open or close an
    n-gram but not stand inside it.
    """
    codes = _letters()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)]
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))]
    one, two = codes[codes > 0], codes[:-1] << np.uint64(21) | codes[1:]
    three = (codes[:-2] << np.uint64(42) | two[1:])[codes[1:-1] > 0]
    return np.unique(np.concatenate((one, two, three)), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """The profile of each ``lang`` over the whole texts of ``docs(text, lang)``.

    Rows without a language teach nothing.  N-grams are counted in every task
    and summed by Spark; only the profiles, of at most 400 n-grams a language,
    reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                for low, high in runs(own):
                    grams, counts = ngram_counts(b" ".join(own[low:high]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
                        ["lang", "gram", "n"])

    counts = (docs.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE)
    profiles = defaultdict(list)
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles[row.lang].append(row.gram)
    return dict(profiles)


class Profiles:
    """Profiles as one table of ranks, to compare a text with all of them at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for own in profiles.values() for g in own], dtype=np.uint64))
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1, dtype=np.int64)
        for i, name in enumerate(self.names):
            own = np.array(profiles[name], dtype=np.uint64)
            self.ranks[i, np.searchsorted(self.grams, own)] = np.arange(len(own))

    def identify(self, text: bytes) -> tuple[str, float]:
        """The nearest language, and how much of the greatest distance it stays below."""
        grams = _ranked(*ngram_counts(text))
        grams = grams[grams > 0]
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, grams)
        at[np.append(self.grams, 0)[at] != grams] = len(self.grams)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(grams)))).sum(axis=1)
        best = int(np.argmin(distance))
        return self.names[best], float(1 - distance[best] / (PROFILE_SIZE * len(grams)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is 1 for a text whose n-grams rank exactly as in the profile and 0
    for one that shares none.  A text that is null or has no letter is ``und``
    with score 0, and so is every text if there are no profiles.  Equally near
    languages: the first by name.  Repeated rows are each returned.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.identify(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of ``documents``, learned from two thirds of them.

    The third whose ``crc32(doc_id) mod 3`` is 1 is held out for measuring.
    """
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
