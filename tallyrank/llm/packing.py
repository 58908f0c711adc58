"""Batches of documents of similar length, with the least padding.

Documents are padded to the upper length of their bucket.  Which lengths bound
the buckets is decided by dynamic programming over the histogram of all
lengths, so no other choice of as many buckets pads less.  Inside a bucket,
documents fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table, written
from tallyrank.operators.ordering import with_group_position


def words_and_end() -> Column:
    """Words of ``text`` and one end token."""
    return F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1


def best_boundaries(histogram: Sequence[tuple[int, int]], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that pad least in total.

    ``histogram`` holds (length, documents).  A bucket over lengths i+1..j costs
    ``length[j] * (count[j] - count[i])`` tokens, where ``count`` runs up.  For a
    given number of buckets the best i for each j lies on the lower hull of
    lines in ``length[j]``, which is followed once from left to right.
    """
    histogram = sorted(histogram)
    lengths = [0] + [length for length, _ in histogram]
    count = [0]
    for _, n in histogram:
        count.append(count[-1] + n)
    last = len(histogram)
    cost = [0] + [float("inf")] * last
    choices = []
    for _ in range(min(buckets, last)):
        hull: list[tuple[int, int, int]] = []  # slope, intercept, i; slopes fall
        now, choice, at = [0] + [0] * last, [0] * (last + 1), 0
        for j in range(1, last + 1):
            if cost[j - 1] != float("inf"):
                line = (-count[j - 1], cost[j - 1], j - 1)
                while len(hull) >= 2 and ((line[1] - hull[-2][1]) * (hull[-2][0] - hull[-1][0])
                                          <= (hull[-1][1] - hull[-2][1]) * (hull[-2][0] - line[0])):
                    hull.pop()
                hull.append(line)
            at = min(at, len(hull) - 1)
            value = lambda k: hull[k][0] * lengths[j] + hull[k][1]
            while at + 1 < len(hull) and value(at + 1) <= value(at):
                at += 1
            now[j], choice[j] = value(at) + lengths[j] * count[j], hull[at][2]
        cost = now
        choices.append(choice)
    bounds, j = [], last
    for choice in reversed(choices):
        if j:
            bounds.append(lengths[j])
            j = choice[j]
    return bounds[::-1]


def pack_documents(docs: DataFrame, n_tokens: Column | None = None, buckets: int = 16,
                   budget: int = 65_536, step: int = 8) -> DataFrame:
    """Assign every row of ``docs(doc_id, ...)`` to a batch.

    ``n_tokens`` gives a document's length; by default, the words of its text
    and one end token.  Returns ``doc_id, n_tokens, bucket_length`` (what it is padded to),
    ``batch`` (number inside the bucket), ``slot`` (place in the batch) and
    ``padding``.  A batch holds ``budget // bucket_length`` documents, at least
    one, so a document longer than the budget has a batch of its own.  Lengths
    are padded to multiples of ``step``, which also bounds the histogram that
    reaches the driver: one row for each multiple up to the longest document.

    An empty or null text has the length of the end token; a null length counts
    as 0.  Documents of one bucket are taken by ``doc_id``, null first, and
    repeated rows are packed one by one.
    """
    length = words_and_end() if n_tokens is None else n_tokens
    lengths = written(docs.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    padded = F.greatest(F.lit(1), F.ceil(F.col("n_tokens") / step)) * step
    histogram = lengths.groupBy(padded.alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    bounds = best_boundaries([(row.length, row.n) for row in histogram], buckets)
    bucket = F.coalesce(*[F.when(padded <= bound, bound) for bound in bounds], F.lit(0)).cast("long")
    placed = with_group_position(lengths.withColumn("bucket_length", bucket), ["bucket_length"], ["doc_id"])
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket_length")))
    return placed.select("doc_id", "n_tokens", "bucket_length", F.floor(F.col("position") / size).alias("batch"),
                         (F.col("position") % size).alias("slot"),
                         (F.col("bucket_length") - F.col("n_tokens")).alias("padding"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 65,536 padded tokens over ``documents`` in 16 length buckets."""
    return pack_documents(corpus_table(spark, data_dir, "documents"))
