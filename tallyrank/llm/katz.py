"""Word n-gram language models with Katz backoff.

Small counts are discounted by Good-Turing estimates, and what a context gives
up is shared among the words not seen after it in proportion to the next lower
order.  The backoff weights are computed from the probabilities themselves, so
those of each context add up to one.

Texts are kept in blocks.  A block asks for the counts of its distinct n-grams
with sorted, packed hashes, about five bytes each, dealt to tasks by ranges of
the hash.  The answers are counts in the same order, so no hash travels back and
an n-gram that every document holds is one entry for each block.  The block then
scores its own tokens; only contexts in which a word is new need another join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table, written
from tallyrank.llm.words import as_bytes, hash_words, mix, pack_numbers, runs, unpack_numbers

#: Counts above this are taken as they are, but for one occurrence of the context kept for new words (Katz's k).
RELIABLE = 5
#: Text bytes of one block.
BLOCK_BYTES = 4 << 20
#: Text bytes whose n-grams one group counts, on average.
COUNTED_BYTES = 16 << 20
_EDGE = np.uint64(0x5851F42D4C957F2D)  # stands before the first and after the last word


def discounts(counts_of_counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing factors for the counts 1 to ``RELIABLE``.

    ``counts_of_counts`` says how many n-grams occur once, twice and so on.  Where
    they are too few or too irregular for a factor between 0 and 1, the count
    gives up half an occurrence.
    """
    n = counts_of_counts
    limit = (RELIABLE + 1) * n.get(RELIABLE + 1, 0) / n[1] if n.get(1) else 1
    factors = {}
    for r in range(1, RELIABLE + 1):
        turing = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 0
        factor = (turing - limit) / (1 - limit) if limit < 1 else 0
        factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return factors


def text_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Many documents a row: ``block, doc_ids, held_out, sizes, texts`` (compressed)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for low, high in runs(texts, BLOCK_BYTES):
                row = {"block": number, "doc_ids": batch.column("doc_id")[low:high].to_pylist(),
                       "held_out": batch.column("held_out")[low:high].to_pylist(),
                       "sizes": [len(t) for t in texts[low:high]],
                       "texts": pa.compress(b"".join(texts[low:high]), "zstd", asbytes=True)}
                number += 1
                yield pa.RecordBatch.from_pylist([row], _BLOCK)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out")).mapInArrow(
        pack, "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, texts binary")


_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                    ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())])


class BlockTokens:
    """The tokens of a block: A-Z lower-cased words, and an end after each document.

    ``doc`` and ``place`` say where each token stands.  ``grams[k]`` are hashes of
    the tokens with k words of context, ``contexts[k]`` those of the contexts alone.
    """

    def __init__(self, row: dict, order: int):
        sizes = row["sizes"]
        joined, ends = pa.decompress(row["texts"], sum(sizes), "zstd", asbytes=True), np.cumsum(sizes).tolist()
        texts, words, counts = [joined[e - n:e] for e, n in zip(ends, sizes)], [], []
        for low, high in runs(texts):
            hashes, bounds = hash_words(texts[low:high], fold_case=True)
            words.append(np.insert(hashes, bounds[1:], _EDGE))
            counts.append(np.diff(bounds) + 1)
        words, counts = np.concatenate(words), np.concatenate(counts)
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), counts)
        self.place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.contexts, self.grams = [np.zeros(len(words), dtype=np.uint64)], [mix(words)]
        for k in range(1, order):
            before = np.full(len(words), _EDGE)
            before[k:] = np.where(self.place[k:] >= k, words[:-k], _EDGE)
            self.contexts.append(mix(self.contexts[-1] + before * np.uint64(2 * k + 1)))
            self.grams.append(mix(self.contexts[-1] + self.grams[0]))


def count_ngrams(blocks: DataFrame, order: int, tasks: int) -> DataFrame:
    """Counts of all n-grams in documents that are not held out.

    Returns ``k, part, block, counts, totals``: for k words of context and a range
    of hashes, the count of each n-gram of ``block`` by rising hash, doubled, and
    one more in the first block that holds it.  One row of each ``k, part`` has
    ``totals``: tokens, distinct n-grams, and those that occur 1, 2 .. 6 times.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens = BlockTokens(row, order)
                learned = ~np.array(row["held_out"])[tokens.doc]
                for k, grams in enumerate(tokens.grams):
                    keys, at = np.unique(grams, return_inverse=True)
                    n = np.bincount(at, weights=learned, minlength=len(keys)).astype(np.int64)
                    parts = ((keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
                    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)]
                    rows = [(k, int(parts[a]), row["block"], pack_numbers(np.diff(keys[a:b], prepend=np.uint64(0))),
                             pack_numbers(n[a:b])) for a, b in zip(cuts, cuts[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ASKED.types)], schema=_ASKED)

    def answer(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        keys = [np.cumsum(unpack_numbers(r["keys"]), dtype=np.uint64) for r in asked]
        sizes = [len(x) for x in keys]
        found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(at, weights=np.concatenate([unpack_numbers(r["n"]).view(np.int64) for r in asked])).astype(np.int64)
        counts = 2 * n[at]
        counts[first] += 1
        few = np.bincount(n[n <= RELIABLE + 1], minlength=RELIABLE + 2)[1:]
        totals = [[int(n.sum()), int((n > 0).sum()), *few.tolist()], *[None] * (len(asked) - 1)]
        answers = [pack_numbers(c) for c in np.split(counts, np.cumsum(sizes)[:-1])]
        return table.select(["k", "part", "block"]).append_column("counts", pa.array(answers, pa.binary())).append_column(
            "totals", pa.array(totals, pa.list_(pa.int64())))

    return blocks.mapInArrow(ask, "k int, part int, block long, keys binary, n binary").groupBy("k", "part").applyInArrow(
        answer, "k int, part int, block long, counts binary, totals array<long>")


_ASKED = pa.schema([("k", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])


class Estimates:
    """Discounted probabilities, from the totals of each order."""

    def __init__(self, totals: list[list[int]]):
        self.tokens, self.types = totals[0][:2]
        self.factors = []
        for own in totals:
            factors = discounts(dict(enumerate(own[2:], 1)))
            self.factors.append(np.array([0.0, *factors.values()]))
        few = np.arange(1, RELIABLE + 1) * totals[0][2:2 + RELIABLE]
        known = (few @ self.factors[0][1:] / self.tokens + (self.tokens - few.sum()) / (self.tokens + 1)) if self.tokens else 0
        self.unseen = float(1 - known)  # shared by all words not learned

    def given(self, k: int, n: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        """Probability of words seen ``n`` times in a context seen ``of`` times; 0 for those not seen."""
        few = self.factors[k][np.minimum(n, RELIABLE)] * n / np.maximum(of, 1)
        return np.where(n > RELIABLE, n / (of + 1), few)


_SCORED = pa.schema([("kind", pa.string()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64()), ("context", pa.int64()),
                     ("seen", pa.float64()), ("lower", pa.float64())])


def _rows(kind: str, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns["kind"] = pa.array([kind] * n)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCORED], schema=_SCORED)


def _score_block(row: dict, estimates: Estimates) -> Iterator[pa.RecordBatch]:
    """Scores of the documents, contexts to back off from, and sums of the n-grams that this block is first to hold."""
    order = len(estimates.factors)
    tokens, ids = BlockTokens(row, order), pa.array(row["doc_ids"], pa.int64())
    answers = sorted(row["answers"], key=lambda a: (a["k"], a["part"]))
    of, lower_p = estimates.tokens, None
    for k in range(order):
        counts = np.concatenate([unpack_numbers(a["counts"]) for a in answers if a["k"] == k]).astype(np.int64)
        _, first, at = np.unique(tokens.grams[k], return_index=True, return_inverse=True)
        n = (counts >> 1)[at]
        p = estimates.given(k, n, of)
        if k == 0:
            known, documents = n, n[-1]  # the last token is an end, of which each document has one
            log_p = np.log10(np.where(n > 0, p, estimates.unseen))
        else:
            log_p = np.where(n > 0, np.log10(np.where(n > 0, p, 1)), log_p)
            new = (n == 0) & (of > 0)
            yield _rows("back off", doc_id=ids.take(pa.array(tokens.doc[new])), context=tokens.contexts[k][new].view(np.int64))
            own = first[(counts & 1 == 1) & (counts > 1)]
            contexts, at = np.unique(tokens.contexts[k][own], return_inverse=True)
            yield _rows("context", context=contexts.view(np.int64), seen=np.bincount(at, p[own], len(contexts)),
                        lower=np.bincount(at, lower_p[own], len(contexts)))
        # a context occurs as often as the n-gram that it is
        of, lower_p = np.where(tokens.place > 0, np.concatenate(([0], n[:-1])), documents), p
    base = np.log10(known + 1) - np.log10(estimates.tokens + estimates.types + 1)
    total = lambda values: np.bincount(tokens.doc, values, len(ids))
    yield _rows("document", doc_id=ids, n_tokens=np.bincount(tokens.doc, minlength=len(ids)),
                n_known=total(known > 0).astype(np.int64), base_score=total(base), score=total(log_p))


def score_documents(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """Score all of ``docs(doc_id, text)`` by a model of those not ``held_out``.

    ``held_out`` is a condition on ``doc_id``; where it is null the document is
    learned from.  Returns one row for each ``doc_id``: ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``.  ``score`` is the log10
    probability under the model of ``order`` words and ``base_score`` that of
    single words with one added to each count.  All words not learned share one
    probability; with nothing learned, every token has probability one.

    Null and empty texts are one end token.  Rows that repeat a ``doc_id`` are
    scored as one document; documents without a ``doc_id`` too.  Other columns
    are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    blocks = written(text_blocks(docs, held_out), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    counts = written(count_ngrams(blocks, order, 1 + size // COUNTED_BYTES), "ngram-counts")
    sums = counts.where("totals is not null").groupBy("k").agg(
        *[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(RELIABLE + 3)])
    found = {k: totals for k, *totals in sums.collect()}
    estimates = Estimates([found.get(k, [0] * (RELIABLE + 3)) for k in range(order)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _score_block(batch.slice(i, 1).to_pylist()[0], estimates)

    answers = counts.groupBy("block").agg(F.collect_list(F.struct("k", "part", "counts")).alias("answers"))
    scored = written(blocks.join(answers, "block").mapInArrow(
        score, "kind string, doc_id long, n_tokens long, n_known long, base_score double, score double, context long, "
               "seen double, lower double"), "block-scores")
    left, lower_left = 1 - F.sum("seen"), F.greatest(1 - F.sum("lower"), F.lit(1e-12))
    weights = scored.where("kind = 'context'").groupBy("context").agg(F.log10(left / lower_left).alias("weight"))
    backed_off = scored.where("kind = 'back off'").select("doc_id", "context").join(weights, "context")
    rows = scored.where("kind = 'document'").select("doc_id", "n_tokens", "n_known", "base_score", "score").unionByName(
        backed_off.select("doc_id", F.col("weight").alias("score")), allowMissingColumns=True)
    return rows.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(estimates.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of ``documents`` by a two-gram model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(corpus_table(spark, data_dir, "documents"), held_out)
