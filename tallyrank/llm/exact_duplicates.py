"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Each chunk is identified by a 64-bit hash, which
is verified: chunks are deduplicated by their text, and a hash that stands for
two texts is replaced by the text itself.  A document is then the ordered list
of its chunks' identifiers, its recipe, and documents are equal exactly if
their recipes are.  A passage's text crosses the network once for each task
that reads it, and long documents are compared without being moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table, written

# ASCII characters whose codes are multiples of four; five in a row end a chunk,
# which happens about once in a thousand characters of prose
_CUT = r"[\x04\x08\x0C\x10\x14\x18\x1C $(,048<@DHLPTX\\`dhlptx|]{5}"
CHUNKS = rf"(?s).{{0,4091}}?{_CUT}|.{{1,4096}}"


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() changes other letters too, but a text of single bytes has none
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def exact_duplicate_groups(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are identical but for the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  A null text counts as empty.  Rows that repeat a ``doc_id`` count as
    documents of their own; a null ``doc_id`` is only kept where its whole
    group has none.
    """
    texts = docs.select(F.col("doc_id").alias("doc_id"), fold_ascii_case(F.col("text")).alias("body"))
    cut = texts.select("doc_id", "body", F.regexp_extract_all("body", F.lit(CHUNKS), 0).alias("chunks"))
    recipes = written(cut.select("doc_id", F.sha2("body", 256).alias("text_sha256"),
                                 F.transform("chunks", lambda chunk: chunk_hash(chunk)).alias("recipe")), "recipes")

    chunks = cut.select("doc_id", F.posexplode("chunks").alias("place", "chunk")).withColumn(
        "hash", chunk_hash(F.col("chunk")))
    ambiguous = written(chunks.groupBy("hash").agg(F.count_distinct("chunk").alias("n_texts"))
                        .where("n_texts > 1").select("hash"), "ambiguous-hashes")
    nothing = F.array().cast("array<struct<place:int,chunk:string>>")
    if ambiguous.isEmpty():
        identified = recipes.withColumn("spelled", nothing)
    else:
        spelled = (chunks.join(ambiguous, "hash", "left_semi").groupBy("doc_id")
                   .agg(F.sort_array(F.collect_set(F.struct("place", "chunk"))).alias("words")))
        identified = recipes.join(spelled, "doc_id", "left").withColumn("spelled", F.coalesce("words", nothing))

    groups = identified.groupBy("recipe", "spelled").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return identified.join(groups, ["recipe", "spelled"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups of ``documents``."""
    return exact_duplicate_groups(corpus_table(spark, data_dir, "documents"))
