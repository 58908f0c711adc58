"""Raw documents to training batches, in five stages.

``run`` applies ``STAGES`` to the ``documents`` table.  Every stage takes the
documents that the one before kept, is written to the shared working folder
and read again, so a lost executor or a failed stage repeats no earlier one.
The first stage gives every row a key of its own, by which all stages decide,
so rows that repeat a ``doc_id`` or have none are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.decontamination import find_benchmark_passages
from tallyrank.llm.exact_duplicates import exact_duplicate_groups
from tallyrank.llm.languages import UNDETERMINED, identify_languages, learn_profiles
from tallyrank.llm.near_duplicates import near_duplicate_groups
from tallyrank.llm.packing import pack_documents
from tallyrank.llm.tables import corpus_table, written


#: Says in a column's metadata that it is the key of the rows, which its name alone does not.
KEY_MARK = "pipeline_row_key"


def _key(docs: DataFrame) -> str | None:
    """The name of the column with the rows' keys, if an earlier stage gave them."""
    return next((field.name for field in docs.schema if field.metadata.get(KEY_MARK)), None)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a written key for each row, under a name that no other column has."""
    if _key(docs):
        return docs
    name = "_row_key"
    while name in docs.columns:
        name += "_"
    keyed = docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {KEY_MARK: True})
    return written(keyed, "row-keys")


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key in place of ``doc_id``."""
    return docs.withColumn("doc_id", F.col(_key(docs)))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are the ``doc_id`` of ``dropped``."""
    key = _key(docs)
    return docs.join(dropped.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, and name the language of those that lack it.

    Null texts and texts without a letter are in no language.  Languages are
    learned from the documents that name theirs.
    """
    docs = _keyed(docs)
    profiles = learn_profiles(docs)
    if not profiles:  # no row names its language, so letters alone decide
        return docs.where(F.col("text").rlike(r"\p{L}"))
    key = _key(docs)
    found = identify_languages(_by_key(docs), profiles).where(F.col("lang_pred") != UNDETERMINED)
    language = F.coalesce(docs["lang"], found["lang_pred"]).alias("lang")
    return docs.join(found, docs[key] == found["doc_id"]).select(
        [language if name == "lang" else docs[name] for name in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest ``doc_id`` of those with equal texts."""
    docs = _keyed(docs)
    key = _key(docs)
    groups = exact_duplicate_groups(docs.withColumn("doc_id", F.struct("doc_id", key)))
    return _without(docs, groups.where("not kept").select(F.col("doc_id")[key].alias("doc_id")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of those linked by similar sets of five-word shingles."""
    docs = _keyed(docs)
    key = _key(docs)
    groups = near_duplicate_groups(_by_key(docs)).select(F.col("doc_id").alias(key), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    kept = (groups.join(docs.select(key, "doc_id"), key)
            .groupBy("component_id").agg(F.min(place).alias("first")).select(F.col("first")[key].alias(key)))
    return docs.join(kept, key, "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = _keyed(docs)
    found = find_benchmark_passages(_by_key(docs), corpus_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def in_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the remaining documents to training batches."""
    return pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", in_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batches of ``documents``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
