"""A clean behaviour log: each row once, behaviours spelled alike, categories filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.time import utc_day
from tallyrank.plans.hot_items import BEHAVIORS
from tallyrank.session import run_folder
from tallyrank.sinks.commit import write_once
from tallyrank.sources.schemas import BEHAVIOR_LOG
from tallyrank.sources.tables import read_table

#: The last second of the year 9999.
LAST_SECOND = 253_402_300_799
#: Taken off both ends of a behaviour: spaces, tabs, line ends and double quotes.
STRAY = ' \t\r\n"'


def with_faults(log: DataFrame) -> DataFrame:
    """The log with its behaviours repaired and ``fault``: why a row can't be used, or NULL."""
    repaired = log.withColumn("behavior", F.lower(F.btrim("behavior", F.lit(STRAY))))
    known = F.coalesce(F.col("behavior").isin(*BEHAVIORS), F.lit(False))
    timed = F.coalesce(F.col("ts").between(0, LAST_SECOND), F.lit(False))
    return repaired.withColumn("fault", F.when(~known, "behavior").when(~timed, "time"))


def with_categories(rows: DataFrame, log: DataFrame) -> DataFrame:
    """``rows`` with missing categories replaced by the smallest one that ``log`` has for the item.

    Only the rows that lack a category meet the items, so an item with a large
    share of all rows isn't sent to one task for the rows that have theirs.
    """
    lacking = F.col("category_id").isNull()
    found = log.where(~lacking).groupBy("item_id").agg(F.min("category_id").alias("found"))
    filled = rows.where(lacking).join(found, "item_id", "left").withColumn("category_id", F.col("found"))
    return rows.where(~lacking).unionByName(filled.select(*rows.columns))


def curate_log(log: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the usable rows to ``folder/clean`` by UTC day, and the others with their
    fault to ``folder/unusable``; returns both tables.

    Copies (equal ``log_offset``) count once.  A table that an earlier run has
    committed there is kept, so that a job that was stopped can be run again.
    """
    spark = log.sparkSession
    rows = with_faults(log)
    usable = with_categories(rows.where("fault is null").drop("fault"), log)
    by_day = usable.dropDuplicates(["log_offset"]).withColumn("day", utc_day(F.col("ts") * 1000))
    # ranges of offsets within a day: a busy day is written by several tasks
    write_once(by_day.repartitionByRange("day", "log_offset"), f"{folder}/clean", partition_by=["day"])
    unusable = rows.where("fault is not null").dropDuplicates(["log_offset"])
    write_once(unusable, f"{folder}/unusable")
    return (spark.read.schema(by_day.schema).parquet(f"{folder}/clean"),
            spark.read.schema(unusable.schema).parquet(f"{folder}/unusable"))


def behavior_log_curation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The usable rows of the behaviour log, each once, written as a table by day."""
    clean, _ = curate_log(read_table(spark, data_dir, "behavior_log"), folder or run_folder(spark, "curated-log"))
    return clean.select(*BEHAVIOR_LOG.fieldNames())


# -- reference SQL (DuckDB, tables registered as views) ------------------------

CURATED_LOG_SQL = """
WITH c AS (SELECT item_id, min(category_id) AS found FROM behavior_log GROUP BY item_id),
r AS (SELECT DISTINCT ON (log_offset) * REPLACE (lower(trim(behavior, chr(32) || chr(9) || chr(10) || chr(13) || '"'))
        AS behavior) FROM behavior_log)
SELECT log_offset, user_id, item_id, coalesce(category_id, found) AS category_id, behavior, ts
FROM r JOIN c USING (item_id)
WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts BETWEEN 0 AND 253402300799
"""
