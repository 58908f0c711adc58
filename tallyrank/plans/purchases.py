"""How likely a carted item is bought within a day, learned from earlier carts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.windows import task_count
from tallyrank.plans.users import DAY_S, cart_outcomes
from tallyrank.session import run_folder
from tallyrank.sinks.tables import write_table
from tallyrank.sources.tables import read_table

#: Carts of the last 14 days are predicted from what was known before them.
PREDICTED_S = 14 * DAY_S
#: Days before a cart row whose activity tells how likely a purchase is.
RECENT_DAYS = 7
#: Whose activity counts: the user's with the item, the user's and the item's.
PARTIES = {"pair": ["user_id", "item_id"], "user": ["user_id"], "item": ["item_id"]}
SIGNS = [f"{party}_{kind}" for party in PARTIES for kind in ("rows", "buys")]


def dated_rows(log: DataFrame) -> DataFrame:
    """The user, item and day of every row with a time, and whether it is a cart row
    or a purchase.  Copies (equal ``log_offset``) count once."""
    rows = log.where(F.col("ts").isNotNull()).select(
        "log_offset", "user_id", "item_id", F.floor(F.col("ts") / DAY_S).alias("day"),
        (F.col("behavior") == "cart").alias("cart"), (F.col("behavior") == "buy").alias("buy"))
    return rows.repartition(task_count(rows), "log_offset").dropDuplicates(["log_offset"]).drop("log_offset")


def with_recent_activity(carts: DataFrame, rows: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """``carts`` with the logarithms of how many ``rows`` and purchases the user and the
    item had, together and each, on the ``days`` before the day of the cart row.

    Activity is counted per day first, so the window over a busy user or item
    holds one row for each day.  Only earlier days count, never later rows.  The
    number of tasks follows the rows, and only days with a cart row are joined.
    """
    tasks = task_count(rows)
    out = carts.withColumn("day", F.floor(F.col("ts") / DAY_S))
    for party, keys in PARTIES.items():
        before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
        daily = rows.repartition(tasks, *keys, "day").groupBy(*keys, "day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("buy").alias("buys"), F.count_if("cart").alias("carts"))
        recent = daily.repartition(tasks, *keys).select(
            *keys, "day", "carts", *[F.log1p(F.coalesce(F.sum(kind).over(before), F.lit(0))).alias(f"{party}_{kind}")
                                     for kind in ("rows", "buys")])
        out = out.join(recent.where("carts > 0").drop("carts"), [*keys, "day"])
    return out.drop("day")


def predict_purchases(log: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Chances of a purchase within a day: for the carts of the last 14 days whose day
    is over, with what happened, and for those that are still open.

    The model is a logistic regression over recent activity.  It learns from the
    carts whose day was over before those 14 days.  Without any, all chances are 0.
    """
    latest = log.agg(F.max("ts")).first()[0]
    split = F.lit(latest).cast("long") - PREDICTED_S
    rows = write_table(dated_rows(log), f"{folder}/rows")
    carts = write_table(with_recent_activity(cart_outcomes(log), rows), f"{folder}/carts")
    signs = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(carts)
    learned = signs.where(F.col("ts") + DAY_S <= split).withColumn("label", F.col("bought").cast("double"))
    asked = signs.where(F.col("ts") >= split)
    if learned.isEmpty():
        predicted = asked.withColumn("chance", F.lit(0.0))
    else:
        model = LogisticRegression(featuresCol="signs", regParam=1e-4).fit(learned)
        predicted = model.transform(asked).withColumn("chance", vector_to_array("probability")[1])
    rows = predicted.select("log_offset", "user_id", "item_id", "ts", "bought", F.col("chance").alias("probability"))
    over = F.col("ts") + DAY_S <= F.lit(latest).cast("long")
    return (rows.where(over).drop("ts"),
            write_table(rows.where(~over).drop("ts", "bought"), f"{folder}/open"))


def cart_purchase_prediction(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predicted and actual purchases of the carts of the last 14 days; the chances of
    carts that are still open are written to ``folder/open``."""
    over, _ = predict_purchases(read_table(spark, data_dir, "behavior_log"),
                                folder or run_folder(spark, "cart-purchases"))
    return over
