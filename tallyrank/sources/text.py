"""Text feeds read from files.

A feed lands as text files in a folder; each line is a record.  A line's
arrival time is the modification time of the file that brought it, which is
when the line became visible to readers.  The same reader serves a batch
read and a stream over a growing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_file_lines(spark: SparkSession, path: str, streaming: bool = False,
                    line_sep: str = "\n") -> DataFrame:
    """``arrival_ts, value`` for every line of the text files under ``path``."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.option("lineSep", line_sep).text(path)
    return lines.select(F.col("_metadata.file_modification_time").alias("arrival_ts"), "value")
