"""Text sinks: one line per row in a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write ``line_col`` of every row as a line of text under ``path``.

    Lines are written in parallel, one file per partition, to a new folder; a
    job commit makes it appear complete or not at all.
    """
    df.select(line_col).write.option("lineSep", "\n").text(path)
