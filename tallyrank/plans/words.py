"""Word counts over a text feed.

Lines are tokenised (lower case, ASCII word characters, Java split edge
rules), and tokens are counted in total, per 10-second window sliding by 5
seconds of arrival time, or per hour for the trending list.  A bounded-error
variant reports the frequent tokens of corpora too large to count exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.render import word_count_line
from tallyrank.functions.text import tokenize, tokens_without_empty
from tallyrank.operators.heavy import heavy_hitters
from tallyrank.operators.ranking import top_n
from tallyrank.operators.windows import windowed_counts, with_window_bounds
from tallyrank.sources.tables import read_table

WINDOW_SIZE = "10 seconds"
WINDOW_SLIDE = "5 seconds"
TRENDING_WINDOW = "1 hour"
TRENDING_N = 10


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id, arrival_ts, word``."""
    return lines.select("line_id", "arrival_ts", F.explode(tokenize("value")).alias("word"))


def word_window_counts(lines: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """``window_start_ms, window_end_ms, word, word_count`` on arrival time."""
    counts = windowed_counts(line_tokens(lines), "arrival_ts", ["word"], size, slide, "word_count")
    return with_window_bounds(counts).select("window_start_ms", "window_end_ms", "word", "word_count")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's tokens, in order, repeats kept."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("line_id", tokenize("value").alias("tokens"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all lines, the empty token included."""
    tokens = line_tokens(read_table(spark, data_dir, "text_lines"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 10-second window sliding by 5 seconds of arrival time."""
    return word_window_counts(read_table(spark, data_dir, "text_lines"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Counts rendered as ``(word,count)`` text lines."""
    return counts.select("window_end_ms", "word", "word_count",
                         word_count_line("word", "word_count").alias("line"))


def trending_words(spark: SparkSession, data_dir: str, n: int = TRENDING_N) -> DataFrame:
    """The ten most frequent words of every hour of arrival time (ties by word)."""
    lines = read_table(spark, data_dir, "text_lines")
    words = lines.select("arrival_ts", F.explode(tokens_without_empty("value")).alias("word"))
    counts = with_window_bounds(windowed_counts(words, "arrival_ts", ["word"], TRENDING_WINDOW,
                                                None, "word_count"), end=None)
    ranked = top_n(counts, ["window_start_ms"], "word_count", "word", n)
    return ranked.select("window_start_ms", "rank", "word", "word_count")


def approx_token_counts(spark: SparkSession, data_dir: str, support: float = 0.001,
                        error: float = 0.0002) -> DataFrame:
    """Tokens with a share of at least ``support`` of all tokens, counted with
    an error of at most ``error`` times the total."""
    tokens = line_tokens(read_table(spark, data_dir, "text_lines")).select("word")
    hits = heavy_hitters(tokens, [], "word", support, error)
    return hits.select("word", "est_count", F.col("group_total").alias("total_tokens"))


# -- reference SQL (DuckDB, tables registered as views) ------------------------

# full Unicode lower case maps U+0130 to 'i' followed by U+0307
_TOKENS_SQL = """
SELECT line_id, arrival_ts, CASE
  WHEN value = '' THEN ['']
  WHEN NOT regexp_matches(low, '[A-Za-z0-9_]') THEN []::VARCHAR[]
  ELSE string_split_regex(regexp_replace(low, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
END AS tokens
FROM (SELECT *, lower(replace(value, chr(304), 'i' || chr(775))) AS low FROM text_lines)
"""

LINE_TOKENS_SQL = f"SELECT line_id, tokens FROM ({_TOKENS_SQL})"

TOKEN_TOTALS_SQL = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest(tokens) AS word FROM ({_TOKENS_SQL}))
GROUP BY word
"""

SLIDING_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT epoch_us(arrival_ts) AS us, unnest(tokens) AS word FROM ({_TOKENS_SQL})),
w AS (SELECT word, (us // 5000000 - i) * 5000 AS ws FROM t, range(0, 2) r(i))
SELECT ws AS window_start_ms, ws + 10000 AS window_end_ms, word, count(*) AS word_count
FROM w GROUP BY ALL
"""

TRENDING_WORDS_SQL = f"""
WITH t AS (SELECT epoch_us(arrival_ts) // 3600000000 * 3600000 AS ws, unnest(tokens) AS word
           FROM ({_TOKENS_SQL})),
c AS (SELECT ws, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL)
SELECT ws AS window_start_ms, rank, word, n AS word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, word) - 1 AS rank FROM c
) WHERE rank < 10
"""
