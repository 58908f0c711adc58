"""Word tokeniser.

A line is lower-cased with full Unicode rules and split on runs of non-word
characters, where only ASCII letters, digits and underscore are word
characters.  Edge rules follow Java's ``String.split("\\W+")``: a line that
starts with a separator yields a leading empty token, trailing separators
yield nothing, an empty line yields one empty token, and a line without any
word character yields no token.  Everything is a Spark SQL expression, so
tokenising runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrank.functions.time import col_of

WORD_CHAR = "[A-Za-z0-9_]"
SEPARATOR = "[^A-Za-z0-9_]+"


def _without_empty_end(parts: Column) -> Column:
    """Separators at the end leave one empty part behind the last word."""
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)


def tokenize(value: Column | str, pattern: str = SEPARATOR, word_char: str = WORD_CHAR) -> Column:
    """``array<string>`` of the lower-cased tokens of a line."""
    v = col_of(value)
    low = F.lower(v)
    # named by a lambda, the parts are split once and not again wherever they are used
    ended = F.transform(F.array(F.split(low, pattern, -1)), _without_empty_end)[0]
    return (
        F.when(v == F.lit(""), F.array(F.lit("")))
        .when(~low.rlike(word_char), F.array().cast("array<string>"))
        .otherwise(ended)
    )


def tokens_without_empty(value: Column | str) -> Column:
    """The tokens of a line with the empty token left out."""
    return F.filter(tokenize(value), lambda t: t != F.lit(""))
