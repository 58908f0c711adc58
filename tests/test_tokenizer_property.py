"""The tokeniser against a plain-Python model of Java's String.split(\"\\\\W+\")
after a full Unicode lower case, on random lines mixing word characters,
separators, accents, CJK, carriage returns and the dotted capital I."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.functions.text import tokenize

ALPHABET = list("aZ9_ ,.!\t\r") + ["é", "中", "İ", "Σ", "ß"]
SEPARATOR = re.compile(r"[^A-Za-z0-9_]+")


def java_split_tokens(line: str) -> list[str]:
    low = line.lower()
    if low == "":
        return [""]
    parts = SEPARATOR.split(low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40))
def test_tokeniser_matches_java_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", tokenize("value").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split_tokens(line), (line, got[i])
