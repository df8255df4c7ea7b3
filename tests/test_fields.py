"""Field splitting and validation agree with a brute-force statement of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keytally.functions.fields import field_at, field_count, has_fields, parse_integer, split_fields
from keytally.functions.validation import valid_country, valid_population_text


def brute_force_split(line: str, sep: str) -> list[str]:
    """Split at every separator, then drop trailing empty fields.

    A line with no separator at all is one field, even when empty.
    """
    if sep not in line:
        return [line]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_brute_force_split_examples():
    assert brute_force_split("A,", ",") == ["A"]
    assert brute_force_split("", ",") == [""]
    assert brute_force_split(",,,", ",") == []
    assert brute_force_split(",A", ",") == ["", "A"]


ALPHABET = st.sampled_from([",", "\t", "a", "B", "7", " ", "\r", "é", '"', "-", "_", "٥"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(LINES, st.sampled_from([",", "\t"]))
def test_split_matches_brute_force(spark, lines, sep):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = df.select(
        "i",
        split_fields("value", sep).alias("p"),
        field_count("value", sep).alias("n"),
        F.array(*[has_fields("value", sep, k) for k in range(6)]).alias("at_least"),
        F.array(*[field_at("value", sep, k) for k in range(4)]).alias("heads"),
    ).collect()
    for row in got:
        expected = brute_force_split(lines[row.i], sep)
        assert row.n == len(expected)
        if expected:
            assert list(row.p) == expected
        assert list(row.at_least) == [len(expected) >= k for k in range(6)]
        for k in range(min(4, len(expected))):
            assert row.heads[k] == expected[k]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=11), min_size=1, max_size=30))
def test_validation_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = df.select(
        "i",
        valid_country(F.col("v")).alias("c"),
        valid_population_text(F.col("v")).alias("p"),
        parse_integer(F.col("v"), "bigint").alias("x"),
    ).collect()
    for row in got:
        v = values[row.i]
        assert row.c == bool(re.fullmatch(r"[A-Za-z0-9_-]+", v, flags=re.ASCII))
        assert row.p == bool(re.fullmatch(r"[0-9]{1,9}", v, flags=re.ASCII))
        expected = int(v) if re.fullmatch(r"-?[0-9]+", v, flags=re.ASCII) and abs(int(v)) < 2**63 else None
        assert row.x == expected
