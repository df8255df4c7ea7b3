"""Hand-built inputs for the parsing, validation, tie and NULL rules."""

import pytest
from pyspark.sql import functions as F

from keytally.operators.aggregates import argmax_by_key, count_above_by_key
from keytally.operators.ranking import top_with_ties, top_with_ties_by_group
from keytally.plans import city_lines
from keytally.sources.cities import city_line_errors
from keytally.sources.flights import malformed_flight_lines, parse_flight_lines

# Made-up flight lines: A and B tie; A repeats a flight with another time;
# C has the most lines but one flight; the rest are case, quote and short-line cases.
FLIGHT_LINES = [
    "C,F1,AAA,BBB,100,60", "C,F1,AAA,BBB,100,60", "C,F1,AAA,BBB,100,60", "C,F1,AAA,BBB,100,60",
    "A,F1,AAA,BBB,100,60", "A,F1,AAA,BBB,999,60", "A,F2,BBB,CCC,200,90",
    "B,F2,BBB,CCC,200,90", "B,F3,CCC,AAA,200,30",
    "a,F9", "\"Q,x\",F1", "D", "E,", "", ",,,",
]

# Made-up census lines: AA ties at the top and has the exact threshold; B-b_1
# has leading zeros and an extra field; OV overflows 32 bits; ZZ is all zero;
# then invalid countries and populations, and two short lines.
CITY_LINES = [
    "id\tcity\tcountry\tx\tpopulation",
    "1\tZeta\tAA\tx\t100001", "2\tNew Alpha\tAA\tx\t100001", "3\tEdge\tAA\tx\t100000",
    "4\tSmall\tB-b_1\tx\t007\textra",
    "5\tO1\tOV\tx\t999999999", "6\tO2\tOV\tx\t999999999", "7\tO3\tOV\tx\t999999999",
    "8\tGhost\tZZ\tx\t0",
    "9\tBad\tTwo Words\tx\t5", "10\tBad\tCôte\tx\t5", "11\tBad\tAA\tx\t-5",
    "12\tBad\tAA\tx\t+12", "13\tBad\tAA\tx\t1000000000", "14\tBad\t\tx\t5",
    "15\tShort\tAA", "16\tShort\tAA\tx\t",
    "17\tNewline\tAA\n\tx\t5", "18\tPadded\tAA\tx\t 5", "19\tCR\tAA\tx\t5\r", "20\tArabic\tAA\tx\t٥",
]


def lines_df(spark, values):
    return spark.createDataFrame(
        [(i, f"f{i // 5}", v) for i, v in enumerate(values)], "line_id bigint, source_file string, value string"
    )


def _key(row):
    return [(v is None, str(v)) for v in row]


def srt(values):
    return sorted(values, key=_key)


def rows(df):
    return srt(tuple(r) for r in df.collect())


def test_flight_line_errors(spark):
    got = rows(malformed_flight_lines(lines_df(spark, FLIGHT_LINES)).select("line_id", "reason"))
    assert got == [(11, "one_field"), (12, "one_field"), (13, "one_field"), (14, "no_fields")]


def test_parse_flight_lines_numbers(spark):
    # Made-up lines with odd numeric fields.
    df = lines_df(spark, ["P,F,O", "P,F,O,D,12.5,7", "P,F,O,D,-3,1450\r", "P,F,,,,", "P,F,O,D,99999999999999999999,2147483648", "P,F,O,D,+1,007,x"])
    got = [tuple(r) for r in parse_flight_lines(df).orderBy("line_id").select("origin", "destination", "departure_epoch", "duration_min").collect()]
    assert got == [
        ("O", None, None, None),
        ("O", "D", None, 7),
        ("O", "D", -3, None),
        (None, None, None, None),
        ("O", "D", None, None),
        ("O", "D", None, 7),
    ]


def test_population_by_country(spark):
    got = rows(city_lines.population_by_country(lines_df(spark, CITY_LINES)))
    assert got == [("AA", 300002), ("B-b_1", 7), ("OV", 2999999997), ("ZZ", 0)]


def test_largest_city_by_country(spark):
    got = rows(city_lines.largest_city_by_country(lines_df(spark, CITY_LINES)))
    assert got == [("AA", "New Alpha", 100001), ("B-b_1", "Small", 7), ("OV", "O1", 999999999), ("ZZ", "", 0)]


def test_large_cities_by_country(spark):
    got = rows(city_lines.large_cities_by_country(lines_df(spark, CITY_LINES)))
    assert got == [("AA", 2), ("B-b_1", 0), ("OV", 3), ("ZZ", 0)]


def test_census_summary_agrees(spark):
    got = rows(city_lines.census_summary(lines_df(spark, CITY_LINES)))
    assert got == [
        ("AA", 300002, "New Alpha", 100001, 2),
        ("B-b_1", 7, "Small", 7, 0),
        ("OV", 2999999997, "O1", 999999999, 3),
        ("ZZ", 0, "", 0, 0),
    ]


def test_city_line_errors_first_reason(spark):
    got = dict((r.line_id, r.reason) for r in city_line_errors(lines_df(spark, CITY_LINES)).collect())
    assert got[0] == "bad_population"  # the header line
    assert got[9] == got[10] == got[14] == got[17] == "bad_country"
    assert got[11] == got[12] == got[13] == got[18] == got[19] == got[20] == "bad_population"
    assert got[15] == got[16] == "short"
    assert set(got) == {0, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20}


def test_argmax_skips_null_values_and_prefers_named_city(spark):
    df = spark.createDataFrame(
        [("k", "a", None), ("k", "b", 1), ("m", None, 5), ("m", "z", 5), ("n", None, 3), (None, "q", -2)],
        "country string, city string, population bigint",
    )
    got = rows(argmax_by_key(df, "country", "city", "population"))
    assert got == srt([("k", "b", 1), ("m", "z", 5), ("n", None, 3), (None, "q", -2)])


def test_argmax_handles_extreme_values(spark):
    df = spark.createDataFrame(
        [("k", "lo", -(2**63)), ("k", "hi", 2**63 - 1), ("j", "only", -(2**63))], "g string, c string, v bigint"
    )
    assert rows(argmax_by_key(df, "g", "c", "v")) == [("j", "only", -(2**63)), ("k", "hi", 2**63 - 1)]


def test_count_above_keeps_zero_groups(spark):
    df = spark.createDataFrame([("a", 5), ("a", 10), ("b", 1), ("c", None)], "k string, v int")
    assert rows(count_above_by_key(df, "k", "v", 4, "n")) == [("a", 2), ("b", 0), ("c", 0)]


def test_top_with_ties_global_and_grouped(spark):
    df = spark.createDataFrame(
        [("a", "x", 3), ("b", "x", 3), ("c", "x", 1), ("d", None, 2), ("e", None, 2), ("f", "y", None)],
        "id string, g string, s int",
    )
    assert [r.id for r in top_with_ties(df, "s").orderBy("id").collect()] == ["a", "b"]
    assert [r.id for r in top_with_ties_by_group(df, "g", "s").orderBy("id").collect()] == ["a", "b", "d", "e"]
    assert top_with_ties(df.where("false"), "s").count() == 0
