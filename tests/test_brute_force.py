"""Line jobs against plain-Python versions of their rules, on random landed lines."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.plans import city_lines

from .test_fields import brute_force_split

IDS = st.sampled_from(["A", "B", "b", "A ", "", "Ä", '"Q'])
FLIGHTS = st.sampled_from(["F1", "F2", "F3", "f1", "F1\r", ""])
FLIGHT_LINE = st.one_of(
    st.builds(lambda p, f, rest: ",".join([p, f] + rest), IDS, FLIGHTS, st.lists(st.sampled_from(["X", "", "9"]), max_size=4)),
    st.sampled_from(["", ",,", "A", "A,", "B,,"]),
)
COUNTRIES = st.sampled_from(["AA", "B-b_1", "cc", "Two Words", "Côte", "", "AA\r"])
POPULATIONS = st.sampled_from(["0", "7", "007", "100000", "100001", "999999999", "1000000000", "-5", "+1", "", "1.5"])
CITY_LINE = st.one_of(
    st.builds(lambda c, k, p, extra: "\t".join(["1", c, k, "d", p] + extra),
              st.sampled_from(["Zed", "Alpha", "alpha", ""]), COUNTRIES, POPULATIONS,
              st.lists(st.sampled_from(["x", ""]), max_size=2)),
    st.sampled_from(["", "\t\t", "1\tShort\tAA", "id\tcity\tcountry\tdistrict\tpopulation"]),
)


def as_df(spark, lines):
    return spark.createDataFrame([(i, "f", v) for i, v in enumerate(lines)], "line_id bigint, source_file string, value string")


def leaders_python(lines):
    flights = defaultdict(set)
    for line in lines:
        f = brute_force_split(line, ",")
        if len(f) >= 2:
            flights[f[0]].add(f[1])
    if not flights:
        return set()
    top = max(len(v) for v in flights.values())
    return {(p, top) for p, v in flights.items() if len(v) == top}


def records_python(lines):
    c = Counter()
    for line in lines:
        f = brute_force_split(line, ",")
        if f:
            c[f[0]] += 1
    return set(c.items())


def valid_cities_python(lines):
    for line in lines:
        f = brute_force_split(line, "\t")
        if len(f) >= 5 and re.fullmatch(r"[A-Za-z0-9_-]+", f[2]) and re.fullmatch(r"[0-9]{1,9}", f[4]):
            yield f[1], f[2], int(f[4])


@settings(max_examples=12, deadline=None)
@given(st.lists(CITY_LINE, max_size=40))
def test_city_jobs(spark, lines):
    df = as_df(spark, lines)
    rows = list(valid_cities_python(lines))
    totals, best, large = Counter(), {}, Counter()
    for city, country, pop in rows:
        totals[country] += pop
        large[country] += pop > 100000
        key = (-pop, city)
        if country not in best or key < best[country]:
            best[country] = key
    expected_totals = {(k, totals[k]) for k in best}
    expected_best = {(k, "" if -v[0] == 0 else v[1], -v[0]) for k, v in best.items()}
    expected_large = {(k, large[k]) for k in best}
    assert {tuple(r) for r in city_lines.population_by_country(df).collect()} == expected_totals
    assert {tuple(r) for r in city_lines.largest_city_by_country(df).collect()} == expected_best
    assert {tuple(r) for r in city_lines.large_cities_by_country(df).collect()} == expected_large
