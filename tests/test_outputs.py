"""Reports, exports and maintained tables, checked through the files they write."""

import os
from pathlib import Path

import pytest

from keytally.plans import jobs
from keytally.sinks import tables
from keytally.sources.tables import read_table, scan_lines

from .test_edges import CITY_LINES, FLIGHT_LINES, lines_df


def text_of(path: str) -> str:
    parts = sorted(p for p in Path(path).iterdir() if p.name.startswith("part-"))
    return "".join(p.read_text(encoding="utf-8") for p in parts)


def test_leader_line(spark, scratch):
    out = os.path.join(scratch, "leaders")
    result = jobs.most_frequent_flyers_job(lines_df(spark, FLIGHT_LINES), out)
    assert text_of(out) == "[A, B] : 2\n"
    assert result.malformed_lines == 4
    with pytest.raises(Exception):
        jobs.most_frequent_flyers_job(lines_df(spark, FLIGHT_LINES), out)


REPORTS = [
    (jobs.most_frequent_flyers_job, FLIGHT_LINES, 1),
    (jobs.records_per_passenger_job, FLIGHT_LINES, 1),
    (jobs.population_by_country_job, CITY_LINES, 1),
    (jobs.largest_city_by_country_job, CITY_LINES, 1),
    (jobs.large_cities_by_country_job, CITY_LINES, 1),
    (jobs.census_summary_job, CITY_LINES, 3),
    (jobs.load_flight_lines_job, FLIGHT_LINES, 2),
    (jobs.load_city_lines_job, CITY_LINES, 2),
]


@pytest.mark.parametrize("job, lines, n_outputs", REPORTS, ids=[j.__name__ for j, _, _ in REPORTS])
def test_jobs_write_whole_or_nothing(spark, scratch, job, lines, n_outputs):
    outputs = [os.path.join(scratch, f"out{i}") for i in range(n_outputs)]
    with pytest.raises(Exception, match="malformed"):
        job(lines_df(spark, lines), *outputs, on_malformed="fail")
    assert os.listdir(scratch) == []
    os.mkdir(outputs[-1])
    with pytest.raises(FileExistsError):
        job(lines_df(spark, lines), *outputs)
    assert os.listdir(scratch) == [os.path.basename(outputs[-1])]
    new = [f"{path}-new" for path in outputs]
    result = job(lines_df(spark, lines), *new)
    assert result.outputs == new and all(os.path.exists(f"{path}/_SUCCESS") for path in new)
    assert result.rows.count() > 0


def test_strict_mode_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception, match="malformed"):
        jobs.most_frequent_flyers_job(lines_df(spark, FLIGHT_LINES), out, on_malformed="fail")
    assert not os.path.exists(out)
    flights, quarantine = os.path.join(scratch, "f"), os.path.join(scratch, "q")
    with pytest.raises(Exception, match="malformed"):
        jobs.load_flight_lines_job(lines_df(spark, FLIGHT_LINES), flights, quarantine, on_malformed="fail")
    assert not os.path.exists(flights) and not os.path.exists(quarantine)


def test_records_report_sorted_by_bytes(spark, scratch):
    out = os.path.join(scratch, "records")
    jobs.records_per_passenger_job(lines_df(spark, FLIGHT_LINES), out)
    assert text_of(out) == '\t1\n"Q\t1\nA\t3\nB\t2\nC\t4\nD\t1\nE\t1\na\t1\n'


def test_census_reports(spark, scratch):
    paths = [os.path.join(scratch, n) for n in ("total", "largest", "large")]
    jobs.census_summary_job(lines_df(spark, CITY_LINES), *paths)
    assert text_of(paths[0]) == "AA\t300002\nB-b_1\t7\nOV\t2999999997\nZZ\t0\n"
    assert text_of(paths[1]) == "AA\tNew Alpha 100001\nB-b_1\tSmall 7\nOV\tO1 999999999\nZZ\t 0\n"
    assert text_of(paths[2]) == "AA\t2\nB-b_1\t0\nOV\t3\nZZ\t0\n"
    single = os.path.join(scratch, "largest_single")
    jobs.largest_city_by_country_job(lines_df(spark, CITY_LINES), single)
    assert text_of(single) == text_of(paths[1])


def test_scan_lines_keeps_blank_lines_and_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    Path(path).write_bytes(b"A,F1\n\nB,F2\r\n,,,\n")
    got = [r.value for r in scan_lines(spark, path).collect()]
    assert got == ["A,F1", "", "B,F2\r", ",,,"]


def test_read_table_prunes_columns(spark, sf001):
    plan = read_table(spark, sf001, "flight_records").select("passenger_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<passenger_id:string>" in plan
