"""The command-line jobs and the file-level readers, from text files to reports."""

import json
import os
from pathlib import Path

from keytally.cli import main
from keytally.sources.cities import read_cities
from keytally.sources.flights import read_flights

from .test_edges import CITY_LINES, FLIGHT_LINES


def write_lines(path: str, lines: list[str]) -> str:
    Path(path).write_text("".join(v + "\n" for v in lines), encoding="utf-8")
    return path


def report(path: str) -> str:
    return "".join(p.read_text(encoding="utf-8") for p in sorted(Path(path).glob("part-*")))


def test_cli_leaders_and_counts(spark, scratch, capsys):
    src = write_lines(os.path.join(scratch, "flights.csv"), FLIGHT_LINES)
    out = os.path.join(scratch, "leaders")
    assert main(["most_frequent_flyers", "--input", src, "--output", out]) == 0
    assert report(out) == "[A, B] : 2\n"
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["malformed_lines"] == 4


def test_cli_census_three_reports(spark, scratch):
    src = write_lines(os.path.join(scratch, "cities.tsv"), CITY_LINES)
    outs = [os.path.join(scratch, n) for n in ("t", "l", "c")]
    argv = ["census_summary", "--input", src]
    for o in outs:
        argv += ["--output", o]
    assert main(argv) == 0
    assert report(outs[2]) == "AA\t2\nB-b_1\t0\nOV\t3\nZZ\t0\n"


def test_file_readers(spark, scratch):
    flights = write_lines(os.path.join(scratch, "f.csv"), FLIGHT_LINES)
    got = read_flights(spark, flights).collect()
    assert len(got) == 11 and all(r.source_file.endswith("f.csv") for r in got)
    cities = write_lines(os.path.join(scratch, "c.tsv"), CITY_LINES)
    raw = read_cities(spark, cities).collect()
    # In a file the line with an embedded newline becomes two short lines;
    # with the two short lines of the list, four lines are skipped.
    assert len(raw) == len(CITY_LINES) + 1 - 4
    assert raw[0].population_raw == "population"


def test_cli_stream_once(spark, scratch):
    from keytally.streaming.sinks import read_latest

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    write_lines(os.path.join(landing, "a.csv"), FLIGHT_LINES[:8])
    argv = ["stream", "records_per_passenger", "--landing", landing, "--once",
            "--output", os.path.join(scratch, "out"), "--checkpoint", os.path.join(scratch, "ck")]
    assert main(argv) == 0
    write_lines(os.path.join(landing, "b.csv"), FLIGHT_LINES[8:])
    assert main(argv) == 0
    expected = {"": 1, '"Q': 1, "A": 3, "B": 2, "C": 4, "D": 1, "E": 1, "a": 1}
    out = os.path.join(scratch, "out")
    got = dict((r.passenger_id, r.record_count) for r in read_latest(spark, out, ["passenger_id"]).collect())
    assert got == expected
    assert main(["compact", "stream", "--output", out, "--key", "passenger_id"]) == 0
    assert os.path.isdir(os.path.join(out, "_snapshots"))
    got = dict((r.passenger_id, r.record_count) for r in read_latest(spark, out, ["passenger_id"]).collect())
    assert got == expected


def test_shuffle_partitions_follow_input_size():
    from keytally.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 * 1024**3) == 80
    assert shuffle_partitions_for(100 * 1024**4) == 819_200


def test_shuffles_are_sized_from_the_files(spark, tmp_path):
    from keytally.session import size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    for name in ("a", "b"):
        with open(tmp_path / f"{name}.txt", "wb") as f:
            f.truncate(1024**3)  # takes no room on disk
    try:
        assert size_shuffles(spark, str(tmp_path)) == size_shuffles(spark, f"{tmp_path}/*.txt") == 16
        assert spark.conf.get("spark.sql.shuffle.partitions") == "16"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_missing_input_raises(spark, scratch):
    import pytest

    from keytally.sources.tables import scan_lines

    with pytest.raises(Exception, match="(?i)path does not exist|PATH_NOT_FOUND"):
        scan_lines(spark, os.path.join(scratch, "absent")).collect()


def test_cli_runs_table_jobs(spark, scratch, sf001):
    from keytally.cli import table_jobs

    assert {"passenger_summary", "country_summary", "most_frequent_flyers", "approx_heavy_flyers"} <= set(table_jobs())
    out = os.path.join(scratch, "summary")
    assert main(["run", "country_summary", "--tables", sf001, "--output", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns[0] == "country" and got.count() > 0


def test_cli_loads_text_files(spark, scratch):
    flights = write_lines(os.path.join(scratch, "f.csv"), FLIGHT_LINES)
    out, bad = os.path.join(scratch, "flights"), os.path.join(scratch, "bad")
    assert main(["load_flight_lines", "--input", flights, "--output", out, "--output", bad]) == 0
    assert spark.read.parquet(out).count() == 11
    assert sorted(r.reason for r in spark.read.parquet(bad).collect()) == ["no_fields"] + ["one_field"] * 3
    cities = write_lines(os.path.join(scratch, "c.tsv"), CITY_LINES)
    out, bad = os.path.join(scratch, "cities"), os.path.join(scratch, "bad_cities")
    assert main(["load_city_lines", "--input", cities, "--output", out, "--output", bad]) == 0
    assert spark.read.parquet(out).columns == ["source_file", "city", "country", "population"]
    assert spark.read.parquet(out).count() == 8


def test_cli_explains_a_job(spark, sf001, capsys):
    assert main(["run", "most_frequent_flyers_records", "--tables", sf001, "--explain"]) == 0
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "BroadcastHashJoin" in plan
