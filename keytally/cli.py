"""Command-line entry point, for ``spark-submit`` or ``python -m keytally.cli``.

    keytally most_frequent_flyers --input landing/flights --output reports/leaders
    keytally census_summary --input landing/cities --output reports/totals \\
        --output reports/largest --output reports/large
    keytally load_flight_lines --input flight_lines.parquet --input-format parquet \\
        --output tables/flights --output tables/flight_quarantine --strict

``--input`` is a folder or file of landed text lines (split at ``\\n``), or a
Parquet table with a ``value`` column when ``--input-format parquet``.
``--strict`` fails on the first malformed line instead of skipping it.

Streaming jobs follow a landing folder and keep their state in a checkpoint:

    keytally stream records_per_passenger --landing landing/flights \
        --output state/records --checkpoint checkpoints/records [--once]

With ``--once`` the query processes the files present and stops; without it
the query keeps running and picks up new files every ``--every`` interval.

Any ready-made job over the stored tables can be run and its result written
as Parquet:

    keytally run passenger_summary --tables /data/tables --output results/passengers
    keytally run passenger_summary --tables /data/tables --explain

Outputs of long-running streams and set tables are compacted into snapshots
so that readers skip their older history:

    keytally compact stream --output state/records --key passenger_id
    keytally compact sets --output tables/flight_sets
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from keytally.plans import jobs
from keytally.session import build_session, size_shuffles
from keytally.sources.tables import scan_lines
from keytally.streaming import jobs as streams
from keytally.streaming.sinks import start_keyed_updates
from keytally.streaming.sources import (
    CITY_LINES_SCHEMA,
    FLIGHT_LINES_SCHEMA,
    FLIGHT_RECORDS_SCHEMA,
    landed_table_stream,
    landed_text_stream,
)

JOBS = {
    "most_frequent_flyers": (jobs.most_frequent_flyers_job, 1),
    "records_per_passenger": (jobs.records_per_passenger_job, 1),
    "population_by_country": (jobs.population_by_country_job, 1),
    "largest_city_by_country": (jobs.largest_city_by_country_job, 1),
    "large_cities_by_country": (jobs.large_cities_by_country_job, 1),
    "census_summary": (jobs.census_summary_job, 3),
    "load_flight_lines": (jobs.load_flight_lines_job, 2),
    "load_city_lines": (jobs.load_city_lines_job, 2),
}


STREAMS = {
    "records_per_passenger": (streams.records_per_passenger_updates, FLIGHT_LINES_SCHEMA),
    "distinct_flights_per_passenger": (streams.distinct_flights_updates, FLIGHT_LINES_SCHEMA),
    "population_by_country": (streams.population_by_country_updates, CITY_LINES_SCHEMA),
    "largest_city_by_country": (streams.largest_city_by_country_updates, CITY_LINES_SCHEMA),
    "large_cities_by_country": (streams.large_cities_by_country_updates, CITY_LINES_SCHEMA),
    "most_frequent_flyers": (None, FLIGHT_LINES_SCHEMA),
    "distinct_flight_records": (None, FLIGHT_RECORDS_SCHEMA),
}


def stream_main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="keytally stream")
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("--landing", required=True, help="folder where files land")
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--files-per-batch", type=int, default=1)
    parser.add_argument("--once", action="store_true", help="process the landed files, then stop")
    parser.add_argument("--every", default="10 seconds", help="trigger interval when running continuously")
    parser.add_argument(
        "--state-partitions",
        type=int,
        default=None,
        help="partitions of the streaming state; fixed when the checkpoint is first created",
    )
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    updates, schema = STREAMS[args.job]
    if args.job == "distinct_flight_records" and args.format != "parquet":
        parser.error("distinct_flight_records reads landed Parquet records")
    spark = build_session(args.master, app_name=f"keytally-stream-{args.job}")
    if args.format == "parquet":
        source = landed_table_stream(spark, args.landing, schema, args.files_per_batch)
    else:
        source = landed_text_stream(spark, args.landing, args.files_per_batch)
    every = None if args.once else args.every
    if args.job == "most_frequent_flyers":
        query = streams.start_most_frequent_flyers(
            source, args.output, args.checkpoint, args.once, every, state_partitions=args.state_partitions
        )
    elif args.job == "distinct_flight_records":
        query = streams.start_distinct_records(
            source, args.output, args.checkpoint, args.once, every
        )
    else:
        query = start_keyed_updates(
            updates(source), args.output, args.checkpoint, args.once, every, state_partitions=args.state_partitions
        )
    query.awaitTermination()
    return 0


def table_jobs() -> dict:
    """Every ``run_<name>(spark, tables_dir)`` job of the plan modules, by name."""
    from keytally.plans import city_lines, city_records, estimates, flight_lines, flight_records, flight_sets
    from keytally.plans import maintenance, quality

    found = {}
    modules = (flight_lines, city_lines, city_records, flight_records, flight_sets, estimates, maintenance, quality, jobs)
    for module in modules:
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def run_main(argv: list[str]) -> int:
    jobs_by_name = table_jobs()
    parser = argparse.ArgumentParser(prog="keytally run")
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument("--explain", action="store_true", help="print the formatted plan of the returned rows instead")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if not args.explain and not args.output:
        parser.error("--output is required unless --explain is given")
    spark = build_session(args.master, app_name=f"keytally-run-{args.job}")
    size_shuffles(spark, args.tables)
    result = jobs_by_name[args.job](spark, args.tables)
    if args.explain:
        result.explain("formatted")
        return 0
    result.write.mode("errorifexists").parquet(args.output)
    print(json.dumps({"job": args.job, "outputs": [args.output]}))
    return 0


def compact_main(argv: list[str]) -> int:
    from keytally.sinks.tables import compact_sets
    from keytally.streaming.sinks import compact

    parser = argparse.ArgumentParser(prog="keytally compact")
    parser.add_argument("kind", choices=["stream", "sets"])
    parser.add_argument("--output", required=True, help="stream output folder or set table folder")
    parser.add_argument("--key", action="append", help="key column(s) of a stream output")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"keytally-compact-{args.kind}")
    if args.kind == "stream":
        if not args.key:
            parser.error("--key is required for a stream output")
        upto = compact(spark, args.output, args.key)
    else:
        upto = compact_sets(spark, args.output, (args.key or ["passenger_id"])[0])
    print(json.dumps({"compacted": args.output, "upto": upto}))
    return 0


def read_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return scan_lines(spark, path)


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return stream_main(argv[1:])
    if argv[:1] == ["run"]:
        return run_main(argv[1:])
    if argv[:1] == ["compact"]:
        return compact_main(argv[1:])
    parser = argparse.ArgumentParser(prog="keytally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--input-format", choices=["text", "parquet"], default="text")
    parser.add_argument("--output", action="append", required=True, help="output folder; repeat for several")
    parser.add_argument("--strict", action="store_true", help="fail on the first malformed line")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    run, n_outputs = JOBS[args.job]
    if len(args.output) != n_outputs:
        parser.error(f"{args.job} takes {n_outputs} --output folder(s)")
    spark = build_session(args.master, app_name=f"keytally-{args.job}")
    size_shuffles(spark, args.input)
    lines = read_input(spark, args.input, args.input_format)
    result = run(lines, *args.output, on_malformed="fail" if args.strict else "drop")
    print(json.dumps({"job": args.job, "outputs": result.outputs, "malformed_lines": result.malformed_lines}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
