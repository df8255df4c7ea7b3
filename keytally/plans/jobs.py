"""End-to-end jobs: read lines, compute, write reports or tables.

Each job fails when an output folder already exists. In the default
``"drop"`` mode malformed lines are skipped and counted during the same
pass (a Spark ``Observation``, so no extra scan); in ``"fail"`` mode the
first malformed line fails the job before any output is committed. A report's
rows are computed once and kept in the shared checkpoint folder, from which
the report is written and the caller can go on.

The ``run_*`` functions do a job over the stored tables, write to new folders
in the shared work folder, and return the job's rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keytally.functions.fields import has_fields
from keytally.plans import city_lines as cl
from keytally.plans import flight_lines as fl
from keytally.session import checkpoint_root, fresh_work_dir, path_exists
from keytally.sinks.text import read_lines, write_key_values, write_leaders
from keytally.sources.cities import CITY_SEP, MIN_CITY_FIELDS, city_line_errors
from keytally.sources.flights import FLIGHT_SEP, MIN_FLIGHT_FIELDS, malformed_flight_lines, parse_flight_lines
from keytally.sources.tables import read_table

_LOG = logging.getLogger(__name__)


@dataclass
class JobResult:
    """What a job wrote, how many malformed lines it skipped, and its rows as stored."""

    outputs: list[str]
    malformed_lines: int | None
    rows: DataFrame


def _compute_once(
    lines: DataFrame, compute: Callable[..., DataFrame], sep: str, min_fields: int, on_malformed: str
) -> tuple[DataFrame, int]:
    """The rows of ``compute``, checkpointed, and the number of malformed lines skipped for them."""
    observed = Observation(f"malformed_{uuid.uuid4().hex[:8]}")
    counted = lines.observe(observed, F.count_if(~has_fields("value", sep, min_fields)).alias("malformed"))
    checkpoint_root(lines.sparkSession)  # names the shared folder that the rows go to
    rows = compute(counted, on_malformed=on_malformed).checkpoint(eager=True)
    skipped = int(observed.get.get("malformed", 0)) if on_malformed == "drop" else 0
    _LOG.info("%s: %d malformed lines skipped", compute.__name__, skipped)
    return rows, skipped


def _require_well_formed(lines: DataFrame, sep: str, min_fields: int) -> None:
    """Strict pre-check for jobs without a shuffle, so a failure leaves no output at all."""
    if not lines.where(~has_fields("value", sep, min_fields)).isEmpty():
        raise ValueError(f"malformed line: needs at least {min_fields} field(s)")


def most_frequent_flyers_job(lines: DataFrame, output: str, on_malformed: str = "drop") -> JobResult:
    """Write the leader line ``[id1, id2] : n`` of the most frequent flyers."""
    _require_new(lines.sparkSession, output)
    rows, skipped = _compute_once(lines, fl.most_frequent_flyers, FLIGHT_SEP, MIN_FLIGHT_FIELDS, on_malformed)
    write_leaders(rows, "passenger_id", "flight_count", output)
    return JobResult([output], skipped, rows)


def records_per_passenger_job(lines: DataFrame, output: str, on_malformed: str = "drop") -> JobResult:
    """Write ``passenger<TAB>count`` lines sorted by passenger."""
    _require_new(lines.sparkSession, output)
    rows, skipped = _compute_once(lines, fl.records_per_passenger, FLIGHT_SEP, 1, on_malformed)
    write_key_values(rows, "passenger_id", ["record_count"], output)
    return JobResult([output], skipped, rows)


def population_by_country_job(lines: DataFrame, output: str, on_malformed: str = "drop") -> JobResult:
    """Write ``country<TAB>total`` lines sorted by country."""
    return _country_report(lines, cl.population_by_country, ["total_population"], output, on_malformed)


def largest_city_by_country_job(lines: DataFrame, output: str, on_malformed: str = "drop") -> JobResult:
    """Write ``country<TAB>city population`` lines sorted by country."""
    return _country_report(lines, cl.largest_city_by_country, ["city", "population"], output, on_malformed)


def large_cities_by_country_job(lines: DataFrame, output: str, on_malformed: str = "drop") -> JobResult:
    """Write ``country<TAB>count`` lines sorted by country."""
    return _country_report(lines, cl.large_cities_by_country, ["city_count"], output, on_malformed)


def _country_report(
    lines: DataFrame, compute: Callable[..., DataFrame], values: list[str], output: str, on_malformed: str
) -> JobResult:
    _require_new(lines.sparkSession, output)
    rows, skipped = _compute_once(lines, compute, CITY_SEP, MIN_CITY_FIELDS, on_malformed)
    write_key_values(rows, "country", values, output)
    return JobResult([output], skipped, rows)


def census_summary_job(
    lines: DataFrame, population_out: str, largest_out: str, large_out: str, on_malformed: str = "drop"
) -> JobResult:
    """Compute the three census answers in one pass and write the three reports."""
    _require_new(lines.sparkSession, population_out, largest_out, large_out)
    rows, skipped = _compute_once(lines, cl.census_summary, CITY_SEP, MIN_CITY_FIELDS, on_malformed)
    write_key_values(rows, "country", ["total_population"], population_out)
    write_key_values(rows, "country", ["city", "population"], largest_out)
    write_key_values(rows, "country", ["city_count"], large_out)
    return JobResult([population_out, largest_out, large_out], skipped, rows)


def _require_new(spark: SparkSession, *paths: str) -> None:
    """Fail before anything is written when an output folder is already there."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(path)


def load_flight_lines_job(
    lines: DataFrame, flights_out: str, quarantine_out: str, on_malformed: str = "drop"
) -> JobResult:
    """Write typed flight rows and the quarantined lines (fewer than two fields)."""
    _require_new(lines.sparkSession, flights_out, quarantine_out)
    if on_malformed == "fail":
        _require_well_formed(lines, FLIGHT_SEP, MIN_FLIGHT_FIELDS)
    return _load(parse_flight_lines(lines), flights_out, malformed_flight_lines(lines), quarantine_out)


def load_city_lines_job(
    lines: DataFrame, cities_out: str, quarantine_out: str, on_malformed: str = "drop"
) -> JobResult:
    """Write typed valid city rows and every invalid line with its reason."""
    _require_new(lines.sparkSession, cities_out, quarantine_out)
    if on_malformed == "fail":
        _require_well_formed(lines, CITY_SEP, MIN_CITY_FIELDS)
    return _load(cl.load_city_lines(lines), cities_out, city_line_errors(lines), quarantine_out)


def _load(typed: DataFrame, typed_out: str, quarantined: DataFrame, quarantine_out: str) -> JobResult:
    typed.write.mode("errorifexists").parquet(typed_out)
    quarantined.write.mode("errorifexists").parquet(quarantine_out)
    return JobResult([typed_out, quarantine_out], None, typed.sparkSession.read.schema(typed.schema).parquet(typed_out))


def _job_rows(spark: SparkSession, tables_dir: str, table: str, job: Callable[..., JobResult], *reports: str) -> DataFrame:
    """Do ``job`` over a stored table of lines, with one new folder for each report."""
    outputs = [fresh_work_dir(spark, report) for report in reports]
    return job(read_table(spark, tables_dir, table), *outputs).rows


def run_most_frequent_flyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leader line of the landed flight lines and return the leaders."""
    return _job_rows(spark, tables_dir, "flight_lines", most_frequent_flyers_job, "leaders")


def run_records_per_passenger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted count report of the landed flight lines and return the counts."""
    return _job_rows(spark, tables_dir, "flight_lines", records_per_passenger_job, "records")


def run_population_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted population report of the census lines and return the totals."""
    return _job_rows(spark, tables_dir, "city_lines", population_by_country_job, "population")


def run_largest_city_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted largest-city report of the census lines and return its cities."""
    return _job_rows(spark, tables_dir, "city_lines", largest_city_by_country_job, "largest")


def run_large_cities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted large-city report of the census lines and return the counts."""
    return _job_rows(spark, tables_dir, "city_lines", large_cities_by_country_job, "large")


def run_census_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three census reports from one pass and return the summary."""
    return _job_rows(spark, tables_dir, "city_lines", census_summary_job, "population", "largest", "large")


def run_load_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed flights and quarantined lines to new tables and return the flights as stored."""
    return _job_rows(spark, tables_dir, "flight_lines", load_flight_lines_job, "flights", "quarantine")


def run_load_city_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write typed cities and invalid lines to new tables and return the cities as stored."""
    return _job_rows(spark, tables_dir, "city_lines", load_city_lines_job, "cities", "quarantine")


def run_flyer_leader_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leader line of the landed flight lines to a new folder and return it as read back."""
    out = fresh_work_dir(spark, "leader-line")
    most_frequent_flyers_job(read_table(spark, tables_dir, "flight_lines"), out)
    return read_lines(spark, out)


def run_largest_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sorted largest-city report of the census lines and return its lines as read back."""
    out = fresh_work_dir(spark, "largest-city-report")
    largest_city_by_country_job(read_table(spark, tables_dir, "city_lines"), out)
    return read_lines(spark, out)


FLYER_LEADER_LINE_SQL = f"""
SELECT '[' || string_agg(passenger_id, ', ' ORDER BY passenger_id) || '] : ' || flight_count AS value
FROM ({fl.MOST_FREQUENT_FLYERS_SQL}) GROUP BY flight_count
"""

LARGEST_CITY_REPORT_SQL = f"""
SELECT country || chr(9) || city || ' ' || population AS value FROM ({cl.LARGEST_CITY_BY_COUNTRY_SQL})
"""
