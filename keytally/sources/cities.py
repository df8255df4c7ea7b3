"""Census lines: ``id<TAB>city<TAB>country<TAB>district<TAB>population[<TAB>...]``.

Only fields 1 (city), 2 (country) and 4 (raw population) are read. A line
needs five fields; a shorter one is malformed. A line is valid when its
country and population text pass :mod:`keytally.functions.validation`.
Header lines fail the population rule and vanish like any invalid line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.fields import has_fields, split_fields
from keytally.functions.validation import (
    population_from_text,
    valid_country,
    valid_population_text,
    valid_population_value,
)
from keytally.sources.flights import line_ids, project_fields
from keytally.sources.tables import scan_lines

# Census lines: tab-separated; city in field 1, country in field 2, raw
# population in field 4; a line needs five fields.
CITY_SEP = "\t"
CITY_FIELD, COUNTRY_FIELD, POPULATION_FIELD = 1, 2, 4
MIN_CITY_FIELDS = 5


def scan_cities(lines: DataFrame, on_malformed: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """(city, country, population_raw) as exact text for lines with five fields or more."""
    return project_fields(
        lines,
        CITY_SEP,
        {"city": CITY_FIELD, "country": COUNTRY_FIELD, "population_raw": POPULATION_FIELD},
        MIN_CITY_FIELDS,
        on_malformed,
        keep=keep,
    )


def valid_cities(raw_cities: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of :func:`scan_cities` that pass validation, population typed as bigint."""
    return raw_cities.where(
        valid_country(F.col("country")) & valid_population_text(F.col("population_raw"))
    ).select(*keep, "city", "country", population_from_text(F.col("population_raw")).alias("population"))


def city_rows(lines: DataFrame, on_malformed: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid typed (city, country, population) rows straight from census lines."""
    return valid_cities(scan_cities(lines, on_malformed, keep), keep)


def city_line_errors(lines: DataFrame) -> DataFrame:
    """Invalid census lines with the first rule they break.

    ``short`` (fewer than five fields), then ``bad_country``, then
    ``bad_population``.
    """
    ids = line_ids(lines)
    raw = lines.select(
        *ids,
        has_fields("value", CITY_SEP, MIN_CITY_FIELDS).alias("_long_enough"),
        split_fields("value", CITY_SEP).alias("_parts"),
    )
    country = F.get(F.col("_parts"), COUNTRY_FIELD)
    population = F.get(F.col("_parts"), POPULATION_FIELD)
    reason = (
        F.when(~F.col("_long_enough"), F.lit("short"))
        .when(~valid_country(country), F.lit("bad_country"))
        .when(~valid_population_text(population), F.lit("bad_population"))
    )
    return raw.select(*ids, reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_city_records(records: DataFrame) -> DataFrame:
    """Typed city rows whose country and population are valid."""
    return records.where(valid_country(F.col("country")) & valid_population_value(F.col("population")))


def read_cities(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """``source_file, city, country, population_raw`` from landed census files under ``path``."""
    return scan_cities(scan_lines(spark, path), on_malformed, keep=("source_file",))
