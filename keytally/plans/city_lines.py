"""Jobs over landed census lines (one row per line, column ``value``).

Per country, over valid lines: total population, the largest city (ties to
the smallest name, blank when the largest population is 0), and the number
of cities above 100000 inhabitants; also the typed load of the lines and
the list of invalid lines with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.validation import LARGE_CITY_THRESHOLD
from keytally.operators.aggregates import argmax_struct, count_above_by_key, sum_by_key
from keytally.sources.cities import city_line_errors, city_rows, scan_cities
from keytally.sources.flights import line_ids
from keytally.sources.tables import read_table


def _blank_zero_city(city: Column, population: Column) -> Column:
    # A country whose largest population is 0 reports no city.
    return F.when(population == 0, F.lit("")).otherwise(city)


def population_by_country(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """``country, total_population``: 64-bit sum of valid populations."""
    return sum_by_key(city_rows(lines, on_malformed), "country", "population", "total_population")


def country_population_shares(lines: DataFrame) -> DataFrame:
    """``country, total_population, share``: each country's part of all valid inhabitants, largest first.

    Shares are rounded half up to three decimals and NULL when nobody lives
    anywhere. Equal totals are in byte order of the country.
    """
    totals = population_by_country(lines)
    everyone = totals.agg(F.sum(F.col("total_population").cast("decimal(19,0)")).cast("decimal(19,0)")).scalar()
    share = F.try_divide(F.col("total_population").cast("decimal(19,0)"), everyone)
    return totals.withColumn("share", F.round(share, 3).cast("decimal(4,3)")).orderBy(
        F.col("total_population").desc(), "country"
    )


def largest_city(cities: DataFrame) -> DataFrame:
    """``country, city, population`` from valid typed city rows; exactly one row per country."""
    best = cities.groupBy("country").agg(argmax_struct("city", "population").alias("_best"))
    return best.select(
        "country",
        _blank_zero_city(F.col("_best.label"), F.col("_best.value")).alias("city"),
        F.col("_best.value").alias("population"),
    )


def largest_city_by_country(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """The most populous valid city of each country, smallest name on ties."""
    return largest_city(city_rows(lines, on_malformed))


def large_cities_by_country(
    lines: DataFrame, threshold: int = LARGE_CITY_THRESHOLD, on_malformed: str = "drop"
) -> DataFrame:
    """``country, city_count``: valid lines strictly above ``threshold``, zero counts kept."""
    return count_above_by_key(city_rows(lines, on_malformed), "country", "population", threshold, "city_count")


def census_summary(
    lines: DataFrame, threshold: int = LARGE_CITY_THRESHOLD, on_malformed: str = "drop"
) -> DataFrame:
    """The three per-country answers from one scan and one aggregate.

    ``country, total_population, city, population, city_count``.
    """
    agg = city_rows(lines, on_malformed).groupBy("country").agg(
        F.sum("population").alias("total_population"),
        argmax_struct("city", "population").alias("_best"),
        F.count_if(F.col("population") > threshold).cast("bigint").alias("city_count"),
    )
    return agg.select(
        "country",
        "total_population",
        _blank_zero_city(F.col("_best.label"), F.col("_best.value")).alias("city"),
        F.col("_best.value").alias("population"),
        "city_count",
    )


def load_city_lines(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Valid lines as typed rows: ``line_id, source_file, city, country, population``."""
    return city_rows(lines, on_malformed, keep=line_ids(lines))


def run_scan_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_cities(read_table(spark, tables_dir, "city_lines"), keep=("line_id",))


def run_city_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_line_errors(read_table(spark, tables_dir, "city_lines"))


# Fields of a census line in DuckDB, split at tabs after trimming trailing tabs.
CITY_FIELDS_SQL = """
SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f,
       CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN 0
            ELSE len(string_split(rtrim(value, chr(9)), chr(9))) END AS n
FROM city_lines
"""

VALID_CITY_LINES_SQL = f"""
SELECT *, f[2] AS city, f[3] AS country, CAST(f[5] AS BIGINT) AS population
FROM ({CITY_FIELDS_SQL})
WHERE n >= 5 AND regexp_full_match(f[3], '[A-Za-z0-9_-]+') AND regexp_full_match(f[5], '[0-9]{{1,9}}')
"""

POPULATION_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(population) AS BIGINT) AS total_population FROM ({VALID_CITY_LINES_SQL}) GROUP BY 1
"""

LARGEST_CITY_BY_COUNTRY_SQL = f"""
SELECT country, CASE WHEN population = 0 THEN '' ELSE city END AS city, population
FROM ({VALID_CITY_LINES_SQL}) v
QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city) = 1
"""

LARGE_CITIES_BY_COUNTRY_SQL = f"""
SELECT country, count(*) FILTER (WHERE population > 100000) AS city_count FROM ({VALID_CITY_LINES_SQL}) GROUP BY 1
"""

CENSUS_SUMMARY_SQL = f"""
SELECT t.country, t.total_population, l.city, l.population, c.city_count
FROM ({POPULATION_BY_COUNTRY_SQL}) t
JOIN ({LARGEST_CITY_BY_COUNTRY_SQL}) l USING (country)
JOIN ({LARGE_CITIES_BY_COUNTRY_SQL}) c USING (country)
"""

SCAN_CITIES_SQL = f"""
SELECT line_id, f[2] AS city, f[3] AS country, f[5] AS population_raw FROM ({CITY_FIELDS_SQL}) WHERE n >= 5
"""

LOAD_CITY_LINES_SQL = f"""
SELECT line_id, source_file, city, country, population FROM ({VALID_CITY_LINES_SQL})
"""

CITY_LINE_ERRORS_SQL = f"""
SELECT line_id, source_file,
       CASE WHEN n < 5 THEN 'short'
            WHEN NOT regexp_full_match(coalesce(f[3], ''), '[A-Za-z0-9_-]+') THEN 'bad_country'
            ELSE 'bad_population' END AS reason
FROM ({CITY_FIELDS_SQL})
WHERE NOT (n >= 5 AND regexp_full_match(f[3], '[A-Za-z0-9_-]+') AND regexp_full_match(f[5], '[0-9]{{1,9}}'))
"""


def run_country_population_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_population_shares(read_table(spark, tables_dir, "city_lines"))


COUNTRY_POPULATION_SHARES_SQL = f"""
WITH t AS ({POPULATION_BY_COUNTRY_SQL}), s AS (SELECT sum(total_population) AS everyone FROM t)
SELECT country, total_population,
       CAST((total_population * 2000 + everyone) // nullif(everyone * 2, 0) / 1000.0 AS DECIMAL(4,3)) AS share
FROM t, s ORDER BY total_population DESC, country
"""
