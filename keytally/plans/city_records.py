"""Jobs over typed city rows (``city_id, city, country, population``).

Valid rows have a country of ASCII letters, digits, underscores or hyphens
and a population between 0 and 999999999. The per-country answers match
the census-line jobs; the ranking jobs keep every tied row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.validation import LARGE_CITY_THRESHOLD
from keytally.operators.aggregates import argmax_by_key, argmax_struct, count_above_by_key, sum_by_key
from keytally.operators.ranking import sort_by_key, top_with_ties, top_with_ties_by_group
from keytally.plans.city_lines import largest_city
from keytally.sources.cities import valid_city_records
from keytally.sources.tables import read_table

CITY_COLUMNS = ("city_id", "city", "country", "population")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_city_records(read_table(spark, tables_dir, "city_records").select(*CITY_COLUMNS))


def country_summary(cities: DataFrame, threshold: int = LARGE_CITY_THRESHOLD) -> DataFrame:
    """Per country in one aggregate: rows, total, largest city and population, large cities."""
    agg = cities.groupBy("country").agg(
        F.count(F.lit(1)).alias("city_rows"),
        F.sum("population").alias("total_population"),
        argmax_struct("city", "population").alias("_best"),
        F.count_if(F.col("population") > threshold).cast("bigint").alias("large_cities"),
    )
    return agg.select(
        "country",
        "city_rows",
        "total_population",
        F.when(F.col("_best.value") == 0, F.lit("")).otherwise(F.col("_best.label")).alias("largest_city"),
        F.col("_best.value").alias("largest_population"),
        "large_cities",
    )


def run_population_by_country_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_by_key(_valid(spark, tables_dir), "country", "population", "total_population")


def run_largest_city_by_country_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_city(_valid(spark, tables_dir))


def run_large_cities_by_country_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_above_by_key(_valid(spark, tables_dir), "country", "population", LARGE_CITY_THRESHOLD, "city_count")


def run_most_populous_city_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """General arg-max over every row with a population, no validation, no blanking."""
    rows = read_table(spark, tables_dir, "city_records").select("city", "country", "population")
    return argmax_by_key(rows, "country", "city", "population")


def run_most_populous_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_with_ties(_valid(spark, tables_dir), "population")


def run_largest_cities_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_with_ties_by_group(_valid(spark, tables_dir), "country", "population")


def run_sorted_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_key(_valid(spark, tables_dir), ["country", "city", "city_id"])


def run_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_summary(_valid(spark, tables_dir))


VALID_CITY_RECORDS_SQL = """
SELECT city_id, city, country, population FROM city_records
WHERE country IS NOT NULL AND regexp_full_match(country, '[A-Za-z0-9_-]+')
  AND population IS NOT NULL AND population BETWEEN 0 AND 999999999
"""

POPULATION_BY_COUNTRY_RECORDS_SQL = f"""
SELECT country, CAST(sum(population) AS BIGINT) AS total_population FROM ({VALID_CITY_RECORDS_SQL}) GROUP BY 1
"""

LARGEST_CITY_BY_COUNTRY_RECORDS_SQL = f"""
SELECT country, CASE WHEN population = 0 THEN '' ELSE city END AS city, population
FROM ({VALID_CITY_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city NULLS LAST) = 1
"""

LARGE_CITIES_BY_COUNTRY_RECORDS_SQL = f"""
SELECT country, count(*) FILTER (WHERE population > 100000) AS city_count FROM ({VALID_CITY_RECORDS_SQL}) GROUP BY 1
"""

MOST_POPULOUS_CITY_PER_COUNTRY_SQL = """
SELECT country, city, population FROM city_records WHERE population IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city NULLS LAST) = 1
"""

MOST_POPULOUS_CITIES_SQL = f"""
WITH v AS ({VALID_CITY_RECORDS_SQL}) SELECT * FROM v WHERE population = (SELECT max(population) FROM v)
"""

LARGEST_CITIES_WITH_TIES_SQL = f"""
SELECT * FROM ({VALID_CITY_RECORDS_SQL}) QUALIFY population = max(population) OVER (PARTITION BY country)
"""

SORTED_CITIES_SQL = f"""
SELECT * FROM ({VALID_CITY_RECORDS_SQL}) ORDER BY country, city NULLS LAST, city_id
"""

COUNTRY_SUMMARY_SQL = f"""
WITH v AS ({VALID_CITY_RECORDS_SQL}),
a AS (SELECT country, CAST(count(*) AS BIGINT) AS city_rows, CAST(sum(population) AS BIGINT) AS total_population,
             count(*) FILTER (WHERE population > 100000) AS large_cities FROM v GROUP BY 1),
b AS (SELECT country, CASE WHEN population = 0 THEN '' ELSE city END AS largest_city, population AS largest_population
      FROM v QUALIFY row_number() OVER (PARTITION BY country ORDER BY population DESC, city NULLS LAST) = 1)
SELECT a.country, city_rows, total_population, largest_city, largest_population, large_cities
FROM a JOIN b USING (country)
"""
