"""Exact quantiles and concentration from counts of values, never from lists of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.operators.ordered import running_sums, sorted_parts
from keytally.sources.cities import city_rows
from keytally.sources.tables import read_table

QUANTILES = {"median_min": 50, "p90_min": 90, "p99_min": 99}


def route_duration_quantiles(records: DataFrame, quantiles: dict[str, int] = QUANTILES) -> DataFrame:
    """Flight times per route that the given percentages of its records do not exceed.

    Each quantile is the smallest duration found on the route with at least
    that share of the records at or below it. A record delivered again counts
    once. A route has only as many rows to sum up as it has different
    durations, so a busy one is no burden to a task.
    """
    used = records.select("record_id", "origin", "destination", "duration_min").dropna(subset=["origin", "destination", "duration_min"])
    route = ["origin", "destination"]
    counts = used.distinct().groupBy(*route, "duration_min").agg(F.count(F.lit(1)).alias("n"))
    of_route = Window.partitionBy(*route)
    upto = counts.withColumns({"upto": F.sum("n").over(of_route.orderBy("duration_min")), "total": F.sum("n").over(of_route)})
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * q, F.col("duration_min"))).alias(name) for name, q in quantiles.items()]
    return upto.groupBy(*route).agg(F.sum("n").alias("record_count"), *reached)


def urban_concentration(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """How few of a country's largest cities hold half of its city population, and the smallest of those.

    Cities of equal size are counted, then added up from the largest down.
    The half is reached within one size, of which only as many cities count
    as it takes. A country without inhabitants needs none.
    """
    sizes = city_rows(lines).groupBy("country", "population").agg(F.count(F.lit(1)).alias("cities"))
    totals = sizes.groupBy("country").agg(
        F.sum("cities").alias("city_count"), F.sum(F.col("population") * F.col("cities")).alias("total")
    )
    placed = sorted_parts(sizes.withColumn("smaller", -F.col("population")), ["country", "smaller"], partitions)
    upto = running_sums(placed, ["country"], {"people": F.col("population") * F.col("cities"), "larger": "cities"})
    before = F.col("people") - F.col("population") * F.col("cities")
    reached = upto.join(totals, "country").where((F.col("total") > 0) & (2 * before < F.col("total")) & (2 * F.col("people") >= F.col("total")))
    needed = F.ceil((F.col("total") - 2 * before) / (2 * F.col("population")))
    halves = reached.select("country", (F.col("larger") - F.col("cities") + needed).alias("half_city_count"), F.col("population").alias("half_smallest_population"))
    return totals.join(halves, "country", "left").select(
        "country", "city_count", F.coalesce("half_city_count", F.lit(0)).alias("half_city_count"), "half_smallest_population"
    )


def run_route_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_duration_quantiles(read_table(spark, tables_dir, "flight_records"))


def run_urban_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urban_concentration(read_table(spark, tables_dir, "city_lines"))


ROUTE_DURATION_QUANTILES_SQL = """
WITH r AS (
  SELECT DISTINCT record_id, origin, destination, duration_min FROM flight_records
  WHERE origin IS NOT NULL AND destination IS NOT NULL AND duration_min IS NOT NULL)
SELECT origin, destination, CAST(count(*) AS BIGINT) AS record_count, quantile_disc(duration_min, 0.5) AS median_min,
       quantile_disc(duration_min, 0.9) AS p90_min, quantile_disc(duration_min, 0.99) AS p99_min
FROM r GROUP BY 1, 2
"""

URBAN_CONCENTRATION_SQL = r"""
WITH f AS (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS p FROM city_lines),
c AS (
  SELECT p[3] AS country, CAST(p[5] AS BIGINT) AS population FROM f
  WHERE len(p) >= 5 AND regexp_full_match(p[3], '[A-Za-z0-9_-]+') AND regexp_full_match(p[5], '[0-9]{1,9}')),
s AS (
  SELECT *, row_number() OVER w AS k, sum(population) OVER w AS upto, sum(population) OVER (PARTITION BY country) AS total
  FROM c WINDOW w AS (PARTITION BY country ORDER BY population DESC ROWS UNBOUNDED PRECEDING))
SELECT country, CAST(count(*) AS BIGINT) AS city_count,
       CAST(coalesce(min(k) FILTER (total > 0 AND 2 * upto >= total), 0) AS BIGINT) AS half_city_count,
       max(population) FILTER (total > 0 AND 2 * upto >= total) AS half_smallest_population
FROM s GROUP BY 1
"""
