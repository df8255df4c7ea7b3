"""Validity rules for census data, as column predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid country is one or more ASCII letters, digits, underscores or hyphens.
COUNTRY_PATTERN = r"\A[A-Za-z0-9_-]+\z"
# A valid raw population is 1 to 9 ASCII digits; leading zeros are allowed.
POPULATION_PATTERN = r"\A[0-9]{1,9}\z"
# Largest population a valid typed row may hold (nine digits).
MAX_POPULATION = 999_999_999
# Cities strictly above this many inhabitants count as large.
LARGE_CITY_THRESHOLD = 100_000


def valid_country(country: Column) -> Column:
    """Whole text is ASCII word characters or hyphens (``\\z``, not ``$``, so no trailing newline slips in)."""
    return country.isNotNull() & country.rlike(COUNTRY_PATTERN)


def valid_population_text(raw: Column) -> Column:
    """Whole text is 1 to 9 ASCII digits."""
    return raw.isNotNull() & raw.rlike(POPULATION_PATTERN)


def valid_population_value(population: Column) -> Column:
    """A typed population between 0 and 999999999."""
    return population.isNotNull() & population.between(0, MAX_POPULATION)


def population_from_text(raw: Column) -> Column:
    """Decimal value of validated population text (``007`` is 7)."""
    return raw.try_cast("bigint")


def fail_if(condition: Column, message: str) -> Column:
    """NULL, or a task failure with ``message`` when ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message)))
