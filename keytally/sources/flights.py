"""Flight lines: ``passenger_id,flight_id,origin,destination,departure_epoch,duration_min``.

Headerless and unquoted. Only the first two fields are required; a line
with fewer is malformed. Malformed lines are dropped by default
(``on_malformed="drop"``) or fail the job (``"fail"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.fields import field, field_at, has_fields, parse_integer, split_fields
from keytally.functions.validation import fail_if
from keytally.sources.tables import scan_lines

# Flight lines: comma-separated; passenger in field 0, flight in field 1;
# a line needs both to be usable.
FLIGHT_SEP = ","
PASSENGER_FIELD, FLIGHT_FIELD = 0, 1
MIN_FLIGHT_FIELDS = 2


def line_ids(lines: DataFrame) -> tuple[str, ...]:
    """The identifying columns a table of lines carries: ``line_id`` and ``source_file`` when present."""
    return tuple(c for c in ("line_id", "source_file") if c in lines.columns)


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def project_fields(
    lines: DataFrame,
    sep: str,
    fields: dict[str, int],
    min_fields: int,
    on_malformed: str = "drop",
    keep: tuple[str, ...] = (),
    value: str = "value",
) -> DataFrame:
    """Named columns taken by position from delimited lines.

    ``fields`` maps an output name to a field index; a field past the end
    of its line is NULL. Lines with fewer than ``min_fields`` fields are
    dropped, or raise in ``"fail"`` mode. Columns in ``keep`` pass through.

    The filter is a cheap separator test, so pushing it below the
    projection costs little; the line is then split once, or, when only
    the leading fields are needed, cut with ``substring_index`` and not
    split at all.
    """
    _check_mode(on_malformed)
    ok = has_fields(value, sep, min_fields)
    if on_malformed == "fail":
        ok = F.coalesce(fail_if(~ok, f"malformed line: needs at least {min_fields} field(s)"), ok)
    rows = lines.where(ok)
    top = max(fields.values(), default=-1)
    if top < min_fields and top <= 1:
        cols = [field_at(value, sep, i).alias(name) for name, i in fields.items()]
        return rows.select(*keep, *cols)
    parts = rows.select(*keep, split_fields(value, sep).alias("_parts"))
    return parts.select(*keep, *[field(F.col("_parts"), i).alias(name) for name, i in fields.items()])


def passenger_flights(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """(passenger_id, flight_id) of every line with at least two fields, as exact text."""
    return project_fields(
        lines,
        FLIGHT_SEP,
        {"passenger_id": PASSENGER_FIELD, "flight_id": FLIGHT_FIELD},
        MIN_FLIGHT_FIELDS,
        on_malformed,
    )


def passenger_keys(lines: DataFrame, on_malformed: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """passenger_id (field 0) of every line with at least one field."""
    return project_fields(lines, FLIGHT_SEP, {"passenger_id": PASSENGER_FIELD}, 1, on_malformed, keep)


def malformed_flight_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot give a passenger and a flight, with the reason.

    ``no_fields`` for a separator-only line, ``one_field`` for one field
    (a blank line included).
    """
    reason: Column = F.when(~has_fields("value", FLIGHT_SEP, 1), F.lit("no_fields")).when(
        ~has_fields("value", FLIGHT_SEP, MIN_FLIGHT_FIELDS), F.lit("one_field")
    )
    return lines.select(*line_ids(lines), reason.alias("reason")).where(F.col("reason").isNotNull())


def parse_flight_lines(lines: DataFrame, on_malformed: str = "drop", extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed flight rows, one per line with at least two fields.

    Fields 2-3 are NULL when absent; fields 4-5 are NULL when absent, empty,
    or not an optional minus sign and ASCII digits within range. Fields
    after the sixth are ignored. ``line_id`` and ``source_file`` are kept
    when present, and so are the columns named in ``extra``, after the others.
    """
    keep = line_ids(lines)
    raw = project_fields(
        lines,
        FLIGHT_SEP,
        {
            "passenger_id": 0,
            "flight_id": 1,
            "origin": 2,
            "destination": 3,
            "_departure": 4,
            "_duration": 5,
        },
        MIN_FLIGHT_FIELDS,
        on_malformed,
        keep=keep + tuple(extra),
    )
    return raw.select(
        *keep,
        "passenger_id",
        "flight_id",
        "origin",
        "destination",
        parse_integer(F.col("_departure"), "bigint").alias("departure_epoch"),
        parse_integer(F.col("_duration"), "int").alias("duration_min"),
        *extra,
    )


def read_flights(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Typed flight rows from landed text files under ``path``, with ``source_file``."""
    return parse_flight_lines(scan_lines(spark, path), on_malformed)
