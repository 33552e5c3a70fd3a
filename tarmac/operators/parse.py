"""Splitting published lines into flight fields, and accounting for the lines that drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import first_field, split_fields
from tarmac.schema import FLIGHT_FIELDS

N_FIELDS = len(FLIGHT_FIELDS)


def is_displaced(value: F.Column) -> F.Column:
    """A line whose quoted text held a comma and whose last field was lost. It has 27 fields again, but from
    the comma on each holds its neighbour's value: the cancelled flag stands as CANCELLATION_CODE, and the
    code, a letter or nothing, as DIVERTED."""
    return F.substring_index(value, ",", -3).rlike("^[0-9.]+,[^0-9,]*,")


def is_flight_line(value) -> F.Column:
    """A line the parse keeps: exactly 27 comma-separated fields in their places, first not ``FL_DATE``."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.size(split_fields(v)) == N_FIELDS) & (first_field(v) != "FL_DATE") & ~is_displaced(v)


def parse_flights(published: DataFrame, value: str = "value",
                  keep: tuple[str, ...] = ("archive", "line_no")) -> DataFrame:
    """Split each kept line on every comma into the 27 named text fields; an empty field is
    null. Blank lines, headers anywhere, lines of another field count and lines whose quoted text held a
    comma drop silently (see ``drop_reasons`` for them)."""
    parts = split_fields(value)
    fields = [F.nullif(parts.getItem(i), F.lit("")).alias(name)
              for i, name in enumerate(FLIGHT_FIELDS)]
    return published.filter(is_flight_line(value)).select(*keep, *fields)


def drop_reasons(published: DataFrame, value: str = "value") -> DataFrame:
    """The published lines ``parse_flights`` drops, each with its reason (``blank``, ``header``
    or ``field_count``) and its comma-separated field count. That is 27 where a comma in quoted text made up
    for a lost field."""
    v = F.col(value)
    n = F.size(split_fields(v)).cast("int")
    reason = (F.when(v == "", F.lit("blank"))
              .when(first_field(v) == "FL_DATE", F.lit("header"))
              .otherwise(F.lit("field_count")))
    return (published.filter(~is_flight_line(value))
            .select("archive", "line_no", v.alias("value"), reason.alias("reason"),
                    n.alias("field_count")))
