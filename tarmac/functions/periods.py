"""Column functions for reporting periods (year, month) carried in archive and object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_year(archive) -> Column:
    """Year reported by an archive named ``YYYYMM_NNN.zip``: characters 1-4."""
    return F.substring(_col(archive), 1, 4).try_cast("int")


def archive_month(archive) -> Column:
    """Month reported by an archive: characters 5-6."""
    return F.substring(_col(archive), 5, 2).try_cast("int")


def period_index(year, month) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def following_month(year, month) -> tuple[Column, Column]:
    """The calendar month after (year, month); December rolls into January."""
    idx = period_index(year, month) + 1
    return (F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def period_from_name(name) -> tuple[Column, Column]:
    """The (year, month) an object name in the raw store reports, or nulls.

    Either a ``year=Y/month=M`` directory pair, or a base name containing ``csv`` that starts
    with four digits and a month of two digits (one digit when the sixth character is not a
    digit). Months outside 1-12 give no period."""
    n = _col(name)
    base = F.substring_index(n, "/", -1)
    dir_year = F.regexp_extract(n, r"(?:^|/)year=([0-9]+)/month=([0-9]+)/", 1)
    dir_month = F.regexp_extract(n, r"(?:^|/)year=([0-9]+)/month=([0-9]+)/", 2)
    has_dirs = dir_year != ""
    base_ok = base.contains("csv") & base.rlike("^[0-9]{5}")
    base_year = F.substring(base, 1, 4)
    base_month = F.when(base.rlike("^[0-9]{6}"), F.substring(base, 5, 2)) \
        .otherwise(F.substring(base, 5, 1))
    year = F.when(has_dirs, dir_year.try_cast("int")).when(base_ok, base_year.try_cast("int"))
    month = F.when(has_dirs, dir_month.try_cast("int")).when(base_ok, base_month.try_cast("int"))
    ok = month.between(1, 12)
    return (F.when(ok, year), F.when(ok, month))
