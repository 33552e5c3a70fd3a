"""Column functions for local flight clocks and time zones.

Clocks are local ``hhmm`` text: the first two characters are hours and the rest minutes, so
``2400`` is the next midnight, ``0099`` is 01:39 and ``630`` is 63 hours. Every function here
is zone-independent: results are instants, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import utc_wall

# Zone of an airport whose coordinates are not numbers; any clock converted in it fails the job.
NO_ZONE = "TIMEZONE"



def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n), F.lit(0), F.lit(0))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text) -> Column:
    """A ``yyyy-MM-dd`` date, or null when the text is not one."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd")).cast("date")


def valid_clock(clock) -> Column:
    """A clock the conversion accepts: at least three characters, all digits."""
    return _col(clock).rlike("^[0-9]{3,}$")


def clock_offset(clock) -> Column:
    """The clock as a day-time interval: first two characters hours, the rest minutes."""
    c = _col(clock)
    return F.make_dt_interval(F.lit(0), F.substring(c, 1, 2).cast("int"),
                              F.substring(c, 3, 2**31 - 1).cast("int"), F.lit(0))


def resolve_repeated_midnight(first, zone, wall_midnight) -> Column:
    """Given ``first``, the earliest instant whose local time in ``zone`` is ``wall_midnight``,
    the later instant one hour on when local midnight repeats (standard time)."""
    later = _col(first) + _hours(1)
    repeated = F.convert_timezone(F.lit("UTC"), _col(zone), utc_wall(later)) == _col(wall_midnight)
    return F.when(repeated, later).otherwise(_col(first))


def local_datetime_to_utc(local, zone) -> Column:
    """The instant of a local date-time (TIMESTAMP_NTZ) in ``zone``, with the offset in force
    then: a time in a skipped hour moves forward by the gap, a repeated time takes the earlier
    instant."""
    lt = _col(local)
    return F.make_timestamp(F.year(lt), F.month(lt), F.dayofmonth(lt), F.hour(lt), F.minute(lt),
                            F.lit(0), _col(zone))


def local_midnight(date, zone) -> Column:
    """The instant of local midnight of ``date`` in ``zone``. A skipped midnight takes the
    standard-time offset (the instant after the gap); a repeated midnight takes the later,
    standard-time instant."""
    d = _col(date)
    z = _col(zone)
    first = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                             F.lit(0), z)
    wall_midnight = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0),
                                         F.lit(0), F.lit(0))
    later = first + _hours(1)
    repeated = F.convert_timezone(F.lit("UTC"), z, utc_wall(later)) == wall_midnight
    return F.when(repeated, later).otherwise(first)


def local_to_utc(date, clock, zone) -> Column:
    """Midnight rule: local midnight of ``date`` in ``zone`` plus the clock, as a UTC instant.
    On a daylight-saving day, times after the change keep the midnight offset. Null clocks give
    null; the zone is only evaluated where the clock is present."""
    c = _col(clock)
    return F.when(c.isNotNull(), local_midnight(date, zone) + clock_offset(c))


def wall_clock_to_utc(date, clock, zone) -> Column:
    """Wall-clock rule: the local date-time ``date`` 00:00 plus the clock, read in ``zone`` with
    the offset in force then. A time in a skipped hour moves forward by the gap; a repeated time
    takes the earlier instant."""
    d = _col(date)
    c = _col(clock)
    local = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                                 F.lit(0)) + clock_offset(c)
    instant = F.make_timestamp(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local),
                               F.minute(local), F.lit(0), _col(zone))
    return F.when(c.isNotNull(), instant)


def add_day_if_before(ts, anchor) -> Column:
    """Overnight repair: add 24 hours once when both are present and ``ts`` is before
    ``anchor``."""
    t = _col(ts)
    a = _col(anchor)
    return F.when(t.isNotNull() & a.isNotNull() & (t < a), t + _hours(24)).otherwise(t)


def midnight_offset_seconds(date, zone) -> Column:
    """Seconds east of UTC of ``zone`` at local midnight of ``date`` (standard-time offset when
    midnight is skipped or repeated)."""
    d = _col(date)
    as_utc = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0),
                              F.lit(0), F.lit("UTC"))
    return (F.unix_seconds(as_utc) - F.unix_seconds(local_midnight(d, zone))).cast("double")


def hour_start(ts) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))
