"""Deliveries of monthly archives: cleaning, validation and the choice of what to publish.

A delivery is the set of lines sharing ``(archive, landed_at)``. The same delivery may be recorded
more than once with identical rows; every operator here counts it once.

Scale: validation is one grouped aggregate per delivery whose partial aggregation runs map-side,
so only one small row per delivery and task is shuffled, never line text. Publishing joins the
lines with the small table of chosen deliveries and removes recorded copies, the one shuffle of
line text in the ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.periods import archive_month, archive_year
from tarmac.functions.text import clean_line, clean_line_one_comma, field_count
from tarmac.schema import EXPECTED_HEADER

OK = "ok"
UNEXPECTED_FORMAT = "unexpected_format"
DATA_UNAVAILABLE = "data_unavailable"

DELIVERY = ["archive", "landed_at"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(archive, landed_at, line_no)``: recorded copies of a delivery collapse."""
    return (lines.select("archive", "landed_at", "line_no", "line_text")
            .dropDuplicates(["archive", "landed_at", "line_no"]))


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Every distinct delivered line with its cleaned value and comma-separated field count."""
    return (distinct_lines(lines)
            .withColumn("clean_value", clean_line("line_text"))
            .select("archive", "landed_at", "line_no", "clean_value",
                    field_count("clean_value").alias("field_count")))


def _status(header_ok: F.Column, has_data: F.Column) -> F.Column:
    return (F.when(~header_ok, F.lit(UNEXPECTED_FORMAT))
            .when(~has_data, F.lit(DATA_UNAVAILABLE))
            .otherwise(F.lit(OK)))


def _with_published(per_delivery: DataFrame) -> DataFrame:
    latest_ok = F.max(F.when(F.col("status") == OK, F.col("landed_at"))).over(
        Window.partitionBy("archive"))
    return per_delivery.withColumn(
        "published", F.coalesce(F.col("landed_at") == latest_ok, F.lit(False)))


def delivery_flags(lines: DataFrame) -> DataFrame:
    """``archive, landed_at, status, published`` per delivery, from fixed-width aggregates only
    (boolean and long maxima), so the partial aggregation is a hash aggregate and no line text
    leaves its task."""
    header_ok = (F.col("line_no") == 1) & (clean_line("line_text") == F.lit(EXPECTED_HEADER))
    per_delivery = (lines.groupBy(*DELIVERY)
                    .agg(F.max(header_ok).alias("header_ok"),
                         F.max("line_no").alias("last_line"))
                    .withColumn("status", _status(F.col("header_ok"), F.col("last_line") > 1)))
    return _with_published(per_delivery).select(*DELIVERY, "status", "published")


def delivery_status(lines: DataFrame) -> DataFrame:
    """One row per delivery: year, month, cleaned header, status, data line count and whether
    it is the delivery its archive publishes (its latest ``ok`` delivery).

    status is ``unexpected_format`` unless line 1 cleans to exactly the expected header, else
    ``data_unavailable`` without any line above 1 (a blank one counts), else ``ok``.

    Each task marks the line numbers it meets in bitmaps of 4 KB for 32,768 numbers, so what is shuffled
    to count distinct lines is a fraction of a byte per line, and text is read for headers only."""
    numbers = (lines.groupBy(*DELIVERY, F.bitmap_bucket_number("line_no").alias("part"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.when(
                   F.col("line_no") > 1, F.col("line_no")))).alias("seen"))
               .groupBy(*DELIVERY).agg(F.sum(F.bitmap_count("seen")).alias("data_lines")))
    headers = (lines.where("line_no = 1").groupBy(*DELIVERY)
               .agg(F.max(clean_line("line_text")).alias("header")))
    per_delivery = numbers.join(headers, DELIVERY, "left")
    header_ok = F.coalesce(F.col("header") == F.lit(EXPECTED_HEADER), F.lit(False))
    per_delivery = per_delivery.withColumn("status", _status(header_ok, F.col("data_lines") > 0))
    return (_with_published(per_delivery)
            .select("archive", "landed_at", archive_year("archive").alias("year"),
                    archive_month("archive").alias("month"), "header", "status",
                    F.col("data_lines").cast("long").alias("data_lines"), "published"))


def published_deliveries(status: DataFrame) -> DataFrame:
    return status.filter("published").select(*DELIVERY)


def published_lines(lines: DataFrame, status: DataFrame | None = None, gather: bool = False) -> DataFrame:
    """The published lines of every archive: the data lines (line 1 excluded) of its latest
    accepted delivery, cleaned. Blank lines, repeated headers and lines of any field count stay.

    With ``gather`` the shuffle that removes recorded copies brings all lines of an archive into one task, as
    a job needs them that writes a file per archive."""
    status = delivery_flags(lines) if status is None else status
    chosen = published_deliveries(status)
    data = (lines.filter(F.col("line_no") > 1).join(chosen, DELIVERY, "left_semi")
            .select("archive", "landed_at", "line_no", clean_line("line_text").alias("value")))
    if gather:
        data = data.repartition("archive")
    return (data.dropDuplicates(["archive", "landed_at", "line_no"])
            .select(archive_year("archive").alias("year"), archive_month("archive").alias("month"),
                    "archive", "landed_at", "line_no", "value"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The delivery with the greatest landed_at of each archive, whatever its content."""
    return lines.groupBy("archive").agg(F.max("landed_at").alias("landed_at"))


def shell_published_lines(lines: DataFrame) -> DataFrame:
    """The shell ingest: each archive's latest delivery, unvalidated and whole (line 1 too),
    cleaned with the one-comma rule."""
    data = lines.join(latest_deliveries(lines), DELIVERY, "left_semi")
    return (data.dropDuplicates(["archive", "landed_at", "line_no"])
            .select(archive_year("archive").alias("year"), archive_month("archive").alias("month"),
                    "archive", "landed_at", "line_no",
                    clean_line_one_comma("line_text").alias("value")))


def delivery_latency(status: DataFrame) -> DataFrame:
    """How long after the end of its reported month each delivery in ``status`` (``delivery_flags``)
    landed, and its position among the deliveries of its archive."""
    status = status.withColumns({"year": archive_year("archive"), "month": archive_month("archive")})
    after = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    month_end = F.make_timestamp(F.year(after), F.month(after), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0), F.lit("UTC"))
    number = F.row_number().over(Window.partitionBy("archive").orderBy("landed_at"))
    return (status
            .withColumn("month_end", month_end)
            .select("archive", "landed_at", "status", number.cast("int").alias("delivery_number"),
                    "month_end",
                    ((F.unix_micros("landed_at") - F.unix_micros("month_end")) / 86_400_000_000.0)
                    .alias("latency_days")))


def revision_diff(lines: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """For each accepted delivery that follows an earlier accepted one of the same archive, the
    data lines added, removed, changed and unchanged, compared on line_no after cleaning."""
    status = delivery_flags(lines) if status is None else status
    accepted = status.filter(F.col("status") == OK).select(*DELIVERY)
    prev = F.lag("landed_at").over(Window.partitionBy("archive").orderBy("landed_at"))
    pairs = (accepted.withColumn("previous_landed_at", prev)
             .filter(F.col("previous_landed_at").isNotNull()))
    data = (lines.filter(F.col("line_no") > 1).join(accepted, DELIVERY, "left_semi")
            .dropDuplicates(["archive", "landed_at", "line_no"])
            .select("archive", "landed_at", "line_no", clean_line("line_text").alias("value")))
    later = pairs.join(data, DELIVERY).select("archive", "landed_at", "previous_landed_at",
                                               "line_no", F.col("value").alias("new_value"))
    earlier = (pairs.join(data.withColumnRenamed("landed_at", "previous_landed_at"),
                          ["archive", "previous_landed_at"])
               .select("archive", "landed_at", "previous_landed_at", "line_no",
                       F.col("value").alias("old_value")))
    both = later.join(earlier, ["archive", "landed_at", "previous_landed_at", "line_no"], "full")
    counts = both.groupBy("archive", "landed_at", "previous_landed_at").agg(
        F.count_if(F.col("old_value").isNull()).alias("added"),
        F.count_if(F.col("new_value").isNull()).alias("removed"),
        F.count_if(F.col("new_value").isNotNull() & F.col("old_value").isNotNull()
                   & (F.col("new_value") != F.col("old_value"))).alias("changed"),
        F.count_if(F.col("new_value") == F.col("old_value")).alias("unchanged"))
    return (pairs.join(counts, ["archive", "landed_at", "previous_landed_at"], "left")
            .select("archive", "landed_at", "previous_landed_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("added", "removed", "changed", "unchanged")]))
