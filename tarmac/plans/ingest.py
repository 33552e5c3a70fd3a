"""Monthly ingest of delivered archives.

Queries over the ``flight_lines`` table of delivered archive lines (and the raw store listing),
and the jobs that publish into the raw store (``sources.store``), where rerunning a month replaces that
month's archives all at once and never touches another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.periods import (archive_month, archive_year, following_month, period_from_name,
                                      period_index)
from tarmac.functions.time import parse_date
from tarmac.operators import deliveries as D
from tarmac.operators.parse import parse_flights
from tarmac.sources import tables
from tarmac.sources.store import current_archives, publish_archives, read_raw_store
from tarmac.schema import FLIGHT_FIELDS


# ---------------------------------------------------------------------------------------------
# Validation and publishing
# ---------------------------------------------------------------------------------------------

def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: cleaned header, status (``ok``, ``unexpected_format``,
    ``data_unavailable``), number of data lines and whether its archive publishes it."""
    return D.delivery_status(tables.flight_lines(spark, folder))


def monthly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: per archive, the cleaned data lines of its latest accepted delivery, with the
    year and month the archive reports. Rejected deliveries are never published."""
    return D.published_lines(tables.flight_lines(spark, folder))


def clean_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivered line after the ingest cleaning, with its field count."""
    return D.cleaned_lines(tables.flight_lines(spark, folder))


def shell_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The shell variant: each archive's latest delivery, whole and unvalidated, cleaned with the
    one-comma rule."""
    return D.shell_published_lines(tables.flight_lines(spark, folder))


def delivery_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after its reported month ended each delivery landed, and which delivery of
    its archive it was."""
    return D.delivery_latency(D.delivery_flags(tables.flight_lines(spark, folder)))


def delivery_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines added, removed, changed and unchanged by each re-delivery of an accepted archive."""
    return D.revision_diff(tables.flight_lines(spark, folder))


def run_monthly_ingest(spark: SparkSession, folder: str, raw_store: str,
                       months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Publish into ``raw_store`` (all months, or only ``months``) and return the status of
    every delivery considered. The chosen months are replaced: an archive stored for one of them
    that no longer publishes anything leaves the store. Other months stay as they are."""
    lines = tables.flight_lines(spark, folder)
    if months is not None:
        wanted = F.lit(False)
        for y, m in months:
            wanted = wanted | F.col("archive").startswith(f"{y:04d}{m:02d}")
        lines = lines.filter(wanted)
    tables.shared_dir(spark)
    status = D.delivery_flags(lines).transform(tables.durable)
    month = F.substring("archive", 1, 6)
    considered = status.select(month.alias("period")).distinct()
    gone = (current_archives(spark, raw_store).withColumn("period", month)
            .join(considered, "period", "left_semi")
            .join(status.filter("published").select("archive"), "archive", "left_anti"))
    publish_archives(spark, D.published_lines(lines, status, gather=True), raw_store, gone, gathered=True)
    return status


def run_shell_ingest(spark: SparkSession, folder: str, raw_store: str) -> None:
    """Write one cleaned text file per archive (its latest delivery, whole) into
    ``raw_store``/``{archive name without .zip}.csv``-style folders."""
    from tarmac.sources.sinks import write_text_per_archive
    write_text_per_archive(shell_ingest(spark, folder), raw_store)


# ---------------------------------------------------------------------------------------------
# The month cursor
# ---------------------------------------------------------------------------------------------

def stored_periods(objects: DataFrame) -> DataFrame:
    year, month = period_from_name(F.col("name"))
    return objects.select(year.alias("year"), month.alias("month")).filter(F.col("year").isNotNull())


def latest_stored_month(spark: SparkSession, folder: str) -> DataFrame:
    """The latest (year, month) present in the raw store listing and the month after it; no row
    when no object name carries a period."""
    periods = stored_periods(tables.store_objects(spark, folder))
    latest = periods.agg(F.max(F.struct("year", "month")).alias("p")).filter(F.col("p").isNotNull())
    ny, nm = following_month(F.col("p.year"), F.col("p.month"))
    return latest.select(F.col("p.year").alias("latest_year"), F.col("p.month").alias("latest_month"),
                         ny.alias("next_year"), nm.alias("next_month"))


def next_month_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The default monthly run: the published lines of every archive of the month after the
    latest stored month (no rows when the store has no period)."""
    nxt = latest_stored_month(spark, folder).select(
        F.format_string("%04d%02d", "next_year", "next_month").alias("prefix"))
    lines = tables.flight_lines(spark, folder)
    month_lines = lines.join(F.broadcast(nxt), F.substring("archive", 1, 6) == F.col("prefix"),
                             "left_semi")
    return D.published_lines(month_lines)


def run_next_month_ingest(spark: SparkSession, folder: str, raw_store: str) -> DataFrame:
    """Publish the month after the latest stored month into ``raw_store`` and return the status
    of its deliveries. A month whose deliveries are all ``data_unavailable`` publishes nothing
    and ends quietly, to be retried; an ``unexpected_format`` delivery raises after the month's
    other archives are published."""
    nxt = latest_stored_month(spark, folder).collect()
    if not nxt:
        raise ValueError("the raw store holds no month; run the ingest for an explicit month")
    year, month = nxt[0]["next_year"], nxt[0]["next_month"]
    status = run_monthly_ingest(spark, folder, raw_store, months=[(year, month)])
    bad = status.filter(F.col("status") == D.UNEXPECTED_FORMAT).select("archive", "landed_at")
    if bad.limit(1).count():
        raise ValueError(f"unexpected format in deliveries of {year:04d}-{month:02d}")
    return status


def _month_states(status: DataFrame, stored: DataFrame, archives: DataFrame) -> DataFrame:
    """The state of every calendar month between the first and the last one stored or delivered."""
    index = period_index("year", "month").alias("period")
    per_archive = status.groupBy("archive").agg(
        F.bool_or(F.col("status") == D.OK).alias("accepted"),
        F.bool_or(F.col("status") == D.UNEXPECTED_FORMAT).alias("bad"))
    delivered = (per_archive.select(archive_year("archive").alias("year"),
                                    archive_month("archive").alias("month"), "accepted", "bad")
                 .groupBy(index).agg(
        F.count("*").alias("archives"), F.count_if(~F.col("accepted")).alias("waiting"),
        F.bool_or("accepted").alias("accepted"), F.bool_or("bad").alias("bad")))
    held = stored.select(index, F.lit(True).alias("stored")).distinct()
    lines = archives.groupBy(index).agg(F.sum("lines").alias("lines"))
    ends = held.select("period").union(delivered.select("period")).agg(
        F.min("period").alias("a"), F.max("period").alias("b")).where("a is not null")
    known = (ends.select(F.explode(F.sequence("a", "b")).alias("period")).join(held, "period", "left")
             .join(delivered, "period", "left").join(lines, "period", "left"))
    state = (F.when(F.col("stored"), "stored").when(F.col("accepted"), "published")
             .when(F.col("bad"), "rejected").when(F.col("archives") > 0, "unavailable")
             .otherwise("absent"))
    return known.select(
        F.floor(F.col("period") / 12).cast("int").alias("year"),
        (F.col("period") % 12 + 1).cast("int").alias("month"), state.alias("state"),
        F.coalesce("archives", F.lit(0)).alias("archives"),
        F.when(state == "stored", 0).otherwise(F.coalesce("waiting", F.lit(0))).cast("long")
        .alias("waiting_archives"),
        F.when(state == "published", F.coalesce("lines", F.lit(0))).otherwise(0).cast("long")
        .alias("published_lines"))


def run_catch_up_ingest(spark: SparkSession, folder: str, raw_store: str, states: str) -> DataFrame:
    """Publish everything that ``raw_store`` lacks, gaps included, and write the state of each month to
    ``states``, replacing the states of the run before.

    Months in the listing of ``store_objects`` were loaded elsewhere and stay as they are. Of all others,
    each archive with an accepted delivery is published once; a later run loads only archives that had
    none before. A month is ``stored``, ``published``, ``rejected`` (only deliveries of another format),
    ``unavailable`` (deliveries without data) or ``absent``, and none stops another."""
    stored = tables.durable(stored_periods(tables.store_objects(spark, folder)).distinct())
    year, month = archive_year("archive"), archive_month("archive")
    lines = tables.flight_lines(spark, folder).where(
        F.col("archive").rlike("^[0-9]{6}") & (year > 0) & month.between(1, 12))
    status = tables.durable(D.delivery_flags(lines))
    elsewhere = stored.select("year", "month")
    missing = (status.where("published").withColumns({"year": year, "month": month})
               .join(elsewhere, ["year", "month"], "left_anti")
               .join(current_archives(spark, raw_store).select("archive"), "archive", "left_anti")
               .select(*status.columns))
    if not missing.isEmpty():
        publish_archives(spark, D.published_lines(lines, missing, gather=True), raw_store, gathered=True)
    (_month_states(status, stored, current_archives(spark, raw_store)).coalesce(1)
     .write.mode("overwrite").parquet(states))
    return spark.read.parquet(states)


def catch_up_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a new raw store up to date in one run, and report the state of each month."""
    return run_catch_up_ingest(spark, folder, tables.scratch_path(spark, "raw"),
                               tables.scratch_path(spark, "months"))


# ---------------------------------------------------------------------------------------------
# Entry-point requests
# ---------------------------------------------------------------------------------------------

# Session setting holding the token the ingest entry point expects.
TOKEN_SETTING = "tarmac.ingest.token"


def _is_json_object(body: str) -> Column:
    return F.col(body).rlike(r"^\s*\{") & F.col(body).rlike(r"\}\s*$") \
        & F.try_parse_json(body).isNotNull()


def common_token(requests: DataFrame) -> str:
    """The token that most well-formed requests carry, ties to the least text; empty without any."""
    tokens = requests.where(_is_json_object("body")).select(
        F.get_json_object("body", "$.token").alias("token")).where("token is not null")
    row = tokens.groupBy("token").count().orderBy(F.desc("count"), "token").first()
    return row["token"] if row else ""


def ingest_request_dispatch(spark: SparkSession, folder: str, token: str | None = None
                            ) -> DataFrame:
    """For each call to the ingest entry point: ``ignored`` (not a JSON object, or a token other
    than ``token``), ``explicit`` (both year and month given and non-empty, used as written) or
    ``next`` (the month after the latest stored month, as four and two digits). The expected
    token defaults to the session setting ``tarmac.ingest.token``, and without it to the one that most
    requests carry."""
    requests = tables.ingest_requests(spark, folder)
    token = spark.conf.get(TOKEN_SETTING, None) if token is None else token
    token = common_token(requests) if token is None else token
    schema = "token string, bucket string, year string, month string"
    body = F.from_json(F.col("body"), schema, {"mode": "PERMISSIVE"})
    nxt = latest_stored_month(spark, folder).collect()
    next_y = F.lit(f"{nxt[0]['next_year']:04d}" if nxt else None).cast("string")
    next_m = F.lit(f"{nxt[0]['next_month']:02d}" if nxt else None).cast("string")
    parsed = requests.select("request_id", "received_at",
                             _is_json_object("body").alias("is_object"),
                             body.alias("b"))
    accepted = F.coalesce(F.col("is_object") & (F.col("b.token") == F.lit(token)), F.lit(False))
    explicit = (F.length(F.coalesce("b.year", F.lit(""))) > 0) & \
        (F.length(F.coalesce("b.month", F.lit(""))) > 0)
    action = (F.when(~accepted, F.lit("ignored"))
              .when(explicit, F.lit("explicit")).otherwise(F.lit("next")))
    return parsed.select(
        "request_id", "received_at", action.alias("action"),
        F.when(action == "explicit", F.col("b.year")).when(action == "next", next_y).alias("year"),
        F.when(action == "explicit", F.col("b.month")).when(action == "next", next_m)
        .alias("month"),
        F.when(action != "ignored", F.col("b.bucket")).alias("bucket"))


def run_ingest_requests(spark: SparkSession, folder: str, raw_store: str,
                        token: str | None = None) -> DataFrame:
    """Publish the month of every accepted request into ``raw_store``, each month once however often
    it is asked for. Returns each request with the number of archives its month published and an
    ``outcome``: ``ignored``, ``no_such_month``, ``nothing_to_publish`` or ``published``."""
    year, month = (F.col(c).try_cast("int") for c in ("year", "month"))
    asks = (F.col("action") != "ignored") & year.between(1, 9999) & month.between(1, 12)
    requests = tables.durable(ingest_request_dispatch(spark, folder, token).withColumn(
        "period", F.when(asks, F.format_string("%04d%02d", year, month))))
    periods = [r[0] for r in requests.select("period").distinct().collect() if r[0]]
    status = run_monthly_ingest(spark, folder, raw_store,
                                sorted((int(p[:4]), int(p[4:])) for p in periods))
    published = status.filter("published").groupBy(
        F.substring("archive", 1, 6).alias("period")).agg(F.count("*").alias("archives"))
    outcome = (F.when(F.col("action") == "ignored", "ignored")
               .when(F.col("period").isNull(), "no_such_month")
               .when(F.col("archives").isNull(), "nothing_to_publish").otherwise("published"))
    return requests.join(published, "period", "left").select(
        "request_id", "received_at", "action", "year", "month",
        F.coalesce("archives", F.lit(0)).alias("archives"), outcome.alias("outcome"))


def requested_months_ingest(spark: SparkSession, folder: str, token: str | None = None) -> DataFrame:
    """Carry out every accepted request on a new raw store and return the lines it then holds. The
    expected token defaults to the one most requests carry."""
    store = tables.scratch_path(spark, "raw")
    token = common_token(tables.ingest_requests(spark, folder)) if token is None else token
    run_ingest_requests(spark, folder, store, token)
    return read_raw_store(spark, store)


# ---------------------------------------------------------------------------------------------
# Source-side queries over published flights
# ---------------------------------------------------------------------------------------------

def parsed_flights(spark: SparkSession, folder: str) -> DataFrame:
    return parse_flights(monthly_ingest(spark, folder))


def default_month(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The month a default run works on: the month after the latest stored month."""
    row = latest_stored_month(spark, folder).first()
    if row is None:
        raise ValueError("the raw store holds no month; give the year and month explicitly")
    return row["next_year"], row["next_month"]


def select_month(spark: SparkSession, folder: str, year: int | None = None,
                 month: int | None = None) -> DataFrame:
    """The 27 flight fields of every parsed flight whose FL_DATE lies in the given month,
    whichever archive carried it; by default the month after the latest stored month, the one a
    default ingest asks the source for."""
    if year is None or month is None:
        year, month = default_month(spark, folder)
    d = parse_date("FL_DATE")
    return (parsed_flights(spark, folder)
            .filter((F.year(d) == year) & (F.month(d) == month))
            .select(*FLIGHT_FIELDS))


def stored_month(spark: SparkSession, raw_store: str, year: int, month: int) -> DataFrame:
    """The parsed flights of a raw store whose FL_DATE lies in the given month, with ``archive`` and
    ``line_no``. Only the archives that hold such flights are read, late ones included."""
    flights = parse_flights(read_raw_store(spark, raw_store, (year, month)))
    d = parse_date("FL_DATE")
    return flights.where((F.year(d) == year) & (F.month(d) == month))


def late_reported_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights carried in an archive of another month than their flight date, with how many
    months late (negative when the archive is earlier than the flight)."""
    d = parse_date("FL_DATE")
    flights = parsed_flights(spark, folder).select(
        "archive", "line_no", "FL_DATE", archive_year("archive").alias("archive_year"),
        archive_month("archive").alias("archive_month"), d.alias("d"))
    late = (F.col("archive_year") * 12 + F.col("archive_month")) - \
        (F.year("d") * 12 + F.month("d"))
    return (flights.filter(F.col("d").isNotNull())
            .withColumn("months_late", late.cast("int"))
            .filter(F.col("months_late") != 0)
            .select("archive", "line_no", "FL_DATE", "archive_year", "archive_month",
                    "months_late"))
