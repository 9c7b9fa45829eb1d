"""Merging exports into a stored ticket history, rewriting only the weeks that change.

The history lies under one folder, which later calls continue:

* ``weeks/batch=.../week_start=.../`` holds ticket rows.  A call writes the
  weeks that it changes as a new batch and leaves all others where they are.
  The first call writes every week.
* ``changes/batch=.../`` holds how many rows each night removed and added.
* ``manifest/`` holds one row per batch: its place in line, the last night
  merged and the weeks that it rewrote.  The newest batch that names a week
  holds that week's rows.

The manifest row is written last, as a single file, so a call that stops early
leaves the history as it was, and the next one takes the same nights again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from queuecast.functions.digest import row_digest
from queuecast.plans.history import ORDER_KEY, accepted_feed_rows
from queuecast.schema import TICKET_COLUMNS, TICKET_SCHEMA
from queuecast.storage import write_table

PIECE_ROWS = 500_000
_MANIFEST = "position int, batch string, last_night date, weeks array<date>"
_CHANGES = "night date, week_start date, rows_removed bigint, rows_added bigint"
_WEEKS = T.StructType([field for field in TICKET_SCHEMA if field.name != "week_start"]
                      + [T.StructField("batch", T.StringType()), TICKET_SCHEMA["week_start"]])


def _manifest(spark: SparkSession, folder: str) -> list:
    """The committed batches in order; none in a new folder."""
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").orderBy("position").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _in_weeks(column: Column, weeks: list) -> Column:
    known = [week for week in weeks if week is not None]
    inside = F.coalesce(column.isin(known), F.lit(False)) if known else F.lit(False)
    return inside | column.isNull() if None in weeks else inside


def _history(spark: SparkSession, folder: str, manifest: list, weeks: list | None = None) -> DataFrame:
    """Rows of the given weeks (or all), each read from the newest batch that holds its week."""
    newest = {week: row["batch"] for row in manifest for week in row["weeks"]}
    held: dict[str, list] = {}
    for week, batch in newest.items():
        if weeks is None or week in weeks:
            held.setdefault(batch, []).append(week)
    if not held:
        return spark.createDataFrame([], TICKET_SCHEMA)
    current = [(F.col("batch") == batch) & _in_weeks(F.col("week_start"), own) for batch, own in held.items()]
    rows = spark.read.schema(_WEEKS).parquet(f"{folder}/weeks")
    return rows.where(reduce(Column.__or__, current)).select(*TICKET_COLUMNS)


def _commit(rows: DataFrame, changes: DataFrame, folder: str, manifest: list, batch: str, last_night, weeks: list) -> None:
    spark = rows.sparkSession
    if weeks:
        rows.write.mode("errorifexists").partitionBy("week_start").parquet(f"{folder}/weeks/batch={batch}")
    write_table(changes, f"{folder}/changes/batch={batch}")
    entry = spark.createDataFrame([(len(manifest), batch, last_night, weeks)], _MANIFEST)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/manifest")


def _mark() -> Column:
    """What counting changes needs of a ticket row: its week and whether it equals another."""
    return F.struct("week_start", row_digest(TICKET_COLUMNS).alias("digest"))


def _states(feed: DataFrame) -> DataFrame:
    """Per ticket and night with exports of it: its row after that night (``now``) and after the one before, as marks.

    The last night of a ticket also holds the whole row (``latest``).
    """
    rows = accepted_feed_rows(feed).withColumn("night", F.to_date("exported_at"))
    exports = Window.partitionBy("ticket_id").orderBy(*ORDER_KEY)
    following = rows.withColumn("_next", F.lead("night").over(exports))
    newest = following.where("_next is null or _next != night")
    state = newest.select("ticket_id", "night", _mark().alias("now"),
                          F.when(F.col("_next").isNull(), F.struct(*TICKET_COLUMNS)).alias("latest"))
    return state.withColumn("before", F.lag("now").over(Window.partitionBy("ticket_id").orderBy("night")))


def _replaced(states: DataFrame, history: DataFrame) -> DataFrame:
    """Each ticket's first new state beside every stored row of it (``was``), or beside none.

    Only the marks of stored rows are moved to find them.
    """
    stored = history.where("ticket_id is not null").select("ticket_id", F.lit(True).alias("stored"), _mark().alias("was"))
    first = states.where("before is null").select("ticket_id", "night", "now")
    met = first.join(stored, "ticket_id", "left").dropDuplicates()
    return met.select("ticket_id", "night", F.col("now.week_start").alias("week_start"), F.col("was.week_start").alias("old_week"),
                      F.coalesce("stored", F.lit(False)).alias("stored"),
                      F.coalesce(F.col("was.digest") == F.col("now.digest"), F.lit(False)).alias("same"))


def _changes(states: DataFrame, replaced: DataFrame) -> DataFrame:
    """Per night and week: ticket rows that went and rows that came."""
    count = lambda week, removed: F.struct(F.col(week).alias("week_start"), F.lit(removed).alias("removed"))
    went = replaced.where("stored and not same").select("night", count("old_week", 1).alias("event"))
    came = (replaced.groupBy("ticket_id", "night").agg(F.first("week_start").alias("week_start"), F.max("same").alias("held"))
            .where("not held").select("night", count("week_start", 0).alias("event")))
    later = states.where("before.digest != now.digest").select(
        "night", F.explode(F.array(count("before.week_start", 1), count("now.week_start", 0))).alias("event"))
    removed = F.sum("event.removed")
    return went.unionByName(came).unionByName(later).groupBy("night", F.col("event.week_start").alias("week_start")).agg(
        removed.cast("bigint").alias("rows_removed"), (F.count("*") - removed).cast("bigint").alias("rows_added"))


def _merged(history: DataFrame, replaced: DataFrame, latest: DataFrame) -> DataFrame:
    """``history`` with exact repeats collapsed, without the ``replaced`` rows (``ticket_id``, ``week_start``) and with the ``latest``.

    All meet in one shuffle that already deals the rows as they are written: by
    week, and large weeks in pieces.  Rows without a ticket id are spread over
    the pieces too.
    """
    largest = history.groupBy("week_start").count().agg(F.max("count")).first()[0] or 0
    gone = replaced.select(*[F.col(field.name) if field.name in ("ticket_id", "week_start") else F.lit(None).cast(field.dataType).alias(field.name)
                             for field in TICKET_SCHEMA])
    kinds = [part.select(*TICKET_COLUMNS, F.lit(kind).alias("_kind")) for kind, part in enumerate((gone, history, latest))]
    rows = reduce(DataFrame.unionByName, kinds).withColumn("_spread", F.when(F.col("ticket_id").isNull(), F.xxhash64("created_at", "customer_id")))
    rows = rows.withColumn("_piece", F.pmod(F.xxhash64("ticket_id", "_spread"), F.lit(-(-largest // PIECE_ROWS) or 1)))
    rows = rows.repartition("week_start", "_piece")
    alike = Window.partitionBy("week_start", "_piece", "ticket_id", "_spread").orderBy("_kind", "_digest")
    seen = rows.withColumn("_digest", row_digest(TICKET_COLUMNS)).withColumns({
        "_first": F.first("_kind").over(alike), "_before": F.lag("_digest").over(alike)})
    kept = (F.col("_kind") == 1) & (F.col("_first") == 1) & ~F.col("_before").eqNullSafe(F.col("_digest"))
    return seen.where((F.col("_kind") == 2) | kept).select(*TICKET_COLUMNS)


def merge_new_nights(tickets: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Merge every night of ``feed`` that ``folder`` does not hold yet; returns the changes of all nights merged so far.

    A night is a calendar date of ``exported_at``.  The first call begins with
    ``tickets``, exact repeats collapsed; later calls ignore it.  Nights after
    the last one merged are read in one pass, however many wait, and each
    week that they change is rewritten once.  Exports dated up to the last
    merged night are taken as known.  One call at a time may use a folder.
    Returns ``night``, ``week_start``, ``rows_removed`` and ``rows_added``.
    """
    spark = tickets.sparkSession
    manifest = _manifest(spark, folder)
    merged_to = max((row["last_night"] for row in manifest if row["last_night"]), default=None)
    if merged_to is not None:
        feed = feed.where(F.col("exported_at") >= F.date_add(F.lit(merged_to), 1).cast("timestamp_ntz"))
    last_night = feed.agg(F.to_date(F.max("exported_at"))).first()[0]
    if last_night is not None or not manifest:
        batch = uuid.uuid4().hex
        history = _history(spark, folder, manifest) if manifest else tickets.select(*TICKET_COLUMNS)
        states = write_table(_states(feed), f"{folder}/states/batch={batch}")
        replaced = write_table(_replaced(states, history), f"{folder}/replaced/batch={batch}")
        changes = write_table(_changes(states, replaced), f"{folder}/counted/batch={batch}")
        weeks = [row[0] for row in (changes if manifest else changes.select("week_start").union(history.select("week_start"))).select("week_start").distinct().collect()]
        inside = _in_weeks(F.col("week_start"), weeks)
        gone = replaced.where("stored").select("ticket_id", F.col("old_week").alias("week_start")).where(inside)
        rows = _merged(_history(spark, folder, manifest, weeks) if manifest else history, gone,
                       states.where("latest is not null").select("latest.*").where(inside))
        _commit(rows, changes, folder, manifest, batch, last_night, weeks)
        manifest = _manifest(spark, folder)
    changes = spark.read.schema(f"{_CHANGES}, batch string").parquet(f"{folder}/changes")
    return changes.where(F.col("batch").isin([row["batch"] for row in manifest])).drop("batch")


def merged_history(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket history after all nights merged into ``folder``."""
    return _history(spark, folder, _manifest(spark, folder))
