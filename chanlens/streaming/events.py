"""Structured Streaming jobs over the web event stream.

The stream delivers raw web events in arrival (``received_at``) order.
Every job runs as ``foreachBatch`` over that stream with a checkpoint, and
every write a batch makes is keyed by the batch id: a batch that is
replayed after a stop overwrites exactly what it wrote before. Together
with the checkpointed source offsets this gives each job exactly-once
results.

* ``dedupe`` emits each event_id once - the copy with the least
  received_at - and quarantines rows without an event_id. Within a batch
  the survivor is an aggregate (min by received_at and then every column);
  across batches, the sink's id column is semi-joined with the batch's ids
  (the small side) and the ids found are removed from the batch.
* ``channel_daily`` keeps per (day, channel) partial counts in a state
  table (one row per day and channel, so it stays small) and emits a day
  once the stream has passed the day's end plus the lateness limit, i.e.
  once no event that still counts can arrive for it. Later, too-late rows
  keep raising ``dropped_late`` in the state.
* ``funnel_counts`` keeps running per-channel counts in a state table.
* ``sessions`` keeps the counted rows of sessions that may still grow,
  emits a session once its end plus the gap plus the lateness limit has
  passed, and drops its rows from the open set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chanlens.functions.numeric import count_type, ratio
from chanlens.functions.timefn import micros_between
from chanlens.operators.sessions import sessionize

RAW_EVENT_SCHEMA = (
    "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, "
    "utm_channel string, utm_campaign_id string, revenue double, page_url string, "
    "received_at timestamp_ntz"
)
RAW_EVENT_COLUMNS = [c.split()[0] for c in RAW_EVENT_SCHEMA.split(", ")]
LATENESS_HOURS = 48
SESSION_GAP_SECONDS = 30 * 60


def read_event_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw events arriving as Parquet files in ``landing``, oldest first.

    With ``files_per_batch=None`` a batch takes all files that have arrived. Use
    it when a delivery comes in several files that are in no order.
    """
    stream = spark.readStream.schema(RAW_EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    path = f"{root}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def _batch_table(spark: SparkSession, root: str, batch_id: int | None, schema: str) -> DataFrame:
    """One batch's table, read from its own folder (empty if it has none)."""
    if batch_id is None or batch_id < 0:
        return spark.createDataFrame([], schema)
    return _read_or_empty(spark, f"{root}/batch={batch_id}", schema)


def _mark_done(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record that a batch finished writing its state (one row, never empty)."""
    _write_batch(spark.createDataFrame([(batch_id,)], "done int"), f"{root}/progress", batch_id)


def last_batch(spark: SparkSession, root: str) -> int | None:
    """The id of the last batch that finished, from the progress markers."""
    done = _read_or_empty(spark, f"{root}/progress", "done int")
    row = done.agg(F.max("done").alias("b")).first()
    return None if row is None else row["b"]


@dataclass
class DedupeSink:
    """Where the dedupe job keeps its output and quarantine."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_or_empty(spark, self.events, RAW_EVENT_SCHEMA + ", batch int")

    def new_events(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's first-seen events; return them, read back."""
        spark = batch.sparkSession
        _write_batch(batch.where(F.col("event_id").isNull()), self.quarantine, batch_id)
        keyed = batch.where(F.col("event_id").isNotNull())
        others = [c for c in RAW_EVENT_COLUMNS if c not in ("event_id", "received_at")]
        best = keyed.groupBy("event_id").agg(
            F.min(
                F.struct(
                    F.col("received_at"),
                    *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in others],
                )
            ).alias("_b")
        )
        first = best.select(
            "event_id",
            *[F.col(f"_b.{c}.v").alias(c) for c in others],
            F.col("_b.received_at").alias("received_at"),
        ).select(*RAW_EVENT_COLUMNS)
        # The batch's ids are few; the sink's are many. A semi join with the
        # batch's ids on the build side scans the sink's id column once, with
        # no shuffle of it, and yields the (few) ids already emitted.
        ids = first.select("event_id")
        seen = (
            self.read(spark)
            .where(F.col("batch") != batch_id)
            .select("event_id")
            .join(ids, "event_id", "left_semi")
        )
        fresh = first.join(seen, "event_id", "left_anti")
        path = _write_batch(fresh, self.events, batch_id)
        return spark.read.parquet(path)


def dedupe(stream: DataFrame, sink_root: str, checkpoint: str) -> DedupeSink:
    """Run the dedupe job until the stream's available input is consumed."""
    sink = DedupeSink(sink_root)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: sink.new_events(df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def deduped_events(spark: SparkSession, sink: DedupeSink) -> DataFrame:
    """The dedupe job's result: one row per event id, raw columns."""
    return sink.read(spark).select(*RAW_EVENT_COLUMNS)


# -- daily channel metrics ---------------------------------------------------------------
DAILY_STATE_SCHEMA = (
    "day date, channel string, page_views bigint, signups bigint, purchases bigint, "
    "revenue decimal(38,6), dropped_late bigint, emitted boolean"
)


def _lag_ok(lateness_hours: int):
    return micros_between("timestamp", "received_at") <= lateness_hours * 3_600_000_000


def channel_daily_partials(events: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Per (day, channel) counts of a set of deduplicated events."""
    ev = events.where(F.col("timestamp").isNotNull()).withColumn("_ok", _lag_ok(lateness_hours))
    ok = F.col("_ok")
    return ev.groupBy(F.to_date("timestamp").alias("day"), F.col("utm_channel").alias("channel")).agg(
        F.count_if(ok & (F.col("event_type") == "page_view")).cast("long").alias("page_views"),
        F.count_if(ok & (F.col("event_type") == "signup")).cast("long").alias("signups"),
        F.count_if(ok & (F.col("event_type") == "purchase")).cast("long").alias("purchases"),
        F.coalesce(
            F.sum(F.when(ok & (F.col("event_type") == "purchase"), F.col("revenue").cast("decimal(28,6)"))),
            F.lit(0).cast("decimal(38,6)"),
        ).cast("decimal(38,6)").alias("revenue"),
        F.count_if(~ok).cast("long").alias("dropped_late"),
    )


def _merge_counts(state: DataFrame, partial: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    both = state.select(*keys, *measures).unionByName(partial.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def _same_group(counts: DataFrame, day: str, channel: str) -> Column:
    """Rows of one day and channel; events without a channel are one group."""
    return (counts["day"] == F.col(day)) & counts["channel"].eqNullSafe(F.col(channel))


def channel_daily(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    lateness_hours: int = LATENESS_HOURS,
) -> str:
    """Run the daily channel metrics job; returns the folder of its tables.

    ``root/state/batch=N`` is the state after batch N; ``root/emitted``
    holds each day's row as emitted, once.
    """
    sink = DedupeSink(f"{root}/dedupe")
    measures = ["page_views", "signups", "purchases", "revenue", "dropped_late"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = sink.new_events(batch, batch_id)
        previous = _batch_table(spark, f"{root}/state", batch_id - 1, DAILY_STATE_SCHEMA)
        merged = _merge_counts(previous, channel_daily_partials(fresh, lateness_hours), ["day", "channel"], measures)
        known = previous.select(F.col("day").alias("_day"), F.col("channel").alias("_channel"), "emitted")
        merged = merged.join(known, _same_group(merged, "_day", "_channel"), "left").drop("_day", "_channel")
        # Input arrives in received_at order: this batch holds the newest rows.
        horizon = batch.agg(F.max("received_at").alias("h")).scalar()
        closes = F.to_timestamp_ntz(F.date_add("day", 1)) + F.expr(f"INTERVAL {lateness_hours} HOURS")
        ready = horizon.isNotNull() & (closes <= horizon)
        merged = merged.withColumn("_ready", ready & ~F.coalesce("emitted", F.lit(False)))
        path = _write_batch(
            merged.select(
                "day", "channel", *measures, (F.coalesce("emitted", F.lit(False)) | F.col("_ready")).alias("emitted")
            ),
            f"{root}/state",
            batch_id,
        )
        written = spark.read.parquet(path)
        before = previous.where("emitted").select(F.col("day").alias("_day"), F.col("channel").alias("_channel"))
        emit = (
            written.where("emitted").join(before, _same_group(written, "_day", "_channel"), "left_anti").drop("emitted")
        )
        _write_batch(emit, f"{root}/emitted", batch_id)
        _mark_done(spark, root, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def channel_daily_result(spark: SparkSession, root: str) -> DataFrame:
    """The latest state: every (day, channel) with its current totals."""
    state = _batch_table(spark, f"{root}/state", last_batch(spark, root), DAILY_STATE_SCHEMA)
    return state.select(
        "day",
        "channel",
        "page_views",
        "signups",
        "purchases",
        F.col("revenue").cast("double").alias("revenue"),
        "dropped_late",
    )


# -- funnel counts ------------------------------------------------------------------------
FUNNEL_STATE_SCHEMA = "channel string, page_views bigint, signups bigint, purchases bigint"


def funnel_counts(stream: DataFrame, root: str, checkpoint: str) -> str:
    """Run the running funnel counts job; returns the folder of its tables."""
    sink = DedupeSink(f"{root}/dedupe")
    measures = ["page_views", "signups", "purchases"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = sink.new_events(batch, batch_id)
        partial = fresh.groupBy(F.col("utm_channel").alias("channel")).agg(
            *[count_type("event_type", t).alias(m) for t, m in zip(("page_view", "signup", "purchase"), measures)]
        )
        previous = _batch_table(spark, f"{root}/state", batch_id - 1, FUNNEL_STATE_SCHEMA)
        _write_batch(_merge_counts(previous, partial, ["channel"], measures), f"{root}/state", batch_id)
        _mark_done(spark, root, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def funnel_result(spark: SparkSession, root: str) -> DataFrame:
    """The running counts after the last batch, with the two step rates."""
    s = _batch_table(spark, f"{root}/state", last_batch(spark, root), FUNNEL_STATE_SCHEMA)
    return s.select(
        "channel",
        F.col("page_views").cast("long").alias("page_views"),
        F.col("signups").cast("long").alias("signups"),
        F.col("purchases").cast("long").alias("purchases"),
        ratio("signups", "page_views", 4).alias("page_view_to_signup_rate"),
        ratio("purchases", "signups", 4).alias("signup_to_purchase_rate"),
    )


# -- sessions -----------------------------------------------------------------------------
OPEN_SCHEMA = (
    "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, "
    "utm_channel string, revenue double"
)
SESSION_COLUMNS = [
    "user_id",
    "session_start",
    "session_end",
    "n_events",
    "n_page_views",
    "has_signup",
    "has_purchase",
    "revenue",
    "entry_channel",
]


def sessions(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    lateness_hours: int = LATENESS_HOURS,
) -> str:
    """Run the streaming sessions job; returns the folder of its tables.

    ``root/open/batch=N`` holds the counted rows of sessions that may still
    grow after batch N; ``root/closed/batch=N`` the sessions batch N closed;
    ``root/built/batch=N`` all sessions that it built, closed or not.
    """
    sink = DedupeSink(f"{root}/dedupe")
    event_cols = ["event_id", "timestamp", "user_id", "event_type", "utm_channel", "revenue"]
    open_schema = OPEN_SCHEMA
    limit_us = (gap_seconds + lateness_hours * 3600) * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = sink.new_events(batch, batch_id)
        counted = fresh.where(
            F.col("user_id").isNotNull() & F.col("timestamp").isNotNull() & _lag_ok(lateness_hours)
        ).select(*event_cols)
        previous = _batch_table(spark, f"{root}/open", batch_id - 1, open_schema).select(*event_cols)
        pool = previous.unionByName(counted)
        # Input arrives in received_at order: this batch holds the newest rows.
        horizon = batch.agg(F.max("received_at").alias("h")).scalar()
        built = sessionize(pool, gap_seconds).withColumn(
            "_closed", horizon.isNotNull() & (micros_between("session_end", horizon) > limit_us)
        )
        built = spark.read.parquet(_write_batch(built, f"{root}/built", batch_id))
        _write_batch(built.where("_closed").select(*SESSION_COLUMNS), f"{root}/closed", batch_id)
        # Sessions close in time order, so a user's open ones are the last ones.
        open_from = built.where(~F.col("_closed")).groupBy("user_id").agg(F.min("session_start").alias("_from"))
        keep = pool.join(open_from, "user_id").where(F.col("timestamp") >= F.col("_from")).select(*event_cols)
        _write_batch(keep, f"{root}/open", batch_id)
        _mark_done(spark, root, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def sessions_result(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions emitted so far plus those still open, numbered per user."""
    from pyspark.sql import Window

    closed_schema = (
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint, "
        "n_page_views bigint, has_signup boolean, has_purchase boolean, revenue double, "
        "entry_channel string, batch int"
    )
    closed = _read_or_empty(spark, f"{root}/closed", closed_schema).select(*SESSION_COLUMNS)
    opened = _batch_table(spark, f"{root}/open", last_batch(spark, root), OPEN_SCHEMA)
    pending = sessionize(opened, gap_seconds).select(*SESSION_COLUMNS)
    allsessions = closed.unionByName(pending)
    w = Window.partitionBy("user_id").orderBy("session_start")
    return allsessions.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("session_index"),
        *SESSION_COLUMNS[1:],
    )


__all__ = [
    "channel_daily",
    "channel_daily_result",
    "dedupe",
    "deduped_events",
    "funnel_counts",
    "funnel_result",
    "read_event_stream",
    "sessions",
    "sessions_result",
]
