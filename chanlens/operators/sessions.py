"""Split each user's events into sessions at gaps of more than a limit.

A session starts at a user's first event and at every event more than
``gap_seconds`` after the previous one (a gap of exactly the limit stays in
the session). Events are ordered by timestamp, then event_id with NULLs
last.

A plain window over each user would send all of one user's events to a
single task, and one monitoring account can send a large share of all
traffic. So the work is split by (user, time chunk):

1. Within each chunk a window with ``lag`` finds session starts and numbers
   them locally. Chunks spread a busy user over many tasks.
2. Events are aggregated into fragments, one per (user, chunk, local
   session). The data is already partitioned by (user, chunk), so this
   needs no further shuffle, and fragments are far fewer than events.
3. A window over each user's fragments decides whether a fragment continues
   the previous one (it opens its chunk and follows the previous fragment's
   end within the gap) and numbers sessions with a running sum.
4. Fragments are combined into sessions by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlens.functions.timefn import micros_between

SESSION_GAP_SECONDS = 30 * 60
CHUNK_SECONDS = 86_400


def _first_key():
    return F.struct(
        F.col("timestamp").alias("t"),
        F.col("event_id").isNull().alias("n"),
        F.col("event_id").alias("i"),
        F.col("utm_channel").alias("channel"),
    )


def session_fragments(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Per (user, chunk, local session): its span, counts and first event."""
    gap = gap_seconds * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ev = events.withColumn(
        "_chunk", F.floor(micros_between(epoch, F.col("timestamp")) / (chunk_seconds * 1_000_000))
    )
    order = [F.col("timestamp").asc(), F.col("event_id").asc_nulls_last()]
    w_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*order)
    prev = F.lag("timestamp").over(w_chunk)
    starts = (prev.isNull() | (micros_between(prev, F.col("timestamp")) > gap)).cast("int")
    local = ev.withColumn("_start", starts).withColumn(
        "_local",
        F.sum("_start").over(w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return local.groupBy("user_id", "_chunk", "_local").agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "page_view").alias("n_page_views"),
        F.count_if(F.col("event_type") == "signup").alias("n_signups"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        F.sum(
            F.when(F.col("event_type") == "purchase", F.col("revenue").cast("decimal(28,6)"))
        ).alias("revenue"),
        F.min(_first_key()).alias("first"),
    )


def sessionize(
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """One row per session of the events with a user and a timestamp."""
    gap = gap_seconds * 1_000_000
    base = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    frags = session_fragments(base, gap_seconds, chunk_seconds)
    w_user = Window.partitionBy("user_id").orderBy("_chunk", "_local")
    prev_end = F.lag("end").over(w_user)
    continues = (F.col("_local") == 1) & prev_end.isNotNull() & (micros_between(prev_end, F.col("start")) <= gap)
    numbered = frags.withColumn("_new", (~continues).cast("int")).withColumn(
        "session_index",
        F.sum("_new").over(w_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    return numbered.groupBy("user_id", "session_index").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n_events").cast("long").alias("n_events"),
        F.sum("n_page_views").cast("long").alias("n_page_views"),
        (F.sum("n_signups") > 0).alias("has_signup"),
        (F.sum("n_purchases") > 0).alias("has_purchase"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.min("first")["channel"].alias("entry_channel"),
    )
