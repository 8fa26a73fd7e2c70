"""Attack sessions: runs of attempts by one address on one sensor.

A session ends when the attacker stays silent for more than ``gap`` seconds
(a gap of exactly ``gap`` stays in the session). Its id is the event id of
its first attempt.

Event-time sessions don't need every attempt: those of one address on one
sensor within a chunk of time no longer than the gap always share a session.
Attempts are therefore first reduced to one point per chunk, a window labels the
points, and the labels are joined back to the attempts. However busy an address
is, it has no more points than there are chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions import epoch_to_ts
from trapline.operators.scan import gap_sessions

DEFAULT_GAP = 3600
SESSION_KEYS = ["attacker_id", "target"]
POINT_KEYS = [*SESSION_KEYS, "_chunk"]


def time_chunk(time: Column | str, gap: int = DEFAULT_GAP, chunk_seconds: int = 86400) -> Column:
    """Start of the chunk that holds a time; two times of one chunk are never more than ``gap`` apart."""
    time = F.col(time) if isinstance(time, str) else time
    return time - F.pmod(time, F.lit(min(gap + 1, chunk_seconds)))


def session_points(attempts: DataFrame) -> DataFrame:
    """One row per ``(attacker_id, target, _chunk)``: first and last time, event id of the first attempt, attempt count."""
    seconds = attempts.groupBy(*POINT_KEYS, "time").agg(F.min("event_id").alias("first_event"), F.count(F.lit(1)).alias("attempts"))
    return seconds.groupBy(*POINT_KEYS).agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        F.min_by("first_event", "time").alias("first_event"), F.sum("attempts").alias("attempts"),
    )


def label_points(points: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Session id of every point, ordered by time within ``(attacker_id, target)``."""
    in_order = Window.partitionBy(*SESSION_KEYS).orderBy("_chunk")
    silence = F.col("first") - F.lag("last").over(in_order)
    starts = F.when(silence.isNull() | (silence > gap), F.col("first_event"))
    return points.withColumn("_start", starts).withColumn("session_id", F.last("_start", ignorenulls=True).over(in_order)).drop("_start")


def label_attempts(attempts: DataFrame, points: DataFrame) -> DataFrame:
    """Attempts with the ``session_id`` of their point.

    There are far fewer points than attempts, so each task looks its points up in
    memory and neither sorts the attempts nor holds them.
    """
    return attempts.join(points.select(*POINT_KEYS, "session_id").hint("shuffle_hash"), POINT_KEYS)


def sessionize_events(attempts: DataFrame, gap: int = DEFAULT_GAP, chunk_seconds: int = 86400) -> DataFrame:
    """Label each attempt with its event-time session.

    ``attempts`` holds one row per attempt with ``event_id``, ``attacker_id``,
    ``target`` and ``time``. Attempts are ordered by ``(time, event_id)``; the
    result does not depend on input row order, nor on ``chunk_seconds``, the most
    time that a chunk spans. Returns the attempts with ``session_id`` added.
    """
    chunked = attempts.withColumn("_chunk", time_chunk("time", gap, chunk_seconds))
    return label_attempts(chunked, label_points(session_points(chunked), gap)).select(*attempts.columns, "session_id")


def sessions_from_points(labeled_points: DataFrame) -> DataFrame:
    """Sessions table from labelled points, without touching the attempts again."""
    return labeled_points.groupBy("session_id", *SESSION_KEYS).agg(
        F.min("first").alias("_first"), F.max("last").alias("_last"), F.sum("attempts").alias("n_attempts")
    ).select(
        F.col("session_id").alias("id"),
        "attacker_id",
        epoch_to_ts("_first").alias("first_attempt"),
        epoch_to_ts("_last").alias("last_attempt"),
        "target",
        "n_attempts",
    )


def build_sessions(sessionized: DataFrame) -> DataFrame:
    """One row per session: attacker, sensor, first and last attempt, attempt count."""
    return sessionized.groupBy("session_id", *SESSION_KEYS).agg(
        F.min("date").alias("first_attempt"), F.max("date").alias("last_attempt"), F.count(F.lit(1)).alias("n_attempts")
    ).select(F.col("session_id").alias("id"), "attacker_id", "first_attempt", "last_attempt", "target", "n_attempts")


def sessionize_arrival(attempts: DataFrame, gap: int = DEFAULT_GAP, chunk_events: int = 1 << 20) -> DataFrame:
    """Label attempts in arrival (event id) order, as a collector labelling on receipt would.

    An attempt starts a session when it is the first of its key or its time is
    more than ``gap`` after the time of the previous attempt in event-id
    order; a late attempt with an earlier time joins the current session.
    """
    chunked = attempts.withColumn("_chunk", F.floor(F.col("event_id") / chunk_events))
    return gap_sessions(chunked, SESSION_KEYS, ["event_id"], "time", "event_id", gap, "_chunk").drop("_chunk")


def latest_session(sessions: DataFrame) -> DataFrame:
    """Per ``(attacker_id, target)``, the session that ends last (ties: greatest id).

    A plain aggregate (partial aggregation, no window), so a hot key costs
    nothing extra. A NULL end ranks below any value.
    """
    best = F.max(F.struct(F.col("last_attempt"), F.col("id")))
    return sessions.groupBy(*SESSION_KEYS).agg(best.alias("_best")).select(
        *SESSION_KEYS, F.col("_best.id").alias("id"), F.col("_best.last_attempt").alias("last_attempt")
    )
