"""Freshness events per series: ``degraded`` on silence, ``ok`` on resumption."""

from __future__ import annotations

from datetime import timedelta
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

EVENT_DDL = ("wallet string, symbol string, status string, last_seen timestamp, "
             "event_time timestamp")
_STATE_DDL = "last_seen timestamp, degraded boolean"


def joined_spans(spans: np.ndarray, silence: np.timedelta64) -> np.ndarray:
    """Rows (begin, end) in time order, joined where at most ``silence`` lies between them."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.append(True, spans[1:, 0] - reach[:-1] > silence)
    return np.stack([spans[first, 0], reach[np.append(first[1:], True)]], 1)


def _tracker(silence: timedelta, session_zone: str):
    """The per-series state machine run by ``applyInPandasWithState``.

    State is one timestamp and a flag per series.  Of the rows, only the spans
    without silence are held, however many rows a micro-batch has: a gap longer than ``silence`` between consecutive samples emits a
    ``degraded`` event (at the last sample plus ``silence``) and an ``ok``
    event at the sample that ends it, so the events do not depend on how
    rows were cut into micro-batches.  A series that is still silent is
    caught by the event-time timeout, set to ``last_seen + silence``, which
    fires once the watermark passes it.  ``last_seen`` never moves back: a
    late sample older than it changes nothing.
    """
    silence_td = pd.Timedelta(silence)

    def as_utc(t) -> pd.Timestamp:
        # Pandas receives session-zone wall times; state and timeouts are UTC.
        t = pd.Timestamp(t)
        return (t.tz_localize(session_zone) if t.tzinfo is None else t).tz_convert("UTC")

    def event(wallet, symbol, status, last_seen, at):
        return {"wallet": wallet, "symbol": symbol, "status": status,
                "last_seen": last_seen, "event_time": at}

    def track(key, batches: Iterator[pd.DataFrame], state: GroupState):
        wallet, symbol = key
        if state.hasTimedOut:
            last_seen = as_utc(state.get[0])
            state.update((last_seen.to_pydatetime(), True))
            yield pd.DataFrame([event(wallet, symbol, "degraded", last_seen,
                                      last_seen + silence_td)])
            return
        cursor, degraded = (as_utc(state.get[0]), bool(state.get[1])) if state.exists else (None, False)
        spans = np.empty((0, 2), "datetime64[us]")
        for pdf in batches:
            times = pd.to_datetime(pdf["queried_at"]).dropna()
            times = times.dt.tz_localize(session_zone) if times.dt.tz is None else times
            times = times.dt.tz_convert("UTC")
            if cursor is not None:
                times = times[times > cursor]  # never move last_seen back
            times = times.dt.tz_localize(None).to_numpy("datetime64[us]")
            spans = joined_spans(np.concatenate([spans, np.stack([times, times], 1)]), silence_td.to_timedelta64())
        if not len(spans):
            return
        begins, ends = (pd.to_datetime(spans[:, side]).tz_localize("UTC") for side in (0, 1))
        out = []
        if degraded:
            out.append(event(wallet, symbol, "ok", begins[0], begins[0]))
        lasts = [cursor if not degraded else None, *ends[:-1]]
        for before, after in zip(lasts, begins):
            if before is not None and after - before > silence_td:
                out.append(event(wallet, symbol, "degraded", before, before + silence_td))
                out.append(event(wallet, symbol, "ok", after, after))
        newest = ends[-1]
        state.update((newest.to_pydatetime(), False))
        state.setTimeoutTimestamp(int((newest + silence_td).timestamp() * 1000))
        if out:
            yield pd.DataFrame(out)

    return track


def feed_events(stream: DataFrame, interval: timedelta,
                lateness: timedelta = timedelta(minutes=10)) -> DataFrame:
    """The event stream: one row per change of a series' freshness."""
    delay = f"{int(lateness.total_seconds())} seconds"
    zone = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    return (
        stream.withColumn("wallet", F.lower("wallet"))
        .select("wallet", "symbol", "queried_at")
        .withWatermark("queried_at", delay)
        .groupBy("wallet", "symbol")
        .applyInPandasWithState(
            _tracker(2 * interval, zone), EVENT_DDL, _STATE_DDL, "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def stream_feed_status(stream: DataFrame, out_path: str, checkpoint: str,
                       interval: timedelta = timedelta(hours=1),
                       lateness: timedelta = timedelta(minutes=10),
                       trigger_interval: str | None = None) -> StreamingQuery:
    """Write freshness events to ``out_path`` (one folder per micro-batch)."""
    from tidemark.streaming.changelog import changelog_writer

    writer = (
        feed_events(stream, interval, lateness).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(out_path))
        .queryName("feed_status")
    )
    writer = (writer.trigger(availableNow=True) if trigger_interval is None
              else writer.trigger(processingTime=trigger_interval))
    return writer.start()
