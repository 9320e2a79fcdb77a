"""Streaming ingest: call results in, snapshots and run records out.

Each micro-batch runs the steps of the batch ingest and appends to the same
tables. Its pairs are put in a fixed order and its ids reserved before anything
is written, so a batch replayed after a crash gives each row the same id again
and adds only the rows that the first attempt did not store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.calls import decode_call_results, pair_outcomes
from tidemark.plans.ingest import IngestTargets, store_outcomes
from tidemark.schema import SNAPSHOT_COLUMNS, SNAPSHOTS
from tidemark.sources.tables import read_or_empty


def ingest_batch_writer(tokens: DataFrame, existing: DataFrame | int, targets: IngestTargets, stream_id: str):
    """The ``foreachBatch`` function of :func:`stream_ingest`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        outcomes = pair_outcomes(decode_call_results(batch), tokens)
        outcomes = outcomes.orderBy(*outcomes.columns).checkpoint(eager=True)
        if not outcomes.isEmpty():
            store_outcomes(outcomes, existing, targets, f"{stream_id}#{batch_id}")

    return write


def stream_ingest(calls: DataFrame, tokens: DataFrame, existing: DataFrame | int,
                  targets: IngestTargets, checkpoint: str,
                  interval: str | None = None) -> StreamingQuery:
    """Continuously ingest a stream of call results.

    ``calls`` is a streaming DataFrame whose files each hold whole runs;
    ``existing`` is the stored snapshot table (or its greatest id), whose ids new
    rows never reuse; it is read once at most, for the first write into ``targets``.
    The stream is known by its ``checkpoint``. No interval means process what is
    there and stop.
    """
    writer = (
        calls.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch_writer(tokens, existing, targets, checkpoint))
        .queryName("ingest")
    )
    writer = (writer.trigger(availableNow=True) if interval is None
              else writer.trigger(processingTime=interval))
    return writer.start()


def ingested_rows(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """Snapshot rows added to ``targets`` so far (none before the first write)."""
    return read_or_empty(spark, SNAPSHOTS, targets.snapshots).select(*SNAPSHOT_COLUMNS)
