"""Build one snapshot table from stored snapshots, old history and pending call results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.plans.ingest import IngestTargets, ingest_run
from tidemark.plans.maintenance import upgrade_legacy
from tidemark.schema import SNAPSHOT_COLUMNS
from tidemark.sources.ids import reserve_ids
from tidemark.sources.writers import append_rows, canonical_snapshots, max_id, numbered_snapshots, write_new


def build_history(snapshots: DataFrame, legacy: DataFrame, calls: DataFrame, wallets: DataFrame, tokens: DataFrame,
                  targets: IngestTargets, rejected_legacy: str) -> None:
    """Write the snapshot table of ``targets``, which must not exist yet.

    It holds all ``snapshots`` with their ids, the ``legacy`` rows whose balance converts
    exactly, and the pairs that the pending ``calls`` give. Rows of the last two get new
    ids above all others. Nothing is deduplicated. What is refused is written apart, with
    reasons: old rows to ``rejected_legacy``, entries of the watch list and pairs to their
    places in ``targets``. Each pending run gets a run record. Batch and stream ingest can
    both go on with the same ``targets``.
    """
    spark = snapshots.sparkSession
    write_new(canonical_snapshots(snapshots).select(*SNAPSHOT_COLUMNS), targets.snapshots, ["day_bucket"])
    upgraded, rejected = upgrade_legacy(legacy)
    upgraded = upgraded.checkpoint(eager=True)
    floor, _ = reserve_ids(spark, targets.snapshots, upgraded.count(), max_id(snapshots), "legacy")
    append_rows(numbered_snapshots(upgraded, floor, stable=True), targets.snapshots, "day_bucket")
    write_new(rejected, rejected_legacy)
    ingest_run(calls, wallets, tokens, floor, targets)
