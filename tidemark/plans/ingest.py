"""The ingest job: pending call results -> appended snapshots and run records."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.calls import decode_call_results, pair_outcomes, record_run
from tidemark.operators.watchlist import validate_watchlist
from tidemark.schema import SNAPSHOT_COLUMNS, SNAPSHOTS
from tidemark.sources.ids import reserve_ids
from tidemark.sources.tables import read_or_empty
from tidemark.sources.writers import append_rows, numbered_snapshots


@dataclass(frozen=True)
class IngestTargets:
    """Where one ingest writes.

    Batch and stream ingest may share them. ``snapshots`` is the appendable
    part of the snapshot table (partitioned by ``day_bucket``), beside which the
    ids reserved by each write are listed; ``runs`` the run log; the two ``rejected_*``
    locations keep what was refused, with reasons.
    """

    snapshots: str
    runs: str
    rejected_pairs: str
    rejected_watchlist: str

    @classmethod
    def under(cls, root: str) -> "IngestTargets":
        root = root.rstrip("/")
        return cls(
            snapshots=f"{root}/token_balances",
            runs=f"{root}/ingest_runs",
            rejected_pairs=f"{root}/rejected_pairs",
            rejected_watchlist=f"{root}/rejected_watchlist",
        )


def _not_stored(rows: DataFrame, path: str, keys: tuple[str, ...]) -> DataFrame:
    """The rows whose ``keys`` the table at ``path`` lacks.

    Of the table, only the range of the first key is read.
    """
    low, high = rows.agg(F.min(keys[0]), F.max(keys[0])).first()
    near = F.col(keys[0]).isNull()
    if low is not None:
        near |= F.col(keys[0]).between(low, high)
    stored = read_or_empty(rows.sparkSession, rows.schema, path).where(near).select(
        *[F.col(k).alias(f"stored_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys])
    return rows.join(stored, same, "left_anti")


def store_outcomes(outcomes: DataFrame, existing: DataFrame | int, targets: IngestTargets,
                   write_id: str | None = None) -> DataFrame:
    """Append assembled pairs to the snapshots, the rejected pairs and the run log.

    ``outcomes`` must have fixed partitions (a checkpoint). A write that may be
    repeated after a crash names its ``write_id`` and passes its rows in the same
    order again: they get the same ids, and those already stored are left out.
    Returns the snapshot rows of the write.
    """
    good = outcomes.filter("ok").select(*[c for c in SNAPSHOT_COLUMNS if c not in (
        "id", "day_bucket", "week_bucket")])
    floor, repeated = reserve_ids(outcomes.sparkSession, targets.snapshots, good.count(), existing,
                                  write_id or uuid.uuid4().hex)
    added = numbered_snapshots(good, floor, stable=True)
    failed = outcomes.filter(~F.col("ok")).select(
        "run_id", "queried_at", "wallet", "token_address", "raw_balance",
        F.col("call_decimals").cast("string").alias("decimals_value"), "symbol",
        "fallback_decimals", "reason")

    def missing(rows: DataFrame, path: str, *keys: str) -> DataFrame:
        return _not_stored(rows, path, keys) if repeated else rows

    append_rows(missing(added, targets.snapshots, "id"), targets.snapshots, "day_bucket")
    append_rows(missing(failed, targets.rejected_pairs, "run_id", "queried_at", "wallet", "token_address"),
                targets.rejected_pairs)
    append_rows(missing(record_run(outcomes), targets.runs, "run_id"), targets.runs)
    return added


def ingest_run(calls: DataFrame, wallets: DataFrame, tokens: DataFrame,
               existing: DataFrame | int, targets: IngestTargets) -> DataFrame:
    """Validate, decode, assemble, append and record one batch of call results.

    * rejected watch-list entries are appended to ``rejected_watchlist``;
    * each pair (run, wallet, token) is assembled once, repeats counting once;
    * good pairs are appended to the snapshot table with new ids above every
      id reserved there; the first write into ``targets`` takes them from
      ``existing`` (the stored table or its greatest id);
    * failed pairs are appended to ``rejected_pairs`` with their raw values
      and a reason;
    * one run record per ``run_id`` is appended to ``runs``.

    An empty batch writes nothing.  Returns the appended snapshot rows.
    """
    if calls.isEmpty():
        return calls.sparkSession.createDataFrame([], SNAPSHOTS)
    checked = validate_watchlist(wallets, tokens)
    append_rows(checked.filter(~F.col("valid")), targets.rejected_watchlist)

    # Reused below: cut the lineage once so the calls are decoded and grouped
    # a single time and every later step sees the same pairs.
    outcomes = pair_outcomes(decode_call_results(calls), tokens).checkpoint(eager=True)
    return store_outcomes(outcomes, existing, targets)


def concurrent_ingest(calls: DataFrame, wallets: DataFrame, tokens: DataFrame,
                      existing: DataFrame | int, targets: IngestTargets, jobs: int = 2) -> None:
    """Ingest pending runs by several jobs that append to the same ``targets`` at the same time.

    Each run goes to one job. Together they store what :func:`ingest_run` stores for
    all of ``calls``, under unique ids; each job lists the rejected watch-list entries.
    Jobs of other sessions may ingest into the same ``targets`` meanwhile.
    """
    def ingest(job: int) -> None:
        ingest_run(calls.where(F.pmod(F.xxhash64("run_id"), F.lit(jobs)) == job), wallets, tokens, existing, targets)

    with ThreadPoolExecutor(jobs) as pool:
        list(pool.map(ingest, range(jobs)))
