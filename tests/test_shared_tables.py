"""Writers that share a table, folded live views, and spans of a feed."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark import schema as S
from tidemark.operators import lookups
from tidemark.plans import catalog
from tidemark.plans.ingest import IngestTargets, ingest_run
from tidemark.sources.ids import reserve_ids
from tidemark.sources.tables import read_balances, read_runs
from tidemark.sources.writers import append_balances
from tidemark.streaming import changelog
from tidemark.streaming.feed import joined_spans
from tidemark.streaming.ingest import stream_ingest
from tidemark.streaming.views import daily_volume_view, latest_view, stream_daily_volume, stream_latest

from tests.helpers import TOKEN_A, WALLET_1, forget_last_commit, plan_text, snapshots, ts


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_and_stream_ingest_share_their_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    calls, tokens, wallets = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("call_results", "watch_tokens", "watch_wallets"))
    base = catalog.balances(spark, root)
    middle = calls.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    targets, source, checkpoint = IngestTargets.under(f"{scratch}/tables"), f"{scratch}/source", f"{scratch}/checkpoint"
    ingest_run(calls.where(F.col("run_id") <= middle), wallets, tokens, base, targets)
    later = calls.where(F.col("run_id") > middle)
    # Whole runs lie in one file each, as a poller writes them.
    later.repartition(2, "run_id").write.parquet(source)

    def stream():
        files = spark.readStream.schema(S.CALL_RESULTS).option("maxFilesPerTrigger", 1).parquet(source)
        stream_ingest(files, tokens, base, targets, checkpoint).awaitTermination()

    stream()
    forget_last_commit(checkpoint)
    stream()

    added, log = read_balances(spark, targets.snapshots), read_runs(spark, targets.runs)
    columns = ["wallet", "token_address", "queried_at", "symbol", "decimals", "raw_balance", "balance"]
    want = catalog.run_assemble_snapshots(spark, root)
    _same(added.select(columns), want.select(columns))
    assert added.select("id").distinct().count() == added.count()
    assert added.agg(F.min("id")).first()[0] > base.agg(F.max("id")).first()[0]
    _same(log, catalog.run_record_run(spark, root))
    assert "PartitionFilters: [isnotnull(day_bucket" in plan_text(added.where("day_bucket = date'2026-03-02'"))


def test_a_replay_adds_only_what_a_crash_left_out(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    targets, checkpoint = IngestTargets.under(f"{scratch}/tables"), f"{scratch}/checkpoint"
    tokens = spark.read.parquet(f"{root}/watch_tokens.parquet")

    def stream():
        files = catalog.table_stream(spark, root, "call_results", S.CALL_RESULTS)
        stream_ingest(files, tokens, 0, targets, checkpoint).awaitTermination()

    stream()
    first = spark.createDataFrame(read_balances(spark, targets.snapshots).collect(), S.SNAPSHOTS)
    day = sorted(d for d in os.listdir(targets.snapshots) if d.startswith("day_bucket="))[0]
    for name in os.listdir(f"{targets.snapshots}/{day}"):
        os.remove(f"{targets.snapshots}/{day}/{name}")
    forget_last_commit(checkpoint)
    stream()
    _same(read_balances(spark, targets.snapshots), first)


def test_reserved_ids_do_not_overlap(spark, scratch):
    table, stored = f"{scratch}/table", snapshots(spark, [(7, ts(2026, 1, 1), WALLET_1, TOKEN_A, "X", 1)])
    assert reserve_ids(spark, table, 5, stored, "a") == (7, False)
    assert reserve_ids(spark, table, 2, stored, "b") == (12, False)
    assert reserve_ids(spark, table, 5, stored, "a") == (7, True)
    assert reserve_ids(spark, table, 1, 100, "c") == (100, False)


def test_a_batch_appended_twice_is_stored_twice(spark, scratch):
    batch = snapshots(spark, [(0, ts(2026, 1, 1), WALLET_1.upper(), TOKEN_A, "X", 1), (0, ts(2026, 1, 2), WALLET_1, TOKEN_A, "X", 2)])
    append_balances(batch, f"{scratch}/table", 10)
    append_balances(batch, f"{scratch}/table", 12)
    rows = read_balances(spark, f"{scratch}/table").collect()
    assert sorted(r["id"] for r in rows) == [11, 12, 13, 14]
    assert {r["wallet"] for r in rows} == {WALLET_1} and sorted(r["balance"] for r in rows) == [1, 1, 2, 2]


def test_folded_views_equal_unfolded_ones(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(changelog, "FOLD_EVERY", 2)
    table = catalog.balances(spark, f"{data_dir}/odd")
    table.repartition(6).write.parquet(f"{scratch}/source")
    files = spark.readStream.schema(S.SNAPSHOTS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")
    stream_latest(files, f"{scratch}/latest", f"{scratch}/cp1").awaitTermination()
    stream_daily_volume(files, f"{scratch}/volume", f"{scratch}/cp2").awaitTermination()
    assert len(os.listdir(f"{scratch}/latest_folded")) == 2
    os.mkdir(f"{scratch}/latest_folded/half-written")  # a fold that crashed before its mark
    _same(latest_view(spark, f"{scratch}/latest"), lookups.latest_balances(table))
    volume = table.groupBy(F.col("day_bucket").alias("date")).agg(
        F.count("*").alias("records"), F.countDistinct("wallet").alias("unique_wallets"))
    _same(daily_volume_view(spark, f"{scratch}/volume"), volume)


@pytest.mark.parametrize("seed", range(20))
def test_spans_do_not_depend_on_how_rows_arrive(seed):
    draw, silence = random.Random(seed), 5
    times = [draw.randrange(200) for _ in range(draw.randrange(1, 40))]
    spans = np.empty((0, 2), int)
    for begin in range(0, len(times), 7):
        part = np.array(times[begin:begin + 7])
        spans = joined_spans(np.concatenate([spans, np.stack([part, part], 1)]), silence)
    want = []
    for t in sorted(times):
        if want and t - want[-1][1] <= silence:
            want[-1][1] = t
        else:
            want.append([t, t])
    assert spans.tolist() == want
