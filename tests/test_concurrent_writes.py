"""Several writers of one table at the same time."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidemark.plans import catalog
from tidemark.plans.ingest import IngestTargets, concurrent_ingest, ingest_run
from tidemark.sources.ids import reserve_ids
from tidemark.sources.tables import read_balances, read_runs
from tidemark.sources.writers import append_rows


def test_ids_reserved_at_once_do_not_overlap(spark, scratch):
    with ThreadPoolExecutor(6) as pool:
        found = list(pool.map(lambda k: (reserve_ids(spark, f"{scratch}/t", k, 100, f"write {k}"), k), range(12)))
    assert not any(repeated for (_, repeated), _ in found)
    ids = [i for (floor, _), n in found for i in range(floor + 1, floor + n + 1)]
    assert sorted(ids) == list(range(101, 101 + sum(range(12))))
    assert reserve_ids(spark, f"{scratch}/t", 5, 100, "write 5") == (found[5][0][0], True)
    assert os.listdir(scratch) == ["t_id_marks"]


def test_appends_at_once_lose_no_row(spark, scratch):
    def append(k):
        append_rows(spark.range(k * 100, k * 100 + 100).select("id", (F.col("id") % 3).cast("string").alias("part")),
                    f"{scratch}/t", "part")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append, range(12)))
    assert sorted(r[0] for r in spark.read.parquet(f"{scratch}/t").select("id").collect()) == list(range(1200))
    assert os.listdir(scratch) == ["t"]


@pytest.mark.parametrize("scale, jobs", [("sf0.001", 3), ("odd", 2)])
def test_concurrent_ingest_stores_what_one_job_does(spark, data_dir, scratch, scale, jobs):
    root = f"{data_dir}/{scale}"
    calls, wallets, tokens = (read(spark, root) for read in (catalog._calls, catalog._wallets, catalog._tokens))
    together, alone = (IngestTargets.under(f"{scratch}/{name}") for name in ("together", "alone"))
    concurrent_ingest(calls, wallets, tokens, 1000, together, jobs)
    ingest_run(calls, wallets, tokens, 1000, alone)
    for read, name, open_columns in ((read_balances, "snapshots", ["id"]), (read_runs, "runs", []),
                                     (lambda s, p: s.read.parquet(p), "rejected_pairs", [])):
        got, expected = (read(spark, getattr(targets, name)).drop(*open_columns) for targets in (together, alone))
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    ids = [r[0] for r in read_balances(spark, together.snapshots).select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) == 1001
