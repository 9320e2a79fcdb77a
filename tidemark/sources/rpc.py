"""Polling token contracts on remote nodes.

Each planned (wallet, token) pair needs three read-only contract calls:
``balanceOf(wallet)``, ``decimals()`` and ``symbol()``.  The pairs are spread
over ``concurrency`` tasks with ``mapInPandas``; inside a task each call is
tried up to three times, 0.5 s and then 1 s apart, moving to the next
endpoint on every attempt, within a 10 s budget per pair.  A call that still
fails becomes a row with its error, so one bad node or token never fails the
job.  The output has the ``call_results`` schema and should be written
before it is reused, or a second action would poll again.
"""

from __future__ import annotations

import json
import time
import urllib.request
import zlib
from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.schema import CALL_RESULTS

# Four-byte function selectors of the ERC-20 read calls (Keccak-256 of the
# signature, first four bytes): balanceOf(address), decimals(), symbol().
SELECTORS = {
    "balanceOf": "0x70a08231",
    "decimals": "0x313ce567",
    "symbol": "0x95d89b41",
}
METHODS = ("balanceOf", "decimals", "symbol")

#: A transport sends one call to one endpoint and returns the hex result,
#: raising on any failure.  ``request`` holds ``to``, ``data``, ``method``
#: and ``context`` (the other columns of the plan row).
Transport = Callable[[str, dict], str]


class JsonRpcTransport:
    """``eth_call`` over JSON-RPC/HTTP, as any Ethereum node serves it."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def __call__(self, endpoint: str, request: dict) -> str:
        body = json.dumps({
            "jsonrpc": "2.0", "id": 1, "method": "eth_call",
            "params": [{"to": request["to"], "data": request["data"]}, "latest"],
        }).encode()
        req = urllib.request.Request(endpoint, data=body,
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            answer = json.loads(resp.read())
        if "error" in answer:
            raise RuntimeError(str(answer["error"].get("message", answer["error"])))
        return answer["result"]


def call_data(method: str, wallet: str) -> str:
    """ABI call data: the selector, plus the wallet padded to 32 bytes."""
    if method == "balanceOf":
        return SELECTORS[method] + wallet[2:].lower().rjust(64, "0")
    return SELECTORS[method]


def _call(transport: Transport, endpoints: list[str], start: int, request: dict,
          attempts: int, backoff: tuple[float, ...], deadline: float,
          sleep=time.sleep) -> tuple[str | None, str | None]:
    error = "no endpoint"
    for attempt in range(attempts):
        if time.monotonic() >= deadline:
            return None, f"budget exceeded: {error}"
        endpoint = endpoints[(start + attempt) % len(endpoints)]
        try:
            return transport(endpoint, request), None
        except Exception as e:  # a failed call becomes an error row
            error = f"{type(e).__name__}: {e}"
        if attempt + 1 < attempts:
            sleep(backoff[min(attempt, len(backoff) - 1)])
    return None, f"all endpoints failed: {error}"


def poll_balances(plan: DataFrame, transport: Transport, endpoints: list[str], run_id: int,
                  polled_at: datetime | None = None, concurrency: int | None = None,
                  attempts: int = 3, backoff: tuple[float, ...] = (0.5, 1.0),
                  budget_seconds: float = 10.0, threads: int = 8) -> DataFrame:
    """Make the three calls for every planned pair; one call-result row per call.

    ``plan`` has ``wallet`` and ``token_address`` (see ``poll_plan``); other
    columns are handed to the transport as ``context``.  ``concurrency``
    caps the number of tasks polling at once and ``threads`` the pairs in
    flight inside each task (calls are network-bound).  ``polled_at`` fixes
    the recorded time; by default each pair records the clock before its
    calls.  Rows come out in plan order within each task.
    """
    if not endpoints:
        raise ValueError("at least one endpoint is needed")
    extra = [c for c in plan.columns if c not in ("wallet", "token_address")]
    if concurrency:
        plan = plan.repartition(concurrency)
    endpoints = list(endpoints)

    def poll_pair(row: dict) -> list[tuple]:
        wallet, token = row["wallet"], row["token_address"]
        at = polled_at or datetime.now(timezone.utc)
        deadline = time.monotonic() + budget_seconds
        # Stable across processes, so a retried task rotates the same way.
        start = zlib.crc32(f"{wallet}/{token}".encode()) % len(endpoints)
        context = {c: row[c] for c in extra}
        out = []
        for method in METHODS:
            request = {"to": token, "data": call_data(method, wallet),
                       "method": method, "context": context}
            result, error = _call(transport, endpoints, start, request,
                                  attempts, backoff, deadline)
            out.append((run_id, at, wallet, token, method, result, error))
        return out

    def poll(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in frames:
                rows = [r for pair in pool.map(poll_pair, pdf.to_dict("records")) for r in pair]
                yield pd.DataFrame(rows, columns=CALL_RESULTS.fieldNames())

    return plan.mapInPandas(poll, CALL_RESULTS)
