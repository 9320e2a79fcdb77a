"""Polling: call data, retries with endpoint rotation, error rows."""

from __future__ import annotations

from datetime import datetime, timezone

from tidemark.sources.rpc import call_data, poll_balances

from tests.helpers import TOKEN_A, TOKEN_B, WALLET_1


class FlakyTransport:
    """Made up for the test: node "bad" always fails; "good" answers."""

    def __call__(self, endpoint, request):
        if endpoint == "bad":
            raise ConnectionError("node down")
        if request["to"] == TOKEN_B and request["method"] == "decimals":
            raise RuntimeError("execution reverted")
        return "0x" + format(len(request["data"]), "064x")


def test_call_data():
    assert call_data("balanceOf", WALLET_1) == "0x70a08231" + WALLET_1[2:].rjust(64, "0")
    assert call_data("symbol", WALLET_1) == "0x95d89b41"


def test_poll_retries_and_records_errors(spark):
    plan = spark.createDataFrame([(WALLET_1, TOKEN_A), (WALLET_1, TOKEN_B)], "wallet string, token_address string")
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    out = poll_balances(plan, FlakyTransport(), ["bad", "good"], run_id=7, polled_at=at,
                        concurrency=2, backoff=(0.0, 0.0)).collect()
    assert len(out) == 6 and {r.run_id for r in out} == {7}
    ok = [r for r in out if r.error is None]
    failed = [r for r in out if r.error is not None]
    assert len(ok) == 5 and all(r.result_hex.startswith("0x") for r in ok)
    assert [(r.token_address, r.method) for r in failed] == [(TOKEN_B, "decimals")]
    assert "execution reverted" in failed[0].error and failed[0].result_hex is None


def test_all_endpoints_down(spark):
    plan = spark.createDataFrame([(WALLET_1, TOKEN_A)], "wallet string, token_address string")
    out = poll_balances(plan, FlakyTransport(), ["bad"], run_id=1,
                        backoff=(0.0, 0.0)).collect()
    assert all(r.error.startswith("all endpoints failed") for r in out)
