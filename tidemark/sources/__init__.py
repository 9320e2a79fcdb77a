"""Reading and writing the stored tables."""

from tidemark.sources.tables import (
    read_balances,
    read_balances_jdbc,
    read_call_results,
    read_legacy_balances,
    read_runs,
    read_table,
    read_watch_tokens,
    read_watch_wallets,
)
from tidemark.sources.writers import (
    append_balances,
    assign_ids,
    export_json,
    max_id,
    write_new,
)

__all__ = [
    "append_balances",
    "assign_ids",
    "export_json",
    "max_id",
    "read_balances",
    "read_balances_jdbc",
    "read_call_results",
    "read_legacy_balances",
    "read_runs",
    "read_table",
    "read_watch_tokens",
    "read_watch_wallets",
    "write_new",
]
