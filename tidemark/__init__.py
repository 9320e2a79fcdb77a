"""tidemark: token-balance time-series analytics on Spark.

The library turns raw ERC-20 balance readings into an exact-decimal snapshot
table and computes, for any number of wallets at once, latest balances, daily
and weekly closes, change and APY reports, period yields, as-of comparisons,
large-move alerts, activity summaries and feed-freshness checks.  Every
operator is a ``DataFrame -> DataFrame`` function; streaming twins keep the
live views current.
"""

__version__ = "0.1.0"
