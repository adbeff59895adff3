"""Joining transactions to one-row-per-account tables without hot tasks.

A transaction table is skewed by account; a table with one row per account
(profiles, last-seen locations) is not.  The account table is written out
first.  Spark then knows its real size and broadcasts it if it is small.
Otherwise both sides are shuffled for the join alone, and adaptive execution
splits the partitions of hot accounts, repeating only those accounts' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsentry.session import materialize


def join_one_per_key(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``big`` joined to ``small`` (at most one row per ``key``) on ``key``."""
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep the one-row-per-key guarantee")
    return big.join(materialize(small, "per-key"), key, how)
