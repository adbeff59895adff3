"""Enrich every transaction with the state its account had before it.

One pass over the valid transactions yields, per row:

- ``prior_count``, ``prior_mean``, ``prior_m2``, ``prior_stddev``: moments of
  the account's earlier arrivals (smaller ``seq``);
- ``txn_count``, ``total_amount``, ``avg_amount``, ``sum_squared_diff``,
  ``stddev``: the running profile including this row;
- ``prev_city``, ``prev_country``, ``prev_ts``: the previous arrival;
- ``stream_time``: the largest ``ts`` among earlier arrivals;
- ``window_start``, ``window_end``, ``late`` and ``position`` (1-based rank of
  the row among the counted, i.e. not late, rows of its account and window);
- ``block``: the row's block within its account (0 unless the account is cut).

"Earlier" always means arrival order (``seq``), never event time.  The rules
in :mod:`cardsentry.operators.rules` are plain column expressions over this
table, so all three share one shuffle.

Plan shape: one exchange of the transactions on ``(account_id, block)``;
windows over it need only sorts.  For accounts cut into blocks (see
:mod:`cardsentry.operators.blocks`), per-block summaries are reduced to
exclusive prefixes with windows over the summary table and joined back on the
same keys, so only the small side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig
from cardsentry.functions import window_start as window_start_of
from cardsentry.operators.blocks import (
    DEFAULT_MAX_GROUP_ROWS,
    assign_blocks,
    plan_blocks,
    rows_of_cut_keys,
)
from cardsentry.operators.moments import combine_sql, stddev_pop_sql
from cardsentry.schemas import TRANSACTION_COLUMNS

ENRICHED_COLUMNS = TRANSACTION_COLUMNS + [
    "prior_count", "prior_mean", "prior_m2", "prior_stddev",
    "txn_count", "total_amount", "avg_amount", "sum_squared_diff", "stddev",
    "prev_city", "prev_country", "prev_ts", "stream_time",
    "window_start", "window_end", "late", "position", "block",
]

_UNB = Window.unboundedPreceding


def _local_pass(blocked: DataFrame) -> DataFrame:
    wb = Window.partitionBy("account_id", "block").orderBy("seq")
    upto = wb.rowsBetween(_UNB, Window.currentRow)
    before = wb.rowsBetween(_UNB, -1)
    return blocked.select(
        *TRANSACTION_COLUMNS, "block", "split",
        F.count(F.lit(1)).over(upto).alias("_ln"),
        F.sum("amount").over(upto).alias("_lsum"),
        F.avg("amount").over(upto).alias("_lmean"),
        F.var_pop("amount").over(upto).alias("_lvar"),
        F.avg("amount").over(before).alias("_pmean"),
        F.var_pop("amount").over(before).alias("_pvar"),
        F.lag(F.struct("city", "country", "ts")).over(wb).alias("_prev"),
        F.max("ts").over(before).alias("_lmaxts"),
    )


# What is known of an account after its last transaction so far.
STATE_COLUMNS = [
    "account_id", "txn_count", "total_amount", "avg_amount", "sum_squared_diff",
    "last_city", "last_country", "last_ts", "max_ts", "window_start", "window_count", "last_seq",
]


def _state_as_prefix(state: DataFrame) -> DataFrame:
    """An account's state as the prefix of its only block."""
    last = F.struct(F.col("last_city").alias("city"), F.col("last_country").alias("country"), F.col("last_ts").alias("ts"))
    return state.select(
        "account_id", F.lit(0).alias("block"), F.col("txn_count").alias("Pn"), F.col("total_amount").alias("Psum"),
        F.col("max_ts").alias("Pmax"), last.alias("Plast"), F.col("avg_amount").alias("Pmean"), F.col("sum_squared_diff").alias("Pm2"),
    )


def _state_as_offset(state: DataFrame) -> DataFrame:
    """An account's open window as the one its only block goes on with."""
    return state.where("window_count > 0").select(
        "account_id", F.lit(0).alias("block"), F.col("window_start").alias("_off_ws"), F.col("window_count").alias("offset")
    )


def _block_prefixes(cut: DataFrame, state: DataFrame | None) -> DataFrame:
    """Exclusive prefix state of every block; an account's earlier state counts as a block before its first."""
    summary = (
        cut.groupBy("account_id", "block")
        .agg(
            F.count(F.lit(1)).alias("bn"),
            F.sum("amount").alias("bsum"),
            F.avg("amount").alias("bmean"),
            (F.var_pop("amount") * F.count(F.lit(1))).alias("bm2"),
            F.max("ts").alias("bmax"),
            F.max_by(F.struct("city", "country", "ts"), "seq").alias("blast"),
        )
    )
    if state is not None:
        before = _state_as_prefix(state)
        columns = {"Pn": "bn", "Psum": "bsum", "Pmean": "bmean", "Pm2": "bm2", "Pmax": "bmax", "Plast": "blast"}
        summary = summary.unionByName(before.withColumnsRenamed(columns).withColumn("block", F.lit(-1)))
    wa = Window.partitionBy("account_id").orderBy("block")
    prev = wa.rowsBetween(_UNB, -1)
    # Shift by the first block's mean before summing squares, so the
    # between-block term does not cancel catastrophically.
    shifted = summary.withColumn("_k", F.first("bmean").over(wa.rowsBetween(_UNB, Window.currentRow)))
    d = F.col("bmean") - F.col("_k")
    pref = shifted.select(
        "account_id", "block", "_k",
        F.sum("bn").over(prev).alias("Pn"),
        F.sum("bsum").over(prev).alias("Psum"),
        F.sum(F.col("bn") * d).over(prev).alias("Pd"),
        F.sum(F.col("bn") * d * d).over(prev).alias("Pd2"),
        F.sum("bm2").over(prev).alias("Pm2w"),
        F.max("bmax").over(prev).alias("Pmax"),
        F.lag("blast").over(wa).alias("Plast"),
    )
    return pref.select(
        "account_id", "block", "Pn", "Psum", "Pmax", "Plast",
        (F.col("_k") + F.col("Pd") / F.col("Pn")).alias("Pmean"),
        F.greatest(
            F.col("Pm2w") + F.col("Pd2") - F.col("Pd") * F.col("Pd") / F.col("Pn"), F.lit(0.0)
        ).alias("Pm2"),
    ).where(F.col("Pn") > 0)


_PREFIX_TYPES = {
    "Pn": "long", "Psum": "double", "Pmean": "double", "Pm2": "double", "Pmax": "timestamp",
    "Plast": "struct<city:string,country:string,ts:timestamp>",
}


def _with_prefix(local: DataFrame, prefixes: DataFrame | None) -> DataFrame:
    if prefixes is not None:
        return local.join(prefixes, ["account_id", "block"], "left")
    return local.select("*", *[F.lit(None).cast(t).alias(n) for n, t in _PREFIX_TYPES.items()])


def _velocity_offsets(cut: DataFrame, prefixes: DataFrame, window_micros: int, state: DataFrame | None) -> DataFrame:
    """Counted rows of a block's first window that lie in earlier blocks.

    Counted rows of an account have non-decreasing window starts in arrival
    order, so only a block's first counted window can continue from earlier
    blocks; the table has at most one row per block.
    """
    wb = Window.partitionBy("account_id", "block").orderBy("seq").rowsBetween(_UNB, -1)
    ws = window_start_of("ts", window_micros)
    rows = (
        cut.select("account_id", "block", "ts", F.max("ts").over(wb).alias("_lmaxts"))
        .join(prefixes.select("account_id", "block", "Pmax"), ["account_id", "block"], "left")
        .select(
            "account_id", "block", ws.alias("window_start"),
            F.greatest("_lmaxts", "Pmax").alias("_st"),
        )
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_micros))
    per_window = (
        rows.where(F.col("_st").isNull() | (F.col("_st") < end))
        .groupBy("account_id", "block", "window_start")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    if state is not None:
        per_window = per_window.unionByName(state.where("window_count > 0").select(
            "account_id", F.lit(-1).alias("block"), "window_start", F.col("window_count").alias("c")
        ))
    first = per_window.withColumn(
        "_first", F.min("window_start").over(Window.partitionBy("account_id", "block"))
    )
    wv = Window.partitionBy("account_id", "window_start").orderBy("block").rowsBetween(_UNB, -1)
    with_off = first.withColumn("offset", F.coalesce(F.sum("c").over(wv), F.lit(0)))
    return with_off.where((F.col("window_start") == F.col("_first")) & (F.col("offset") > 0)).select(
        "account_id", "block", F.col("window_start").alias("_off_ws"), "offset"
    )


def enrich(
    txns: DataFrame,
    config: DetectionConfig = DetectionConfig(),
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    sizing: DataFrame | None = None,
    state: DataFrame | None = None,
) -> DataFrame:
    """Per-transaction prior/running state; see the module docstring.

    ``txns`` must hold one row per arrival (valid, de-duplicated transactions).
    ``sizing`` (optional) is a cheaper frame with ``account_id`` and ``seq``
    from which hot accounts are sized, such as the raw landed rows: counting
    copies and invalid rows too only over-estimates, which is safe.
    ``state`` (optional, one row per account, ``STATE_COLUMNS``) is what is
    known from transactions before all of ``txns``, which then go on from it.
    """
    sizing = txns if sizing is None else sizing
    plan = plan_blocks(sizing, "account_id", F.col("seq"), max_group_rows)
    blocked = assign_blocks(txns, plan, F.col("seq"))
    cut = prefixes = None
    known = whole = state
    if plan.splits:
        cut = assign_blocks(rows_of_cut_keys(txns, plan), plan, F.col("seq"))
        if state is not None:
            known, whole = (state.join(plan.hot, "account_id", how).select(*STATE_COLUMNS) for how in ("left_semi", "left_anti"))
        prefixes = _block_prefixes(cut, known)
    if whole is not None:
        prefixes = _state_as_prefix(whole) if prefixes is None else prefixes.unionByName(_state_as_prefix(whole))
    local = _with_prefix(_local_pass(blocked), prefixes)

    # Moments of earlier rows (the block prefix, then earlier rows of this
    # block) and moments including this row, merged pairwise.
    p_n, p_mean, p_m2 = combine_sql(
        "Pn", "Pmean", "Pm2", "(_ln - 1)", "_pmean", "(_pvar * (_ln - 1))"
    )
    i_n, i_mean, i_m2 = combine_sql("Pn", "Pmean", "Pm2", "_ln", "_lmean", "(_lvar * _ln)")
    w_us = config.window_micros
    ws = f"timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {w_us}L))"
    we = f"timestamp_micros(unix_micros(ts) - pmod(unix_micros(ts), {w_us}L) + {w_us}L)"
    stream_time = "greatest(_lmaxts, Pmax)"
    prev = "coalesce(_prev, Plast)"
    rows = local.select(
        *TRANSACTION_COLUMNS, "block", "split",
        F.expr(p_n).alias("prior_count"), F.expr(p_mean).alias("prior_mean"), F.expr(p_m2).alias("prior_m2"),
        F.expr(stddev_pop_sql(p_n, p_m2)).alias("prior_stddev"),
        F.expr(i_n).alias("txn_count"),
        F.expr("coalesce(Psum, 0D) + _lsum").alias("total_amount"),
        F.expr(i_mean).alias("avg_amount"), F.expr(i_m2).alias("sum_squared_diff"),
        F.expr(stddev_pop_sql(i_n, i_m2)).alias("stddev"),
        F.expr(f"{prev}.city").alias("prev_city"),
        F.expr(f"{prev}.country").alias("prev_country"),
        F.expr(f"{prev}.ts").alias("prev_ts"),
        F.expr(stream_time).alias("stream_time"),
        F.expr(ws).alias("window_start"),
        F.expr(we).alias("window_end"),
        F.expr(f"coalesce({stream_time} >= {we}, false)").alias("late"),
    )
    wpos = Window.partitionBy("account_id", "block", "window_start").orderBy("seq").rowsBetween(
        _UNB, Window.currentRow
    )
    counted = F.when(~F.col("late"), F.lit(1)).otherwise(F.lit(0))
    rows = rows.select("*", F.sum(counted).over(wpos).alias("_lpos"))
    if prefixes is not None:
        offsets = None if cut is None else _velocity_offsets(cut, prefixes, w_us, known)
        if whole is not None:
            offsets = _state_as_offset(whole) if offsets is None else offsets.unionByName(_state_as_offset(whole))
        rows = rows.join(offsets, ["account_id", "block"], "left")
        offset = F.when(F.col("window_start") == F.col("_off_ws"), F.col("offset")).otherwise(F.lit(0))
    else:
        offset = F.lit(0)
    position = F.when(~F.col("late"), (F.col("_lpos") + offset).cast("long"))
    return rows.select(*[position.alias(c) if c == "position" else F.col(c) for c in ENRICHED_COLUMNS])


def state_after(enriched: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Every account's state after its rows of ``enriched``, given the one they went on from.

    A grouped aggregate, combined before the shuffle, so hot accounts are not single tasks.
    """
    last = F.max_by(F.struct(
        "txn_count", "total_amount", "avg_amount", "sum_squared_diff",
        F.col("city").alias("last_city"), F.col("country").alias("last_country"), F.col("ts").alias("last_ts"), F.col("seq").alias("last_seq"),
    ), "seq")
    counted = F.when(~F.col("late"), F.col("seq"))
    after = enriched.groupBy("account_id").agg(
        last.alias("l"), F.max(F.greatest("ts", "stream_time")).alias("max_ts"),
        F.max_by(F.struct("window_start", F.col("position").alias("window_count")), counted).alias("w"),
    )
    if state is not None:  # rows that were all late leave the open window as it was
        open_window = state.select("account_id", F.struct("window_start", "window_count").alias("before"))
        after = after.join(open_window, "account_id", "left").withColumn("w", F.coalesce("w", "before"))
    return after.select("account_id", "l.*", "max_ts", "w.*").select(*STATE_COLUMNS)


def load_enriched(spark, path: str, config: DetectionConfig = DetectionConfig(), **kw) -> DataFrame:
    """Read landed transactions, keep valid arrivals, and enrich them."""
    from cardsentry.sources.transactions import load_valid_transactions

    return enrich(load_valid_transactions(spark, path), config, **kw)
