"""Detection equals a plain sequential model on random histories.

The model walks each account's rows in arrival order, exactly as the rules
are stated; Spark's enrichment (whole accounts, and accounts cut into tiny
blocks) must produce the same alerts.
"""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.config import DetectionConfig
from cardsentry.operators.enrich import enrich
from cardsentry.operators.rules import detect
from cardsentry.schemas import TRANSACTION

CFG = DetectionConfig(velocity_threshold=3, window_minutes=1, z_threshold=2.0, travel_minutes=10)
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def model(rows, cfg):
    """rows: dicts in arrival order.

    Returns ({(seq, reason): risk}, keys whose |z| is within 1e-9 of the
    threshold, which may be present or absent).
    """
    out, borderline = {}, set()
    by_acct = {}
    for r in rows:
        by_acct.setdefault(r["account_id"], []).append(r)
    w = cfg.window_minutes * 60_000_000
    for acct_rows in by_acct.values():
        acct_rows.sort(key=lambda r: r["seq"])
        amounts, max_ts, prev, window, count = [], None, None, None, 0
        for r in acct_rows:
            us = r["us"]
            if amounts:
                n = len(amounts)
                mean = sum(amounts) / n
                sd = math.sqrt(sum((x - mean) ** 2 for x in amounts) / n)
                z = (r["amount"] - mean) / sd if sd > 0 else 0.0
                if abs(abs(z) - cfg.z_threshold) <= 1e-9 * cfg.z_threshold:
                    borderline.add((r["seq"], "AMOUNT_ANOMALY"))
                elif abs(z) > cfg.z_threshold:
                    out[(r["seq"], "AMOUNT_ANOMALY")] = min(1.0, abs(z) / 10)
            if prev is not None and prev["country"] != r["country"] and us - prev["us"] < cfg.travel_minutes * 60_000_000:
                out[(r["seq"], "IMPOSSIBLE_GEO")] = 1.0
            start = us - us % w
            late = max_ts is not None and max_ts >= start + w
            if not late:
                count = count + 1 if window == start else 1
                window = start
                if count >= cfg.velocity_threshold:
                    out[(r["seq"], "VELOCITY")] = 1.0
            amounts.append(r["amount"])
            max_ts = us if max_ts is None else max(max_ts, us)
            prev = r
    return out, borderline


row = st.fixed_dictionaries({
    "account": st.sampled_from(["a", "b", "c"]),
    "amount": st.sampled_from([10.0, 12.5, 20.0, 100.0, 3000.0, -5.0]),
    "country": st.sampled_from(["US", "FR", "us"]),
    "dt_s": st.integers(min_value=-400, max_value=90),
})


def build(draws):
    rows, clock = [], 0
    for i, d in enumerate(draws):
        clock = max(0, clock + d["dt_s"])
        rows.append({
            "transaction_id": f"t{i}", "account_id": d["account"], "amount": d["amount"],
            "currency": "USD", "merchant": "m", "city": "c", "country": d["country"],
            "ts": T0 + dt.timedelta(seconds=clock), "seq": i + 1, "us": clock * 1_000_000 + 1_772_323_200_000_000,
        })
    return rows


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_detect_matches_sequential_model(spark, draws):
    rows = build(draws)
    df = spark.createDataFrame([tuple(r[c] for c in TRANSACTION.fieldNames()) for r in rows], TRANSACTION)
    want, borderline = model(rows, CFG)
    for kw in ({}, {"max_group_rows": 3}):
        got = {(r.seq, r.reason): r.risk_score for r in detect(enrich(df, CFG, **kw), CFG).collect()}
        differ = (set(got) ^ set(want)) - borderline
        assert not differ, (kw, sorted(differ))
        for k in want:
            assert math.isclose(got[k], want[k], rel_tol=1e-9), k
