"""Combining count/mean/M2 summaries of consecutive row ranges.

Welford's running update is used inside a range (Spark's ``avg`` and
``var_pop`` over a growing window frame); ranges are merged with the pairwise
formula of Chan, Golub and LeVeque (1979):

    n = nA + nB,  d = meanB - meanA,
    mean = meanA + d * nB / n,  M2 = M2A + M2B + d^2 * nA * nB / n.
"""

from __future__ import annotations


def combine_sql(n_a: str, mean_a: str, m2_a: str, n_b: str, mean_b: str, m2_b: str) -> tuple[str, str, str]:
    """Moments of range A followed by range B, as SQL expression strings.

    Either range may be empty (count 0 or null).  One parsed expression per
    output instead of many ``Column`` objects keeps plan construction cheap
    on the Python side.
    """
    na = f"CAST(coalesce({n_a}, 0) AS BIGINT)"
    nb = f"CAST(coalesce({n_b}, 0) AS BIGINT)"
    n = f"({na} + {nb})"
    d = f"(({mean_b}) - ({mean_a}))"
    mean = (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {na} = 0 THEN {mean_b} WHEN {nb} = 0 THEN {mean_a} "
        f"ELSE ({mean_a}) + {d} * {nb} / {n} END"
    )
    m2 = (
        f"CASE WHEN {n} = 0 THEN NULL WHEN {na} = 0 THEN {m2_b} WHEN {nb} = 0 THEN {m2_a} "
        f"ELSE ({m2_a}) + ({m2_b}) + {d} * {d} * {na} * {nb} / {n} END"
    )
    return n, mean, m2


def stddev_pop_sql(n: str, m2: str) -> str:
    return f"CASE WHEN {n} > 0 THEN sqrt(greatest({m2}, 0D) / {n}) END"
