"""Plan shape: what Catalyst builds for the main jobs."""

from cardsentry.operators import alert_queries as aq
from cardsentry.operators.enrich import enrich
from cardsentry.operators.rules import detect
from cardsentry.plans.ingest import read_valid, run_ingest
from cardsentry.session import new_run_dir
from cardsentry.sources.alerts import read_alert_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_is_one_exchange_and_no_python(spark, sf001):
    out = run_ingest(spark, f"{sf001}/card_txns.parquet", new_run_dir(spark, "test-plan"))
    plan = _plan(detect(enrich(read_valid(spark, out))))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "hashpartitioning(account_id" in plan
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_account_lookup_pushes_filter_to_scan(spark, sf001):
    df = aq.alerts_for_account(read_alert_store(spark, f"{sf001}/alert_store.parquet"), "account_1")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,account_1)]" in plan


def test_counts_read_only_their_column(spark, sf001):
    plan = _plan(aq.reason_counts(read_alert_store(spark, f"{sf001}/alert_store.parquet")))
    assert "ReadSchema: struct<reason:string>" in plan
