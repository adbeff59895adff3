"""Streams that stop in the middle of a micro-batch keep every row once."""

import pytest
from pyspark.sql import functions as F

from cardsentry.schemas import TRANSACTION
from cardsentry.session import new_run_dir
from cardsentry.streaming import ingest
from cardsentry.streaming.sinks import read_appended
from tests.helpers import txns


@pytest.mark.parametrize("fails_at", ["valid", "quarantine"])
def test_stop_between_sinks_repeats_and_loses_nothing(spark, monkeypatch, fails_at):
    run = new_run_dir(spark, "test-ingest")
    rows = txns(spark, [(10 + i, i) for i in range(20)])
    rows = rows.withColumn("currency", F.when(F.col("seq") % 4 != 0, F.col("currency")))
    start = lambda: ingest.start_ingest(spark, f"{run}/landing", f"{run}/out", f"{run}/checkpoint")
    rows.where("seq <= 8").write.mode("append").parquet(f"{run}/landing")
    start().awaitTermination()

    write = ingest.append

    def stop_after_write(df, path, batch_id):
        write(df, path, batch_id)
        if path.endswith(fails_at):
            raise RuntimeError("stopped for the test")

    # Rows 5 to 8 land a second time, and so does row 20 within its batch.
    rows.where("seq > 4").union(rows.where("seq = 20")).write.mode("append").parquet(f"{run}/landing")
    monkeypatch.setattr(ingest, "append", stop_after_write)
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    monkeypatch.undo()
    start().awaitTermination()

    seqs = lambda df: sorted(r.seq for r in df.select("seq").collect())
    assert seqs(ingest.read_ingested(spark, f"{run}/out")) == [i for i in range(1, 21) if i % 4]
    assert seqs(read_appended(spark, f"{run}/out/quarantine", TRANSACTION)) == [4, 8, 12, 16, 20]


def test_a_new_query_writes_beside_the_old_one(spark):
    run = new_run_dir(spark, "test-ingest")
    rows = txns(spark, [(10 + i, i) for i in range(6)])
    rows.where("seq <= 3").write.mode("append").parquet(f"{run}/landing")
    ingest.start_ingest(spark, f"{run}/landing", f"{run}/out", f"{run}/first").awaitTermination()
    rows.where("seq > 3").write.mode("append").parquet(f"{run}/landing")
    ingest.start_ingest(spark, f"{run}/landing", f"{run}/out", f"{run}/second").awaitTermination()
    assert sorted(r.seq for r in ingest.read_ingested(spark, f"{run}/out").collect()) == [1, 2, 3, 4, 5, 6]
