"""The detection service: stream to alert store under a named environment.

Everything a namespace writes (checkpoint, profile changelog, alert stream,
alert store) lives under ``<root>/<namespace>/``, so environments such as
staging and production share no state, output or store.  A restart resumes
from the namespace's checkpoint; replaying the stream from the start leaves
the store unchanged, because alert ids are stable and the store keeps the
largest ``seq`` per id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import DetectionConfig
from cardsentry.streaming.detect import read_store_updates, start_detection


@dataclass(frozen=True)
class Namespace:
    root: str
    name: str

    @property
    def base(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def outputs(self) -> str:
        return f"{self.base}/streams"

    @property
    def store(self) -> str:
        return f"{self.base}/store"


def start_service(
    spark: SparkSession, source: str, ns: Namespace, config: DetectionConfig = DetectionConfig(),
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    return start_detection(
        spark, source, ns.outputs, ns.checkpoint, config,
        max_files_per_trigger=max_files_per_trigger, available_now=available_now, store_dir=ns.store,
        outputs=("alerts", "profiles"),
    )


def service_store(spark: SparkSession, ns: Namespace) -> DataFrame:
    return read_store_updates(spark, ns.store)
