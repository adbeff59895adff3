"""cardsentry: card-transaction fraud detection on Apache Spark.

Batch jobs use the DataFrame API (windows, aggregates, joins) and streaming
jobs use Structured Streaming with keyed state.  Sub-packages:

- ``sources``: fixed-schema readers, validation/quarantine, Avro and JSON I/O.
- ``functions``: scalar ``Column`` expressions (z-score, risk, labels, ids).
- ``operators``: DataFrame-to-DataFrame building blocks (enrichment, rules,
  profiles, as-of joins, alert-store queries, upserts, sketches).
- ``plans``: end-to-end batch jobs that write their outputs.
- ``streaming``: continuous versions of ingestion, profiling, detection and
  alert storage.
"""

from cardsentry.config import DetectionConfig

__all__ = ["DetectionConfig"]
