"""Text columns as Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from cardsentry.session import materialize, new_run_dir


def write_text(df: DataFrame, job: str) -> DataFrame:
    """Write a table that holds texts under a fresh shared folder, closely packed, and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_text(
    df: DataFrame,
    text: str,
    schema: str,
    make: Callable[[], Callable[[list[bytes | None]], list]],
    keep_text: bool = False,
) -> DataFrame:
    """Replace column ``text`` by columns computed from the whole texts of ``df``, one Arrow batch at a time.

    ``make`` runs once per task and returns a function from a batch of UTF-8
    texts to one list (or Arrow array) per field of ``schema``.  Incoming
    columns whose names clash with those fields are replaced.  With
    ``keep_text`` the texts come back as the last column, ``_text``.
    """
    fields = T.StructType.fromDDL(schema)
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new and c != text]
    texts = ["_text"] * keep_text
    out = T.StructType([df.schema[c] for c in kept] + fields.fields + [T.StructField(c, T.StringType()) for c in texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        work = make()
        for batch in batches:
            made = work(batch.column("_text").cast(pa.binary()).to_pylist())
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + arrays + [batch.column(c) for c in texts], names=out.names)

    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text"))
    return source.mapInArrow(run, out)


def by_bytes(texts: list[bytes | None], limit: int) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` bytes each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and size + n > limit:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield slice(start, len(texts))


def pieces(text: bytes, size: int) -> Iterator[bytes]:
    """Cut a text after white space about every ``size`` bytes."""
    start = 0
    while len(text) - start > size:
        end = min((p for p in (text.find(b" ", start + size), text.find(b"\n", start + size)) if p >= 0), default=-1)
        if end < 0:
            break
        yield text[start : end + 1]
        start = end + 1
    yield text[start:]


def hashed_sample(rows: DataFrame, by: str, limit: int, id: str = "id") -> DataFrame:
    """At most ``limit`` distinct rows of each value of ``by``, picked by a hash of their id.

    ``by`` has few values.  A threshold on the hash leaves about twice the
    wanted rows before they are ranked, however large the table is; where most
    rows are repeats, it leaves fewer.
    """
    span = 1 << 30
    counts = rows.groupBy(by).agg(F.count("*").alias("_n"))
    near = rows.join(F.broadcast(counts), by).withColumn("_place", F.pmod(F.xxhash64(id), F.lit(span)))
    near = near.filter(F.col("_place") * F.col("_n") < 2.0 * limit * span).dropDuplicates(rows.columns)
    rank = F.row_number().over(Window.partitionBy(by).orderBy("_place", id))
    return near.withColumn("_rank", rank).filter(F.col("_rank") <= limit).select(*rows.columns)


def labelled_sample(documents: DataFrame, labels: DataFrame, max_documents: int, most: int, size: Column | None = None) -> DataFrame:
    """``label, text`` of a bounded number of labelled documents, for fitting a model on the driver.

    ``documents`` has ``id, text``, ``labels`` has ``id, label`` with labels 0
    and 1.  Of each label at most half of ``max_documents`` are taken, in the
    order of a hash of their id, and only as long as their texts' ``size``
    (bytes, if not given) together stays within half of ``most``; texts are
    taken whole or not at all.
    """
    known = labels.filter("id is not null and label in (0, 1)").select("id", F.col("label").cast("int").alias("label")).distinct()
    picked = hashed_sample(known, "label", max_documents // 2)
    sizes = documents.join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.sum(F.octet_length("text") if size is None else size).alias("size"))
    before = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    fits = sizes.withColumn("sum", F.sum("size").over(before)).filter(F.coalesce("sum", F.lit(0)) <= most // 2)
    return documents.join(F.broadcast(materialize(fits.select("id", "label"), "sample")), "id").select("label", "text")
