"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns they came with; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsentry.llm import contamination, lines, packing, quality, simhash
from cardsentry.llm.queries import quality_field, tokenizer_file
from cardsentry.session import materialize, table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk, by a model fitted on the labelled ones.

    Null and empty texts are judged as one empty line.  Without labelled
    documents everything stays.
    """
    field = quality_field(spark, tables_dir, docs, F.lit(True))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_document")
    judged = quality.score(docs.select(rest, "text"), field, keep_text=True).filter("predicted = 1")
    return judged.select("_document.*", F.col("_text").alias("text")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all lines that nearly repeat each other; documents left without text go.

    Null and empty texts, and rows without an id, stay as they are.
    """
    kept = lines.without_duplicate_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without words are one group; rows without an id stay.
    """
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item; null texts hold none."""
    items = spark.read.parquet(table(tables_dir, "benchmark"))
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id"), F.xxhash64("text")))
    found = contamination.contamination(keyed, items, window_words=10, id="_key").filter("contaminated").select("_key")
    return keyed.join(found, "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens; a null text is its end token."""
    return packing.pack(docs, tokenizer_file(), capacity=4096, end_id=1)


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each written before the next reads it."""
    docs = spark.read.parquet(table(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
