"""Corpus jobs over a folder of Parquet tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsentry.llm import backoff, contamination, language, lines, manifest, neighbours, packing, quality, simhash, tokens, toxicity, warc, whitening
from cardsentry.session import new_run_dir, table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is kept from training."""
    documents = spark.read.parquet(table(tables_dir, "documents"))
    out = language.held_out("doc_id", 4, 2)
    profiles = language.fit_profiles(documents.filter(~out).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language.identify(documents.select("doc_id", out.alias("held_out"), "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def quality_field(spark: SparkSession, tables_dir: str, documents: DataFrame, train) -> quality.LineField:
    """The line field fitted on the labelled documents for which ``train`` holds."""
    labels = spark.read.parquet(table(tables_dir, "labels")).filter(train)
    return quality.fit(
        documents.select(F.col("doc_id").alias("id"), "text"),
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is kept from training."""
    documents = spark.read.parquet(table(tables_dir, "documents"))
    out = language.held_out("doc_id", 3, 1)
    field = quality_field(spark, tables_dir, documents, ~out)
    return quality.score(documents.select("doc_id", out.alias("held_out"), "text"), field)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(spark.read.parquet(table(tables_dir, "documents")), shingle_words=3, max_bits=3)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, and whether they exceed a context of 2,048."""
    documents = spark.read.parquet(table(tables_dir, "documents")).select("doc_id", "text")
    return tokens.count_tokens(documents, tokenizer_file(), limit=2048)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack(spark.read.parquet(table(tables_dir, "documents")), tokenizer_file(), capacity=4096, end_id=1)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = spark.read.parquet(table(tables_dir, "embeddings"))
    return neighbours.nearest(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page after a round trip through web archives, equal payloads stored once.

    A record is named by the page's place in the table, which no two rows share, with its id behind it.
    """
    pages, path = spark.read.parquet(table(tables_dir, "pages")), new_run_dir(spark, "archives")
    place = [F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string")]
    name = F.concat_ws(":", F.lit("urn:page"), *place, F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    warc.write_archives(pages.select(name.alias("name"), F.col("page_id").alias("order"), "url", "html"), path, segment_bytes=1 << 14)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return warc.read_payloads(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "complete"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of every document lie in ten-word windows of the benchmark's items."""
    documents, items = (spark.read.parquet(table(tables_dir, t)) for t in ("documents", "benchmark"))
    return contamination.contamination(documents, items, window_words=10)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that nearly repeats another document's or an earlier one, with the line that is kept."""
    return lines.duplicate_lines(spark.read.parquet(table(tables_dir, "documents")))


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the words, word pairs and triples of all other documents predict each document."""
    return backoff.backoff_scores(spark.read.parquet(table(tables_dir, "documents")), order=3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, disguised words restored; a fifth of the documents is kept from training."""
    documents = spark.read.parquet(table(tables_dir, "documents"))
    labels = spark.read.parquet(table(tables_dir, "labels"))
    out = language.held_out("doc_id", 5, 0)
    model = toxicity.character_model(documents)
    words = toxicity.fit(
        documents.select(F.col("doc_id").alias("id"), "text"),
        labels.filter(~out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")),
        model,
    )
    return toxicity.score(documents.select("doc_id", out.alias("held_out"), "text"), words, model)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight strongest principal components, scaled to unit variance."""
    embeddings = spark.read.parquet(table(tables_dir, "embeddings")).select("vec_id", "embedding")
    found = whitening.fit(embeddings, "embedding", components=8)
    rows = whitening.apply(embeddings, "embedding", found).select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
    share = F.array(*map(F.lit, found.explained)) if found and found.explained else F.array(F.lit(None).cast("double"))
    return rows.select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(found.n if found else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        share[F.col("_place")].alias("explained"),
        F.lit(found.identity_error if found else 0.0).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hash tree over all documents, and a check of each against it after line ends were lost from half of them."""
    documents = spark.read.parquet(table(tables_dir, "documents"))
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    changed = {"text": F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    return manifest.verify_versions(documents, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", changed)
