"""The operators with production settings, each over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import bpe, language, lines, maxent, phrases, simhash, tokenfiles, toxicity, vectors, warc
from adfunnel.llm.storage import fold_of, shared_folder

TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped because others hold them too, and the kept text's SHA-256."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its toxicity score, learned from two thirds of the labelled documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of documents that it is a near copy of."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words are benchmark text, and from which items."""
    found = phrases.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, as read back from the token files: where its ids start, their number and checksum."""
    files = tokenfiles.write_token_files(_table(spark, data_dir, "documents"), shared_folder(spark, "ids"))
    return tokenfiles.read_token_files(files)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, as read back from the archives: its payload's length and digest, and whether it revisits another page."""
    return warc.read_bundles(warc.write_bundles(_table(spark, data_dir, "pages"), shared_folder(spark, "archives")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learned from four fifths of the labelled documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others lie at a cosine of 0.95 or more, and the group that these links form."""
    found = vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability by word counts and by the model, learned from six sevenths of the documents."""
    held_out = F.coalesce(fold_of("doc_id", 7) == 2, F.lit(False))
    scored = maxent.score_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return scored.withColumn("held_out", held_out)
