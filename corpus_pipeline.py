"""Clean a document corpus for language-model training and encode it.

Each stage takes the documents that its predecessor kept and returns documents with
the same columns; the last returns each document's token ids.  A stage's result is
written as Parquet and read again by the next, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import bpe, lines, phrases, simhash, toxicity
from adfunnel.llm.queries import TOXIC_FROM
from adfunnel.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic; the lexicon is learned from the labelled ones."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, toxicity.toxicity_scores(docs, lexicon).where(F.col("score") >= TOXIC_FROM))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return lines.drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't to a noticeable part benchmark text."""
    found = phrases.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
