"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept, as written to Parquet, and returns the same columns; the
last one returns token ids and what they decode to. Rows that share a ``doc_id`` are treated as one
document: they stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import jaccard, language, mixture, passages, pieces
from lakeloom.llm.texts import staged
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.session import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ``doc_id``s, which are copied to the executors if they are few."""
    return docs.join(broadcast_if_small(ids.distinct()), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    found = language.identify_languages(docs, language.fit_from(docs))
    return _without(docs, staged(found.where(~F.col("accepted")).select("doc_id"), "rejected"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 80 of 100 sequences of five words, keep the one with the smallest id."""
    groups = jaccard.similar_documents(docs)
    return _without(docs, staged(groups.where("component_id <> doc_id").select("doc_id"), "near-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has, and count the characters anew."""
    cleaned = passages.remove_repeated_passages(docs)
    size = F.when(F.col("passages").isNull(), F.col("document.n_chars")).otherwise(F.length("document.text")).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(F.col("document").withField("n_chars", size).alias("document")).select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or repeat documents so that the sources have their shares of the words.

    A document's share in the mix is rounded to whole copies, up or down by a hash of its id, so that the
    sources still come near their targets. Documents without words go.
    """
    mixed = mixture.mix_sources(docs, [3.0, 1.0, 2.0])
    chance = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1 << 20)) / (1 << 20)
    copies = mixed.where("size > 0").groupBy("doc_id").agg(F.floor(F.max(F.col("taken") / F.col("size")) + chance).cast("int").alias("copies"))
    whole = docs.select(F.struct("*").alias("document"))
    taken = whole.join(copies.where("copies > 0"), F.col("document.doc_id") == F.col("doc_id"))
    return taken.select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with its next-best segmentations and the text decoded from the ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_and_decode(docs, model)


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_by_source),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
