"""Turn a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.exact_dedup import exact_duplicates
from monthwise.llm.near_dedup import near_duplicates
from monthwise.llm.packing import pack
from monthwise.llm.queries import TOXIC
from monthwise.llm.source_mix import take_mix
from monthwise.llm.store import stored
from monthwise.llm.toxicity import fit_toxicity, score_toxicity
from monthwise.sources.tables import read_table


def _text_key() -> Column:
    """Tells rows apart by their text, as they may lack a doc_id or share one."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    machine = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scores = score_toxicity(docs.select(_text_key().alias("doc_id"), "text"), machine)
    rejected = scores.filter(F.col("score") >= TOXIC).select(F.col("doc_id").alias("text_key"))
    return docs.withColumn("text_key", _text_key()).join(rejected, "text_key", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    groups = exact_duplicates(docs)
    rejected = groups.filter("not kept").select(F.col("doc_id").alias("copy_id"), F.col("digest").alias("copy_digest"))
    rows = docs.withColumn("digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    is_copy = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest"))
    rows = rows.join(rejected, is_copy, "left_anti")
    # Rows that repeat both doc_id and text are still there, and only these are shuffled to keep one.
    repeated = groups.filter("kept").groupBy("digest").count().filter("count > 1").select("digest")
    once = rows.join(repeated, "digest", "left_anti")
    again = rows.join(repeated, "digest", "left_semi").dropDuplicates(["digest"])
    return once.unionByName(again).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its sequences of five words: that with the smallest doc_id."""
    groups = near_duplicates(docs.select(_text_key().alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    placed = docs.select("doc_id", _text_key().alias("text_key")).join(groups, "text_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = placed.groupBy("component_id").agg(first).select("first.text_key")
    return docs.withColumn("text_key", _text_key()).join(kept, "text_key", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source as often as its target weight asks for."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
