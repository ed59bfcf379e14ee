"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.clustering import cluster_vectors
from monthwise.llm.exact_dedup import exact_duplicates
from monthwise.llm.fill_middle import fill_in_middle, restored
from monthwise.llm.near_dedup import near_duplicates
from monthwise.llm.ngram_scores import score_ngrams
from monthwise.llm.packing import pack
from monthwise.llm.quality_outliers import judge_quality
from monthwise.llm.repeated_passages import remove_repeats
from monthwise.llm.simhash import near_fingerprints
from monthwise.llm.source_mix import mix_sources
from monthwise.llm.toxicity import fit_toxicity, held_out, score_toxicity
from monthwise.llm.url_filter import judge_urls
from monthwise.sources.tables import read_table

TOXIC = 0.3
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80 percent of their sequences of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is a passage that occurs elsewhere, and a digest of the rest."""
    removed = F.col("removed")
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether its quality passes."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", (F.col("distance") / 100).alias("distance"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the wording of each document is in the rest of the corpus."""
    return score_ngrams(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule fits the address of each page, and whether the page may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Training sequences of 4096 tokens: where each piece of each document lies.

    `tokenizers` is the folder with the tokenizer file; the environment variable TOKENIZER_DIR names the default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), path)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document, and the group of those that differ in few bits."""
    found = near_fingerprints(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids for each vector, with a digest of that centroid and how tight its cluster is."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    total = centroids.agg(F.sum("inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    named = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), digest).join(F.broadcast(total))  # one row
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, with digests of the result and of the text read back."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
