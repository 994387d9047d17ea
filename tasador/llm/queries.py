"""The operators applied to whole tables with production settings. Each function takes
a session and the folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import (
    boilerplate, divergence, line_labels, minhash, packing, quality, sharding, simhash, token_files, vectors,
)
from tasador.llm.tokens import default_path
from tasador.session import scratch
from tasador.sources.tables import read_source

#: A row belongs to the test part if this is 0; labels are learnt from the others.
FOLD = "crc32(cast(cast(doc_id as string) as binary)) % 5"
MIN_QUALITY = 0.3
#: Wanted shares of the languages' tokens.
LANGUAGES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def encode_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in the packed token files, and a checksum of its ids."""
    folder = scratch(spark, "token-files")
    token_files.write_token_files(read_source(spark, sf_dir, "documents"), folder, default_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def link_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_source(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def strip_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without lines that ten or more sites share."""
    return boilerplate.remove_boilerplate(read_source(spark, sf_dir, "documents"))


def shuffle_into_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in 40 shuffled shards, and its shard if there were 41."""
    stored = sharding.write_shards(read_source(spark, sf_dir, "documents"), scratch(spark, "shards"), n_shards=40)
    placed = stored.select("shard", "bucket", "position", "grown_shard", F.col("row.doc_id").alias("doc_id"),
                           sharding.text_bytes("row.text").alias("size"),
                           F.crc32(F.encode(F.coalesce("row.text", F.lit("")), "utf-8")).alias("text_crc32"))
    return sharding.add_slots(placed).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                             "grown_shard")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out from learning."""
    good = read_source(spark, sf_dir, "labels").where("quality = 1")
    scored = quality.score_quality(read_source(spark, sf_dir, "documents"), good, learn_from=f"{FOLD} <> 0")
    return scored.select("doc_id", F.expr(f"{FOLD} = 0").alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vectors.search(read_source(spark, sf_dir, "embeddings"), "vec_id % 100 = 0")


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept."""
    docs = read_source(spark, sf_dir, "documents")
    labels = read_source(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return line_labels.apply_rules(docs, line_labels.fit_line_model(docs, labels, site_col="source"))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read_source(spark, sf_dir, "documents"), default_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and their own terms."""
    return divergence.source_divergence(read_source(spark, sf_dir, "documents"))


def link_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents grouped by the overlap of their four-word shingles; one of each group is kept."""
    found = minhash.near_duplicates(read_source(spark, sf_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
