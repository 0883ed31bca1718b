"""The training-data operators applied to whole tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    bpe_transducer,
    exact_duplicates,
    kd_search,
    language_mixture,
    license_scan,
    merkle_manifest,
    near_duplicates,
    neighbour_graph,
    sequence_packing,
    site_trees,
    token_counts,
    token_files,
    word_runs,
)
from staylens.llm.common import read_source, tokenizer_file
from staylens.session import run_path


def token_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 4,096."""
    counts = token_counts.prefix_token_counts(
        read_source(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), budget=4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"),
                         "budget_chars")


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids and read it back: place and checksum by document."""
    path = run_path(spark, "llm", "token_files")
    token_files.write_token_files(read_source(spark, source_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in training sequences of 4,096 tokens."""
    return sequence_packing.pack_sequences(read_source(spark, source_dir, "documents"),
                                           tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def encoded_text_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document: digests of its ids and of the decoded text."""
    return bpe_transducer.text_digests(read_source(spark, source_dir, "documents"),
                                       tokenizer_file("word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one to keep of each."""
    return exact_duplicates.exact_groups(read_source(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbour_graph.nearest(read_source(spark, source_dir, "embeddings"), lambda i: i % 20 == 0, k=20)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of each document, learnt from the documents that aren't held out."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_mixture.train_languages(docs.where(~held_out))
    return language_mixture.with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score",
        "language.languages", "language.shares")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles, and the one to keep."""
    return near_duplicates.near_groups(read_source(spark, source_dir, "documents"), words=4, percent=80)


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of each web page."""
    return site_trees.main_texts(read_source(spark, source_dir, "pages"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in the documents, with the exact differences from the usual wording."""
    return license_scan.license_notices(read_source(spark, source_dir, "documents"))


def highest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth vector, found exactly."""
    return kd_search.top_scores(read_source(spark, source_dir, "embeddings"), lambda i: i % 100 == 0, k=10)


def word_runs_of(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: the strongest, and digests of all and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return word_runs.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.floor(1000 * F.col("strongest.length") / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def verified_rows_of(docs: DataFrame) -> DataFrame:
    """Build the manifest of documents and check with it whether ``received_text`` is still ``text``."""
    rows = merkle_manifest.manifest(docs, received={"text": "received_text"})
    return rows.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest().alias("proof_sha256"),
                       merkle_manifest.folded("received").alias("folded_root")).withColumn(
                           "verified", F.col("folded_root") == F.col("root"))
