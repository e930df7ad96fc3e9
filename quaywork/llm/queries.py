"""Predefined queries for each operator, taking a SparkSession and a directory of Parquet tables.

The input tables are ``documents``, ``embeddings`` and ``pages``. Large outputs, such as token ids,
are reported as checksums.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.llm import bpe
from quaywork.llm.language_id import identify_languages, train_languages
from quaywork.llm.main_text import extract_main_text
from quaywork.llm.packing import split_into_chunks, assign_chunks_to_sequences
from quaywork.llm.pii import replace_pii
from quaywork.llm.ppm import score_ppm, train_ppm
from quaywork.llm.simhash import near_duplicate_groups
from quaywork.llm.token_files import read_token_files, write_token_files
from quaywork.llm.top_k import quantise, top_k
from quaywork.llm.unigram import score_unigrams
from quaywork.storage.location import Location
from quaywork.storage.scratch import ScratchSpace

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0

SURROGATE_KEY_SETTING = "spark.quaywork.surrogate.secret"

# Brute-force reference implementation of nearest_embeddings in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = (
    Path(__file__).with_name("nearest_embeddings.sql").read_text("utf-8")
)


def read_input(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet((Location(spark, sf_dir) / f"{table}.parquet").literal)


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer path for these queries. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. The default is public and for demos only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public example key")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_input(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding."""
    vectors = quantise(read_input(spark, sf_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to encoded token files, then read them back and checksum their ids."""
    path = (ScratchSpace(spark) / "tokens").uri
    write_token_files(
        read_input(spark, sf_dir, "documents"), path, get_tokenizer_path(), end_id=1
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_input(spark, sf_dir, "documents")
    chunks = split_into_chunks(
        docs, get_tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline, both trained on a 90% split."""
    docs = read_input(spark, sf_dir, "documents")
    train_docs = docs.filter(~_is_held_out(10))
    join_key = F.struct("doc_id", "text_hash").alias("row")
    baseline = score_unigrams(docs, train_docs).withColumnRenamed("score", "base_score")
    scores = score_ppm(docs, train_ppm(train_docs)).select(
        join_key, "score", "bits_per_byte"
    )
    return (
        baseline.select("*", join_key)
        .join(scores.dropDuplicates(["row"]), "row")
        .select(
            "doc_id",
            _is_held_out(10).alias("held_out"),
            *(
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                "score",
                "bits_per_byte",
            ),
        )
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates."""
    replaced = replace_pii(read_input(spark, sf_dir, "documents"), surrogate_key(spark))
    return replaced.withColumn("kinds", F.array_join("kinds", ","))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with models trained on the labels of an 80% split."""
    docs = read_input(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_languages(docs.filter(~_is_held_out(5)))
    )
    return predictions.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_input(spark, sf_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_input(spark, sf_dir, "documents"), get_tokenizer_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag documents held out from training: one hash fold of the ids, plus rows with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
