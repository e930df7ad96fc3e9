"""Convert raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.llm import queries
from quaywork.llm.language_id import drop_rejected, train_languages
from quaywork.llm.packing import pack_documents
from quaywork.llm.pii import pseudonymise
from quaywork.llm.simhash import drop_near_duplicates
from quaywork.storage.scratch import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, and fill null labels.

    Documents whose text is null or contains no letters are also dropped.
    """
    return drop_rejected(docs, train_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    pseudonymised_df = pseudonymise(docs, queries.surrogate_key(spark))
    return pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and sequence position.

    Null or empty text produces a single chunk containing the end-of-sequence token id.
    """
    tokenizer_path = queries.get_tokenizer_path()
    chunks = pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.SEQUENCE_END_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to shared Parquet storage."""
    scratch = ScratchSpace(spark)
    docs = queries.read_input(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
