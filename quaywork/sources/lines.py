"""Read text files into DataFrames with one row per line."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywork.functions.text import is_blank
from quaywork.session import run_concurrently
from quaywork.storage.location import Location, piece_order

_BYTE_ORDER_MARK = "\ufeff"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into a single ``line`` column."""
    source = Location(spark, path).required()
    return spark.read.text(source.literal, recursiveFileLookup=True).toDF("line")


def read_lines(
    spark: SparkSession, path: str, names: Sequence[str] | None = None, **options: str
) -> DataFrame:
    """Read a file or directory as ``file_name``, ``line_id``, ``arrived_at`` and ``line``.

    Each directory entry is a file or a subdirectory of numbered chunks; ``names`` selects which
    entries to read. Sorting by ``line_id`` restores an entry's original line order. The ID combines
    the chunk, the block offset and the position within the block, so it requires no shuffle and is
    stable across task retries.
    """
    root = Location(spark, path).required()
    if root.is_file():
        root, names = root.parent, [root.name]
    paths = (
        [root.literal] if names is None else [(root / name).literal for name in names]
    )
    text_df = spark.read.options(recursiveFileLookup="true", **options).text(paths)

    chunk_path = F.substr(
        F.col("_metadata.file_path"), F.lit(len(root.encoded.rstrip("/")) + 2)
    )
    line_id = F.struct(
        F.octet_length(chunk_path).alias("piece_length"),
        chunk_path.alias("piece"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    modified_at = F.col("_metadata.file_modification_time")
    return text_df.select(
        percent_decode(F.substring_index(chunk_path, "/", 1)).alias("file_name"),
        line_id.alias("line_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("arrived_at"),
        F.col("value").alias("line"),
    )


def read_exact_lines(folder: Location, names: Sequence[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, preserving every byte except line feeds.

    Spark's reader strips a leading byte order mark (BOM) from each file, so it is restored here.
    """
    lines = read_lines(folder.spark, folder.uri, names, lineSep="\n")
    chunks = list_chunks(lines, folder)
    bom = _BYTE_ORDER_MARK.encode()
    read_tasks = (
        partial((folder / unquote(chunk)).read_bytes, 0, len(bom)) for chunk in chunks
    )
    prefixes = run_concurrently(folder.spark, *read_tasks)
    bom_chunks = [chunk for chunk, prefix in zip(chunks, prefixes) if prefix == bom]
    if not bom_chunks:
        return lines

    in_first_block = F.col("line_id.piece").isin(bom_chunks) & (
        F.col("line_id.block") == 0
    )
    row_number = F.row_number().over(
        Window.partitionBy("line_id.piece").orderBy("line_id.place")
    )
    restored_line = F.concat(
        F.when(row_number == 1, _BYTE_ORDER_MARK).otherwise(""), "line"
    )
    return lines.filter(~in_first_block).union(
        lines.filter(in_first_block).withColumn("line", restored_line)
    )


def list_chunks(lines: DataFrame, folder: Location) -> list[str]:
    """Return the sorted ``line_id.piece`` values of ``lines``, derived from its input file list."""
    prefix_len = len(urlsplit(folder.encoded).path.rstrip("/")) + 1
    return sorted(
        (urlsplit(uri).path[prefix_len:] for uri in lines.inputFiles()), key=piece_order
    )


def filter_non_blank(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.filter(~is_blank(F.col("line")))


def percent_decode(segment: Column) -> Column:
    """Decode the ``%XX`` escapes in a path segment."""
    decoded = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return F.when(segment.contains("%"), decoded).otherwise(segment)
