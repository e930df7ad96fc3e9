"""Store a corpus as one token id stream in ``doc_id`` order, encoded by :mod:`quaywork.llm.pfor`.

The stream is split into shards, one file each, and each shard into frames of whole documents.
Frames are rows of uncompressed Parquet, so Spark can commit them on any file system regardless of
task retries. A dataset directory contains:

``frames``
    ``shard``, ``start`` (token offset of the frame in its shard), ``tokens``, ``first_doc``,
    ``last_doc``, ``doc_ids``, ``doc_tokens`` and the encoded ``frame``.
``shards``
    ``shard`` and its ``tokens``. It is written last, so only a complete dataset can be read.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quaywork.llm.corpus import Batches, slices, to_utf8_bytes, sanitize_text
from quaywork.llm.pfor import decode_frame, encode_frame
from quaywork.llm.tokens import ID_BYTES, SLICE_BYTES, pack_ids, broadcast_encoder
from quaywork.storage.location import Location

_FRAMES = pa.schema(
    {
        "shard": pa.int32(),
        "start": pa.int64(),
        "tokens": pa.int64(),
        "first_doc": pa.int64(),
        "last_doc": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "frame": pa.binary(),
    }
)

# Rows are large and already compressed. Small row groups limit writer and reader memory use.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    percentile: float = 0.9,
    shards: int | None = None,
) -> None:
    """Tokenize every text, append ``end_id`` to each, and write a new dataset at ``path``.

    ``shards`` defaults to the number of shuffle partitions. A null or empty text yields only
    ``end_id``. Rows with a null id sort first, and rows with duplicate ids are all written,
    ordered by text hash. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    root = Location(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    end_token = pack_ids([end_id])

    def encode_frames(batches: Batches) -> Batches:
        offset = 0
        for batch in slices(batches, SLICE_BYTES):
            packed = [
                ids + end_token for ids in get_encoder()(to_utf8_bytes(batch["text"]))
            ]
            stream = np.frombuffer(b"".join(packed), "<u4")
            row = {
                "shard": TaskContext.get().partitionId(),
                "start": offset,
                "tokens": len(stream),
                "first_doc": pc.min(batch["doc_id"]).as_py(),
                "last_doc": pc.max(batch["doc_id"]).as_py(),
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": [len(ids) // ID_BYTES for ids in packed],
                "frame": encode_frame(stream, percentile),
            }
            yield pa.RecordBatch.from_pylist([row], _FRAMES)
            offset += len(stream)

    sort_keys = "doc_id", F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_texts = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    frames = sorted_texts.mapInArrow(encode_frames, from_arrow_schema(_FRAMES))
    frames.write.options(**_FRAME_OPTIONS).parquet((root / "frames").uri)

    shard_sizes = (
        _read_frames(root).groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    )
    shard_sizes.coalesce(1).write.parquet((root / "shards").uri)


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and packed ``ids``.

    If ``doc_range`` is given, only frames and blocks covering that inclusive id range are decoded.
    """
    root = Location(spark, path)
    shards_path = (root / "shards").required().literal
    shard_offsets, total = {}, 0
    for shard, n_tokens in sorted(spark.read.parquet(shards_path).collect()):
        shard_offsets[shard], total = total, total + n_tokens

    def decode_frames(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES, "frame"):
            for row in batch.to_pylist():
                yield _decode_documents(
                    row, shard_offsets[row["shard"]] + row["start"], doc_range
                )

    frames = _read_frames(root)
    if doc_range:
        min_id, max_id = doc_range
        frames = frames.where(
            (F.col("last_doc") >= min_id) & (F.col("first_doc") <= max_id)
        )
    return frames.mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_frames(root: Location) -> DataFrame:
    return root.spark.read.schema(from_arrow_schema(_FRAMES)).parquet(
        (root / "frames").literal
    )


def _decode_documents(
    row: dict, offset: int, doc_range: tuple[int, int] | None
) -> pa.RecordBatch:
    doc_ids = row["doc_ids"]
    start = 0
    end = len(row["doc_ids"])
    if doc_range:
        start = sum(doc_id is None or doc_id < doc_range[0] for doc_id in doc_ids)
        end = max(
            start, sum(doc_id is None or doc_id <= doc_range[1] for doc_id in doc_ids)
        )
    bounds = np.cumsum([0, *row["doc_tokens"]])[start : end + 1]
    stream = decode_frame(row["frame"], bounds[0], bounds[-1])
    tokens_by_doc = np.split(stream, bounds[1:] - bounds[0])[:-1]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids[start:end], pa.int64()),
            "start": offset + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": pa.array([ids.tobytes() for ids in tokens_by_doc], pa.binary()),
        }
    )
