"""Copy a directory of text files line for line and record verification results in a manifest."""

from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywork.errors import DestinationExists
from quaywork.operators.reconcile import union_source_and_target
from quaywork.progress import StepCallback, log_step
from quaywork.session import run_concurrently, create_small_df
from quaywork.sources.lines import read_exact_lines
from quaywork.storage.journal import Ledger
from quaywork.storage.location import Location, TempFolder, move_in_batches, piece_order

LINES_PER_CHUNK = 10_000_000

_METRIC_COLUMNS = ("line_count", "byte_count", "checksum")
_REPORT_SCHEMA = "file_name string, line_count bigint, byte_count bigint, checksum bigint, matched boolean"


def sync_folder(
    spark: SparkSession,
    source_root: str,
    destination_root: str,
    *,
    batch_files: int = 500,
    piece_lines: int = LINES_PER_CHUNK,
    on_step: StepCallback = log_step,
) -> DataFrame:
    """Copy every file in a directory without parsing it, and verify each copy by reading it back.

    Each copy is a directory of numbered chunks of at most ``piece_lines`` lines. Files are
    processed in batches of ``batch_files``, and each batch's counts and checksums are written to
    ``_manifest`` in the destination. A rerun skips verified files whose size and modification time
    are unchanged, and recopies the rest. Only copies started by this job are overwritten. A data
    file whose name starts with ``_`` or ``.`` fails the job, since Spark cannot read it.

    Reports the steps ``partly_copied``, ``copied`` and ``verified``.

    Returns one row per file, computed from its copy: ``line_count``, ``byte_count``, ``checksum``
    (the sum of per-line CRC-32 values) and ``matched``. To match, the byte count must also equal
    the source's size on disk plus any trailing newline added to an unterminated last line.
    """
    source = Location(spark, source_root)
    destination = Location(spark, destination_root)
    manifest = Ledger(spark, (destination / "_manifest").uri)
    file_names = source.fully_visible().names()
    metadata = dict(
        zip(
            file_names,
            run_concurrently(
                spark, *(partial(_get_file_metadata, source / n) for n in file_names)
            ),
        )
    )

    def is_verified(name: str) -> bool:
        entry = manifest.entries.get(name, {})
        is_current = entry.get("matched") and entry.get("source") == metadata[name]
        return bool(is_current) and (destination / name).exists()

    for batch in batched(
        [name for name in file_names if not is_verified(name)], batch_files
    ):
        existing = [name for name in batch if (destination / name).exists()]
        if untracked := [name for name in existing if name not in manifest.entries]:
            raise DestinationExists(
                ", ".join((destination / name).uri for name in untracked)
            )
        manifest.update(dict.fromkeys(batch, {"matched": False}))
        for name in existing:
            _recopy_file(source, destination, name, piece_lines)
            on_step("copied", name)
        if new_files := [name for name in batch if name not in existing]:
            _copy_batch(source, destination, new_files, piece_lines, on_step)
        manifest.update(
            _verify_copies(
                source, destination, {name: metadata[name] for name in batch}
            )
        )
        on_step("verified", ", ".join(batch))

    entries = ((name, manifest.entries[name]) for name in file_names)
    report = [
        (name, *(entry[key] for key in (*_METRIC_COLUMNS, "matched")))
        for name, entry in entries
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def _get_file_metadata(entry: Location) -> dict[str, int]:
    """Return the size, modification time and unterminated lines, summed over an entry's files."""
    sizes = {file: file.size() for file in entry.files()}
    last_bytes = [file.read_bytes(size - 1, 1) for file, size in sizes.items() if size]
    return {
        "bytes": sum(sizes.values()),
        "modified": sum(file.modified() for file in sizes),
        "unended": sum(last_byte != b"\n" for last_byte in last_bytes),
    }


def _copy_batch(
    source: Location,
    destination: Location,
    names: list[str],
    piece_lines: int,
    on_step: StepCallback,
) -> None:
    """Copy files in one job without a shuffle by staging blocks as chunks, then numbering them."""
    blocks_df = read_exact_lines(source, names).select(
        F.concat_ws("@", "line_id.piece", "line_id.block").alias("block"),
        "line_id.place",
        "line",
    )
    sorted_df = blocks_df.sortWithinPartitions("block", "place").drop("place")
    with TempFolder(destination, "_copying-") as temp_dir:
        staging_dir = temp_dir / "blocks"
        sorted_df.write.partitionBy("block").option(
            "maxRecordsPerFile", piece_lines
        ).text(staging_dir.uri)
        chunks_by_file = _list_staged_chunks(staging_dir)
        moves = {}
        for name in names:
            target_dir, chunks = (destination / name).make_folder(), chunks_by_file.get(
                name, []
            )
            moves[name] = [
                (chunk, target_dir / f"part-{n:05d}.txt")
                for n, chunk in enumerate(chunks)
            ]

        def move_chunks(name: str) -> None:
            for moved_count in move_in_batches(moves[name]):
                if moved_count < len(moves[name]):
                    on_step("partly_copied", name)

        run_concurrently(source.spark, *(partial(move_chunks, name) for name in names))
    for name in names:
        on_step("copied", name)


def _list_staged_chunks(staging_dir: Location) -> dict[str, list[Location]]:
    """Return the staged chunks of each source file, in source block order."""
    blocks = []
    for block_dir in staging_dir.names():
        path, _, offset = unquote(block_dir.removeprefix("block=")).rpartition("@")
        blocks.append(
            (piece_order(path), int(offset), unquote(path.partition("/")[0]), block_dir)
        )
    chunks_by_file: dict[str, list[Location]] = {}
    for _, _, name, block_dir in sorted(blocks):
        chunks_by_file.setdefault(name, []).extend((staging_dir / block_dir).files())
    return chunks_by_file


def _recopy_file(
    source: Location, destination: Location, name: str, piece_lines: int
) -> None:
    """Overwrite an incomplete or stale copy."""
    lines_df = read_exact_lines(source, [name])
    sorted_df = (
        lines_df.repartitionByRange("line_id")
        .sortWithinPartitions("line_id")
        .select("line")
    )
    writer = sorted_df.write.option("maxRecordsPerFile", piece_lines)
    writer.mode("overwrite").text((destination / name).uri)


def _verify_copies(
    source: Location, destination: Location, metadata: dict[str, dict]
) -> dict[str, dict]:
    """Compare each copy with its source and return its metrics, match status and source metadata."""
    names = list(metadata)
    lines_df = union_source_and_target(
        read_exact_lines(source, names), read_exact_lines(destination, names)
    )
    # Sum as a decimal and reduce to 63 bits to avoid overflow on files with billions of lines.
    checksum = F.sum(F.crc32("line").cast("decimal(20,0)")) % (2**63 - 1)
    metrics_df = lines_df.groupBy("file_name", "in_source").agg(
        F.count("*"), F.sum(F.octet_length("line") + 1), checksum.cast("long")
    )
    metrics_by_key = {
        (name, in_source): values for name, in_source, *values in metrics_df.collect()
    }
    results = {}
    for name, file_metadata in metadata.items():
        expected, actual = (
            metrics_by_key.get((name, side), [0, 0, 0]) for side in (True, False)
        )
        metrics = dict(zip(_METRIC_COLUMNS, actual, strict=True))
        size_matches = (
            metrics["byte_count"] == file_metadata["bytes"] + file_metadata["unended"]
        )
        results[name] = {
            **metrics,
            "matched": actual == expected and size_matches,
            "source": file_metadata,
        }
    return results
