"""Helpers for creating small test inputs and inspecting job output files."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quaywork.schemas import HISTORY
from quaywork.session import create_small_df


def write_lines(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def list_data_files(folder: Path) -> list[Path]:
    """Recursively list the files Spark would read from a folder, sorted by path."""
    return sorted(
        path
        for path in folder.rglob("*")
        if path.is_file()
        and not any(
            part.startswith(("_", ".")) for part in path.relative_to(folder).parts
        )
    )


def corrupt_files(files: list[Path]) -> None:
    """Overwrite files with invalid data so that a job fails if it reads one of them."""
    assert files
    for file in files:
        write_lines(file, "made up for the test: not a data file")


def read_folder_lines(folder: Path) -> list[str]:
    return (
        b"".join(path.read_bytes() for path in list_data_files(folder))
        .decode()
        .split("\n")[:-1]
    )


def list_visible_names(folder: Path) -> list[str]:
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


def make_history(
    spark: SparkSession, rows: list[tuple], columns: str = "txnno load_dt"
) -> DataFrame:
    """Build a history DataFrame with the given columns populated and all others null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_small_df(
        spark, [list(map(row.get, HISTORY.names)) for row in records], HISTORY
    )


def make_sequential_history(
    spark: SparkSession, num_rows: int, **overrides: str
) -> DataFrame:
    """Build one day of history with ``num_rows`` sequential transaction numbers.

    ``overrides`` maps column names to SQL expressions, which can reference the row's ``id``.
    """
    column_exprs = {"txnno": "id", "load_dt": "'2024-01-01'"} | overrides
    cast_exprs = (
        f"cast({column_exprs.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS {c.name}"
        for c in HISTORY
    )
    return spark.range(num_rows).selectExpr(*cast_exprs)
