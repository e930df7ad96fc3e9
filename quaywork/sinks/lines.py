"""Write line records back out as text files."""

import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from quaywork.storage.location import Location, TempFolder


def write_partitioned_lines(lines_df: DataFrame, root: str, *keys: str) -> None:
    """Write ``line`` unchanged in ``line_id`` order, with one ``key=value`` directory per file.

    Lines are range-partitioned, so a large file is written in parallel as numbered part files.
    """
    sort_keys = *keys, "line_id"
    sorted_df = (
        lines_df.select(*sort_keys, "line")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.drop("line_id").write.partitionBy(*keys).text(root)


def write_named_lines(lines_df: DataFrame, root: str, name_column: str) -> None:
    """Like :func:`write_partitioned_lines`, but name directories using :func:`encode_file_name`."""
    target = Location(lines_df.sparkSession, root)
    with TempFolder(target, "_writing-") as temp_dir:
        staging_dir = temp_dir / "files"
        write_partitioned_lines(lines_df, staging_dir.uri, name_column)
        for dir_name in staging_dir.names():
            name = unquote(dir_name.partition("=")[2])
            (staging_dir / dir_name).move_to(target / encode_file_name(name))


def encode_file_name(name: str) -> str:
    """Percent-encode ``name`` so file systems accept it and Spark does not treat it as hidden."""
    return re.sub(
        r"^[._]|_$", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
    )
