"""Tests for reading and writing text formats. Malformed lines are synthetic."""

import itertools
import math
from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaywork.errors import DestinationExists, SourceNotFoundError
from quaywork.functions.dates import (
    TimestampFormat,
    window_start_date,
    parse_strict_date,
)
from quaywork.functions.delimited import split_csv_line
from quaywork.functions.numbers import greatest_common_divisor
from quaywork.functions.text import null_if_empty, trimmed
from quaywork.schemas import CUSTOMER
from quaywork.session import settings, create_small_df
from quaywork.sinks.files import FILE_PER_SPLIT, write_csv, write_json
from quaywork.sinks.lines import write_named_lines
from quaywork.sources.csv import (
    parse_csv,
    read_csv_export,
    read_raw_csv,
    read_typed_csv,
)
from quaywork.sources.drops import parse_drop_date, drop_date, read_drop_if_present
from quaywork.sources.lines import read_lines
from quaywork.sources.plain_text import parse_plain_text
from tests.brute_force import WHITE_SPACE, parse_csv_line
from tests.comparing import assert_rows_equal, to_tuples
from tests.files import list_data_files, read_folder_lines, write_lines

CUSTOMER_LINES = {
    "1,Ada,Stone,34,Pilot": (1, "Ada", "Stone", 34, "Pilot"),
    "2,Bo,,51,": (2, "Bo", None, 51, None),
    ",Cy,Reed,28,Nurse": (None, "Cy", "Reed", 28, "Nurse"),
    '8,Hal,"Ray, Jr",,Writer': (8, "Hal", "Ray, Jr", None, "Writer"),
    '"+009", Ivy ,"",-1,\\N': (9, " Ivy ", None, -1, "\\N"),
    "4,Di,Moss,abc,Chef": "bad_custage",
    "5,Ed,Lane,40000,Judge": "bad_custage",
    " 5,Ed,Lane,4.0,Judge": "bad_id",
    "6,Flo,Park": "too_few_fields",
    "x,Gus,Hill,45,Actor,extra": "too_many_fields",
}


def create_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "line string")


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_split_csv_line_matches_reference_parser(spark):
    expected = {
        line: fields
        for line in generate_all_strings('a,"\\ ', 7)
        if (fields := parse_csv_line(line))
    }
    fields_col = F.transform(split_csv_line("line"), null_if_empty)
    assert (
        dict(to_tuples(create_lines_df(spark, expected).select("line", fields_col)))
        == expected
    )


def test_very_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'x\\", ' * 100_000 + '",2'
    fields = create_lines_df(spark, [line]).select(split_csv_line("line")).first()[0]
    assert fields == ["1", 'x", ' * 100_000, "2"]


def test_read_typed_csv_is_unaffected_by_column_pruning(spark, tmp_path):
    df = read_typed_csv(
        spark, str(write_lines(tmp_path / "f", "", " ", *CUSTOMER_LINES)), CUSTOMER
    )
    valid_rows = [row for row in CUSTOMER_LINES.values() if isinstance(row, tuple)]
    assert_rows_equal(df, valid_rows)
    assert df.count() == len(df.select("custfname").collect()) == len(valid_rows)


def test_parse_csv_reports_defect_for_each_malformed_line(spark):
    malformed_df = parse_csv(create_lines_df(spark, CUSTOMER_LINES), CUSTOMER).dropna(
        subset="defect"
    )
    expected = {
        line: result
        for line, result in CUSTOMER_LINES.items()
        if isinstance(result, str)
    }
    assert dict(to_tuples(malformed_df.select("line", "defect"))) == expected


@pytest.mark.parametrize("sep", ["|", "\t", "^", "'", "\x01"])
def test_read_typed_csv_supports_other_delimiters_and_types(spark, tmp_path, sep):
    schema = StructType.fromDDL("`unit price` double, day date, line string")
    source = write_lines(
        tmp_path / "f", f'1.5{sep}2024-02-29{sep}"a{sep},b"', f"x{sep}{sep}"
    )
    df = read_typed_csv(spark, str(source), schema, sep)
    assert_rows_equal(df, [(1.5, date(2024, 2, 29), f"a{sep},b")])


def test_read_raw_csv_infers_column_count_from_first_non_blank_line(spark, tmp_path):
    write_lines(tmp_path / "drop[1]" / "part-2", " ", "")
    write_lines(tmp_path / "drop[1]" / "part-9", "", "a,b", "c")
    write_lines(tmp_path / "drop[1]" / "part-10", "d,e,f")
    df = read_raw_csv(spark, str(tmp_path / "drop[1]"))
    assert_rows_equal(df, [("a", "b"), ("c", None), ("d", "e")])
    with pytest.raises(SourceNotFoundError):
        read_raw_csv(spark, str(tmp_path / "other"))


def test_parse_plain_text_keeps_every_line(spark):
    expected = {
        "1,10.5,plain,x": (1, 10.5, "plain", "x"),
        "2,abc,\\N,": (2, None, None, ""),
        "3,7": (3, 7.0, None, None),
        '4,1.0,"a,b",y': (4, 1.0, '"a', 'b"'),
        "5, 2E1 , p,q,extra": (5, 20.0, " p", "q"),
        "6.7,1e999,p,q": (6, math.inf, "p", "q"),
        " 7 ,inf,p,q": (None, None, "p", "q"),
        "2147483648,\t1,p,q": (None, None, "p", "q"),
        "": (None, None, None, None),
    }
    schema = StructType.fromDDL("k int, v double, a string, b string")
    df = parse_plain_text(create_lines_df(spark, expected), schema).drop("fields")
    assert_rows_equal(df, [(line, *row) for line, row in expected.items()])


def test_line_id_preserves_order_across_part_files_and_splits(spark, tmp_path):
    records = [(n, "a b", f"line {n}") for n in reversed(range(3000))]
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with settings(spark, small_partitions_conf):
        lines_df = create_small_df(
            spark, records, "line_id long, name string, line string"
        )
        write_named_lines(lines_df, str(tmp_path / "é x"), "name")
        rows = read_lines(spark, str(tmp_path / "é x")).orderBy("line_id").collect()
    assert len(list_data_files(tmp_path / "é x")) > 1
    assert {row.file_name for row in rows} == {"a%20b"}
    assert (
        [row.line for row in rows]
        == read_folder_lines(tmp_path)
        == [f"line {n}" for n in range(3000)]
    )


def test_csv_round_trip_only_trims_surrounding_whitespace(spark, tmp_path):
    texts = generate_all_strings('a,"\\ \n\r#', 4)
    records = [(text, n, text) for n, text in enumerate(texts)]
    df = create_small_df(spark, records, "a string, n int, b string")
    assert write_csv(df, str(tmp_path / "out"), files=2) == len(texts)
    trimmed_texts = [text.strip(WHITE_SPACE) or None for text in texts]
    assert_rows_equal(
        read_csv_export(spark, str(tmp_path / "out"), df.schema),
        [(text, n, text) for n, text in enumerate(trimmed_texts)],
    )
    assert_rows_equal(
        df.select(trimmed(F.col("a"))), [(text or "",) for text in trimmed_texts]
    )


def test_single_column_csv_writes_null_as_quoted_empty_string(spark, tmp_path):
    write_csv(create_lines_df(spark, [None, " ", "x"]), str(tmp_path / "out"), files=1)
    assert sorted(read_folder_lines(tmp_path / "out")) == ['""', '""', "x"]


def test_json_export_omits_nulls_and_preserves_strings(spark, tmp_path):
    write_json(
        create_small_df(spark, [(1, " a ", "", None, None)], CUSTOMER),
        str(tmp_path / "out"),
    )
    assert read_folder_lines(tmp_path / "out") == [
        '{"id":1,"custfname":" a ","custlname":""}'
    ]


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_existing_folder_is_overwritten_only_when_replace_is_set(
    spark, tmp_path, write
):
    target = tmp_path / "out"
    write(spark.range(100), str(target), files=3)
    original_files = list_data_files(target)
    with pytest.raises(DestinationExists):
        write(spark.range(1), str(target))
    assert list_data_files(target) == original_files and len(original_files) == 3
    write(spark.range(1), str(target), files=1, replace=True)
    assert len(list_data_files(target)) == len(read_folder_lines(target)) == 1


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('disk on fire'), 'x') AS t"
    )
    with pytest.raises(Exception, match="disk on fire"):
        write_csv(failing_df, str(tmp_path / "out"), files=1)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("files, written", [(1, 1), (3, 3), (FILE_PER_SPLIT, 5)])
def test_writes_requested_number_of_files(spark, tmp_path, files, written):
    assert (
        write_csv(
            spark.range(0, 50, numPartitions=5), str(tmp_path / "out"), files=files
        )
        == 50
    )
    assert len(list_data_files(tmp_path / "out")) == written


def test_single_file_write_preserves_upstream_parallelism(spark, tmp_path):
    partition_id_udf = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    df = spark.range(0, 50, numPartitions=5).select(
        "id", partition_id_udf("id").alias("task")
    )
    assert write_csv(df, str(tmp_path / "out"), files=1) == 50
    assert len(list_data_files(tmp_path / "out")) == 1
    assert sorted(read_folder_lines(tmp_path / "out")) == sorted(
        f"{n},{n // 10}" for n in range(50)
    )


def test_drop_date_parsing_matches_in_python_and_spark(spark):
    invalid_names = [
        "custs_022923",
        "custs_130124",
        "custs_030124.tmp",
        "custs_030124\n",
        "Custs_030124",
    ]
    expected = {"custs_022924": date(2024, 2, 29), "custs_010199": date(2099, 1, 1)}
    expected |= dict.fromkeys([*invalid_names, "custs_٠٣٠١٢٤"])
    assert {name: parse_drop_date(name) for name in expected} == expected
    parsed_df = create_lines_df(spark, expected).select(
        "line", drop_date(F.col("line"))
    )
    assert dict(to_tuples(parsed_df)) == expected


def test_read_drop_handles_file_folder_and_missing_path(spark, tmp_path):
    write_lines(tmp_path / "custs_030124", "1,a,b,3,c")
    write_lines(tmp_path / "custs_030224" / "part-0", "2,a,b,x,c")
    assert (
        read_drop_if_present(spark, str(tmp_path), date(2024, 3, 1), CUSTOMER)
        .first()
        .id
        == 1
    )
    assert (
        read_drop_if_present(spark, str(tmp_path), date(2024, 3, 2)).first()._c3 == "x"
    )
    assert read_drop_if_present(spark, str(tmp_path), date(2024, 3, 3)) is None


def test_timestamp_formatting_matches_in_python_and_spark(spark):
    timestamp = datetime(2024, 3, 5, 10, 20, 45, 678000)
    expected = ("x030524", "x2024-03-05", "x20240305102045")
    df = create_small_df(spark, [(timestamp,)], "moment timestamp_ntz")
    assert tuple(fmt.text(timestamp, "x") for fmt in TimestampFormat) == expected
    assert TimestampFormat.LOAD_DATE.text(date(1, 2, 3)) == "0001-02-03"
    formatted_df = df.select(
        *(fmt.column(F.col("moment"), "x") for fmt in TimestampFormat)
    )
    assert formatted_df.first() == expected


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
    ]
    valid_df = (
        create_lines_df(spark, texts)
        .select(parse_strict_date(F.col("line")).alias("day"))
        .dropna()
    )
    assert_rows_equal(valid_df, [(date(2024, 2, 29),)])
    assert window_start_date("2024-03-01", 3) == "2024-02-28"
    assert window_start_date("0001-01-02", 30) == "0001-01-01"


def test_greatest_common_divisor(spark):
    cases = [
        [6, 9],
        [4],
        [12, 18, 8],
        [7540113804746346429, 4660046610375530309],
        [2**62, 2**40],
    ]
    df = create_small_df(
        spark, [(numbers,) for numbers in cases], "numbers array<bigint>"
    )
    actual = to_tuples(df.select(greatest_common_divisor(F.col("numbers"))))
    assert actual == [(math.gcd(*numbers),) for numbers in cases]
