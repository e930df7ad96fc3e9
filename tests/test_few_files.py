import pytest

from quaywork.operators.partitions import count_rows_per_file
from quaywork.sinks.files import write_folder
from tests.comparing import assert_rows_equal, to_tuples
from tests.costs import measured


@pytest.mark.parametrize("files", [1, 2, 10])
def test_rows_are_balanced_across_few_parquet_files_without_shuffle(
    spark, tmp_path, files
):
    skewed_df = spark.range(0, 9000, numPartitions=4).filter("id < 3000")
    df = skewed_df.selectExpr("id % 7 AS number", "if(id % 2 = 0, '', NULL) AS text")
    with measured(spark) as metrics:
        assert write_folder(df, str(tmp_path / "out"), "parquet", files=files) == 3000
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(written_df, to_tuples(df))
    row_counts = [count for _, count in to_tuples(count_rows_per_file(written_df))]
    assert row_counts == pytest.approx([3000 / files] * files, abs=2)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert metrics["shuffled_rows"] == 0
