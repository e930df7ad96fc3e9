from pyspark.sql import functions as F

from quaywork.plans.audits import copies
from tests.comparing import assert_rows_equal
from tests.costs import measured
from tests.files import make_sequential_history


def test_rows_per_task_are_bounded_with_skewed_join_key(spark, monkeypatch):
    monkeypatch.setattr(copies, "_ROWS_PER_TASK", 2000, raising=False)
    source_df = make_sequential_history(
        spark, 40_000, txnno="least(id, 20000)", city="'a'"
    )
    target_df = source_df.withColumn("city", F.expr("if(txnno < 5, 'b', city)"))
    with measured(spark) as metrics:
        report_df = copies.reconcile_columns(source_df, target_df).filter(
            "column_name = 'city'"
        )
        assert_rows_equal(report_df, [("2024-01-01", "city", 20_000, 0, 0, 5)])
    assert metrics["most_rows"] < 3000
