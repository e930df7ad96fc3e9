import pytest

from quaywork.catalog.tables import read_table
from quaywork.plans.reports.enrichment import publish_enriched
from quaywork.schemas import CUSTOMER
from quaywork.session import settings, create_small_df
from tests.comparing import assert_rows_equal
from tests.costs import measured
from tests.files import make_sequential_history


@pytest.mark.parametrize("count", [0, 20_000])
def test_history_is_shuffled_once_if_customers_cannot_be_broadcast(spark, db, count):
    custno_expr = "if(id % 9 = 0, NULL, id % 3000)"
    load_dt_expr = "concat('2024-01-0', 1 + id % 7)"
    history_df = make_sequential_history(
        spark, count, custno=custno_expr, load_dt=load_dt_expr
    )
    customers_df = create_small_df(
        spark, [(n, str(n), None, None, None) for n in range(2000)], CUSTOMER
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        publish_enriched(history_df, customers_df, f"{db}.t")
    names = [str(n % 3000) if n % 9 and n % 3000 < 2000 else None for n in range(count)]
    assert_rows_equal(
        read_table(spark, f"{db}.t").select(
            "txnno", "load_dt", "known_customer", "custfname"
        ),
        [
            (n, f"2024-01-0{1 + n % 7}", bool(name), name)
            for n, name in enumerate(names)
        ],
    )
    assert metrics["shuffled_rows"] < 32_000
