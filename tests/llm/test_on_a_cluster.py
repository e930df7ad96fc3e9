"""Check that executor loss and scheme-qualified storage URIs do not affect results."""

import pytest

from quaywork.llm import queries
from quaywork.session import settings
from quaywork.storage import scratch
from tests.test_on_a_cluster import losing_shuffle_output

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "60",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("query", [queries.token_stream, queries.packed_pieces])
def test_positions_are_stable_after_executor_loss(
    spark, sample_corpus, tmp_path, monkeypatch, query
):
    mount_table = query.__name__.replace("_", "-")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: f"viewfs://{mount_table}/data/shared"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        expected = sorted(query(spark, sample_corpus).collect())
        with losing_shuffle_output(spark, losses=3) as injected_failures:
            assert sorted(query(spark, sample_corpus).collect()) == expected
    assert injected_failures
