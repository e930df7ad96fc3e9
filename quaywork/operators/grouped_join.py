"""A lookup join whose single shuffle also clusters the facts for a partitioned write.

Partition values are packed into groups. Each group gets its own tasks, across which its facts and
one replica of the lookup are hash-partitioned by join key. A group has at least twice as many
facts as the lookup has rows, so the extra replicas add at most half the fact row count.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywork.functions.columns import null_safe_isin
from quaywork.operators.counting import count_by
from quaywork.storage.scratch import MaterializedFrame

_MAX_GROUPS = 64
_FACTS_PER_TASK = 2_000_000
_LOOKUP_BYTES_PER_TASK = 64 << 20


def join_in_groups(
    facts: DataFrame, lookup: MaterializedFrame, keys: list[str], partition_col: str
) -> DataFrame:
    """Left-join a ``lookup`` with unique keys, giving each task few ``partition_col`` values."""
    row_counts = count_by(facts, partition_col)
    total_rows = max(1, sum(row_counts.values()))
    cores = facts.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(_FACTS_PER_TASK, total_rows / cores)
    # Cast the join keys to their common type so equal keys hash identically on both sides.
    key_schema = facts.select(*keys).union(lookup.rows.select(*keys)).schema
    key_hash = F.hash(*(F.col(field.name).cast(field.dataType) for field in key_schema))
    fact_task_ids, lookup_task_ids, num_tasks = [], [], 0
    for values in _group_partition_values(
        row_counts, max(2 * lookup.count, total_rows / _MAX_GROUPS)
    ):
        group_rows = sum(row_counts[value] for value in values)
        group_tasks = math.ceil(
            max(1, group_rows / rows_per_task, lookup.size / _LOOKUP_BYTES_PER_TASK)
        )
        task_id = num_tasks + F.pmod(key_hash, group_tasks)
        fact_task_ids.append(F.when(null_safe_isin(partition_col, values), task_id))
        lookup_task_ids.append(task_id)
        num_tasks += group_tasks

    def repartition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_tasks, "join_task")

    partitioned_facts = repartition_by_task(
        facts.withColumn("join_task", F.coalesce(*fact_task_ids))
    )
    replicas = repartition_by_task(
        lookup.rows.withColumn("join_task", F.explode(F.array(*lookup_task_ids)))
    )
    return partitioned_facts.join(
        replicas.hint("shuffle_hash"), ["join_task", *keys], "left"
    ).drop("join_task")


def _group_partition_values(row_counts: Mapping, min_rows: float) -> list[list]:
    """Pack values into groups of at least ``min_rows`` rows, or one group if the total is less."""
    groups = [[]]
    group_rows = 0
    remaining_rows = sum(row_counts.values())
    for value in sorted(row_counts, key=str):
        if min(group_rows, remaining_rows) >= min_rows:
            groups.append([])
            group_rows = 0
        groups[-1].append(value)
        group_rows = group_rows + row_counts[value]
        remaining_rows = remaining_rows - row_counts[value]
    return groups
