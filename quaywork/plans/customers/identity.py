"""Identity resolution: group customer ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import overwrite_table
from quaywork.functions.text import normalize_text
from quaywork.operators.components import find_connected_components, build_edges_by_key
from quaywork.schemas import CUSTOMER
from quaywork.sources.csv import well_formed
from quaywork.storage.scratch import ScratchSpace

# Placeholders for a missing name, matched after trimming and lowercasing.
PLACEHOLDER_NAMES = ("", "unknown")


def usable_name(column: str) -> Column:
    """Trim and lowercase a name column, replacing placeholders with null."""
    name = normalize_text(F.col(column))
    return F.when(~name.isin(*PLACEHOLDER_NAMES), name).alias(column)


def group_identities(lines: DataFrame, table: str) -> None:
    """Assign every customer id to an identity group by matching on name and age.

    Two ids are linked if any of their rows match on first name, last name and age. An id has many
    rows over time, so links are followed transitively. Writes ``id``, ``group_id`` (the minimum id
    in the connected component) and ``group_size``.
    """
    match_keys = ["custfname", "custlname", "custage"]
    customers = well_formed(lines.select("line"), CUSTOMER).filter(F.isnotnull("id"))
    normalized_df = customers.select(
        "id", usable_name("custfname"), usable_name("custlname"), "custage"
    )
    with ScratchSpace(lines.sparkSession) as scratch:
        distinct_df = scratch.store(normalized_df.distinct()).rows
        edges = build_edges_by_key(distinct_df, match_keys, scratch)
        overwrite_table(
            find_connected_components(
                distinct_df.select("id").distinct(), edges, scratch
            ),
            table,
        )
