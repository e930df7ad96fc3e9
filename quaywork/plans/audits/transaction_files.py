"""Audit and repair raw transaction lines with ``line_id``, ``load_dt`` and ``line`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from quaywork.catalog.quarantine import quarantine_lines
from quaywork.catalog.tables import replace_partitions
from quaywork.functions.columns import with_pushdown_barrier, first_matching_label
from quaywork.functions.delimited import PLAIN_NULL, split_csv_line
from quaywork.functions.text import is_blank, null_if_empty
from quaywork.operators.counting import count_by
from quaywork.operators.sampling import sample_per_group
from quaywork.schemas import TRANSACTION, TRANSACTION_COLUMNS
from quaywork.sources.plain_text import split_plain_fields, with_typed_fields
from quaywork.sources.transactions import parse_transactions
from quaywork.storage.scratch import ScratchSpace

_FIELD_COUNT = len(TRANSACTION)


def audit_parse_losses(lines: DataFrame, quarantine: str) -> None:
    """Quarantine, by load date, every line that would silently lose data in the lenient load.

    Writes one row per line and ``issue``: ``blank``, ``too_few_fields``, ``too_many_fields``,
    ``lost_<column>`` for a failed numeric cast, or ``cut_<column>`` for a truncated fraction.
    """

    def issue_when(condition: Column, issue: str, raw: Column | None = None) -> Column:
        raw_value = F.lit(raw).cast("string").alias("raw_value")
        return F.when(condition, F.struct(F.lit(issue).alias("issue"), raw_value))

    is_blank_line = is_blank(F.col("line"))
    checks = [
        issue_when(F.size("fields") < _FIELD_COUNT, "too_few_fields"),
        issue_when(F.size("fields") > _FIELD_COUNT, "too_many_fields"),
    ]
    for position, column in enumerate(TRANSACTION):
        raw, name = F.get("fields", position), column.name
        if isinstance(column.dataType, NumericType):
            cast_failed = F.isnull(name) & ~raw.isin("", PLAIN_NULL)
            checks.append(issue_when(cast_failed, f"lost_{name}", raw))
        if isinstance(column.dataType, IntegralType):
            checks.append(
                issue_when(F.isnotnull(name) & raw.contains("."), f"cut_{name}", raw)
            )

    findings = F.when(
        is_blank_line, F.array(issue_when(is_blank_line, "blank"))
    ).otherwise(F.array(*checks))
    issues_df = (
        parse_transactions(lines)
        .withColumn("finding", F.explode(findings))
        .filter(F.isnotnull("finding"))
        .select("line_id", "finding.issue", "finding.raw_value", "line", "load_dt")
    )
    replace_partitions(
        issues_df, quarantine, ["load_dt"], covering=count_by(lines, "load_dt")
    )


def load_repairing_quotes(lines: DataFrame, table: str, quarantine: str) -> None:
    """Load transaction lines, repairing those whose quoted commas would shift later columns.

    A line with nine fields is ``plain``. A line with more is ``repaired`` if CSV parsing yields
    nine. Any other line is ``suspect``: it is loaded as usual and also quarantined unchanged. The
    table is columnar, so embedded commas are preserved. The input's load dates are overwritten.
    """
    field_count = F.size(split_plain_fields())
    is_repairable = (field_count > _FIELD_COUNT) & (
        F.size(split_csv_line("line")) == _FIELD_COUNT
    )
    outcome = first_matching_label(
        {"plain": field_count == _FIELD_COUNT, "repaired": is_repairable},
        default="suspect",
    )
    classified_df = lines.select(
        "line_id", "load_dt", "line", with_pushdown_barrier(outcome.alias("outcome"))
    )

    def parse_rows(condition: Column, fields: Column) -> DataFrame:
        typed_df = with_typed_fields(
            classified_df.filter(condition), fields, TRANSACTION
        )
        return typed_df.select("line_id", "outcome", *TRANSACTION_COLUMNS, "load_dt")

    is_repaired = F.col("outcome") == "repaired"
    csv_fields = F.transform(split_csv_line("line"), null_if_empty)
    parsed_df = parse_rows(~is_repaired, split_plain_fields()).union(
        parse_rows(is_repaired, csv_fields)
    )
    load_dates = replace_partitions(parsed_df, table, ["load_dt"])
    suspect_df = classified_df.filter(F.col("outcome") == "suspect")
    quarantine_lines(suspect_df, quarantine, "load_dt", "suspect", covering=load_dates)


def draw_audit_sample(
    lines: DataFrame, *, one_in: int = 100, at_least: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of lines, stratified by load date, for manual review.

    Sampling is uniform within a date, and ``weight`` is the number of lines each row represents.
    """

    def sample_size(line_count: Column) -> Column:
        return F.greatest(F.ceil(line_count / one_in), F.lit(at_least))

    df = lines.select("line_id", "load_dt", "line")
    return sample_per_group(
        df, "load_dt", "line_id", sample_size, ScratchSpace(lines.sparkSession), seed
    )
