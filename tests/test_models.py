"""Test models against known ground truth. All customers and misspellings are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from quaywork.catalog.tables import read_table
from quaywork.models.ages import impute_ages
from quaywork.models.amount_limits import derive_amount_limits
from quaywork.models.linkage import link_customers
from quaywork.models.load_volume import flag_load_volumes
from quaywork.models.payment import score_cash, train_cash_model
from quaywork.models.segments import assign_segments, segment_customers
from quaywork.schemas import CUSTOMER
from quaywork.session import create_small_df
from tests.brute_force import clipped_limits
from tests.comparing import assert_rows_equal, to_tuples
from tests.files import make_history


def test_amount_limits_match_brute_force_clipping(spark):
    rng = random.Random(3)
    typical_amounts = [round(rng.lognormvariate(3, 0.3), 2) for _ in range(300)]
    amounts = {
        None: [*typical_amounts, 1e3, 1e6, 1e30, 1e-9],
        "usual": typical_amounts[:9],
        "equal": [0.1] * 7,
    }
    rows = [
        (category, amount) for category, values in amounts.items() for amount in values
    ]
    rows += [("equal", 0.0), ("equal", float("inf")), ("refunds", -1.0)]
    history_df = make_history(spark, rows, "category amount")
    expected = [
        (category, *clipped_limits(values)) for category, values in amounts.items()
    ]
    assert_rows_equal(derive_amount_limits(history_df), expected)


@pytest.mark.parametrize("offsets", [[0], [0, 1, 2], [0, 1, 7, 8, 9, 14, 30, 31, 37]])
def test_volume_fit_matches_numpy_least_squares(spark, offsets):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in offsets]
    counts = [5 + offset * 7 % 11 for offset in offsets]
    rows = [
        (1, day.isoformat()) for day, count in zip(days, counts) for _ in range(count)
    ]
    design_matrix = np.column_stack(
        [np.eye(7)[[day.weekday() for day in days]], offsets]
    )
    fitted = flag_load_volumes(make_history(spark, rows)).orderBy("load_dt").collect()
    expected = design_matrix @ np.linalg.lstsq(design_matrix, counts)[0]
    assert [row.expected_rows for row in fitted] == pytest.approx(expected)


def test_cash_model_handles_single_class_and_unseen_values(spark, tmp_path):
    training_df = make_history(
        spark, [(5.0, "a", " CASH")] * 20, "amount category spendby"
    )
    train_cash_model(training_df, str(tmp_path / "model"))
    unseen_rows = [
        (float("nan"), None),
        (1e308, "new"),
        (float("-inf"), "a"),
        (5.0, "a"),
    ]
    scored_df = score_cash(
        make_history(spark, unseen_rows, "amount category"), str(tmp_path / "model")
    )
    assert all(0 < row.p_cash < 1 for row in scored_df.collect())
    assert scored_df.filter("amount = 5").first().p_cash > 0.8


def test_held_out_ages_do_not_leak_into_estimates(spark, db, either_join):
    history_df = make_history(
        spark, [(n % 40, "ab"[n % 2]) for n in range(100)], "custno category"
    )

    def estimate_ages(held_out_age):
        ages = [
            held_out_age if n % 5 == 0 else 20 + 40 * (n % 2) + n % 3 for n in range(60)
        ]
        rows = [
            (n, "a", "b", age, ["student", "retired"][n % 2])
            for n, age in enumerate(ages)
        ]
        impute_ages(create_small_df(spark, rows, CUSTOMER), history_df, f"{db}.t")
        return to_tuples(read_table(spark, f"{db}.t").select("id", "estimated_age"))

    baseline = estimate_ages(None)
    assert_rows_equal(estimate_ages(110), baseline)
    assert all(abs(age - (21 + 40 * (n % 2))) < 4 for n, age in baseline)


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_customers_share_segment_in_training_and_scoring(spark, db, kinds):
    rows = [(n, 0.1 + n % kinds, "2024-03-01") for n in range(10) for _ in range(3)]
    segmented_df = segment_customers(
        make_history(spark, rows, "custno amount load_dt"), f"{db}.model"
    )
    assert segmented_df.select("segment").distinct().count() == kinds
    assert segmented_df.select("mean_amount", "segment").distinct().count() == kinds
    assert_rows_equal(
        assign_segments(segmented_df.drop("segment"), f"{db}.model"),
        to_tuples(segmented_df),
    )


def test_linkage_finds_injected_duplicates_without_merging_common_names(spark, db):
    rng = random.Random(5)

    def generate_names(count):
        return [
            "".join(rng.choices("abcdefghiklmnoprstuvé", k=7)).title()
            for _ in range(count)
        ]

    def add_typo(name):
        index = rng.randrange(1, len(name) - 1)
        prefix = name[:index]
        char = name[index]
        next_char = name[index + 1]
        suffix = name[index + 2 :]
        return (
            prefix
            + rng.choice(
                [next_char, "x" + next_char, next_char + char, char * 2 + next_char]
            )
            + suffix
        )

    first_names = generate_names(300)
    last_names = generate_names(3000)
    professions = generate_names(20)
    people = [
        (
            rng.choice(first_names),
            rng.choice(last_names),
            rng.randrange(18, 80),
            rng.choice(professions),
        )
        for _ in range(5000)
    ]
    people += [
        ("Common", "Name", rng.randrange(18, 80), rng.choice(professions))
        for _ in range(1000)
    ]
    people += [("Unknown", " unknown", 40, professions[0])] * 20
    perturbations = [
        lambda first, last, age, profession: (
            f" {first.upper()}",
            last,
            age,
            profession,
        ),
        lambda first, last, age, profession: (
            first,
            last,
            age + 1,
            rng.choice(professions),
        ),
        lambda first, last, age, profession: (first, last, None, profession),
        lambda first, last, age, profession: (add_typo(first), last, age, None),
        lambda first, last, age, profession: (
            first,
            add_typo(last),
            age + 1,
            profession,
        ),
    ]
    duplicate_to_source = {100_000 + n: n for n in range(500)}
    records = [(n, *person) for n, person in enumerate(people)]
    records += [
        (dup_id, *perturbations[src_id % 5](*people[src_id]))
        for dup_id, src_id in duplicate_to_source.items()
    ]

    link_customers(
        create_small_df(spark, records, CUSTOMER), f"{db}.persons", f"{db}.model"
    )
    assignments = to_tuples(spark.table(f"{db}.persons").select("id", "person_id"))
    links = {
        customer_id: person_id
        for customer_id, person_id in assignments
        if customer_id != person_id
    }
    true_positives = Counter(
        src_id % 5
        for dup_id, src_id in links.items()
        if duplicate_to_source.get(dup_id) == src_id
    )
    assert len(true_positives) == 5 and min(true_positives.values()) >= 90
    assert true_positives.total() >= 0.98 * len(links)
