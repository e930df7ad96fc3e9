"""Link customer records that belong to the same person despite typos, age changes and new ids.

A *match rule* defines how two records must agree, for instance "first names one typo apart, same
last name, same age". Each rule is converted to blocking keys, so records that match under it land
in the same *block*. No candidate pairs are generated, so there is no limit on block size.

Match probabilities are learnt from the data, following Fellegi and Sunter ("A theory for record
linkage", 1969). The frequencies of a block's values give its expected number of chance matches,
and each rule's true duplicate rate is estimated by expectation-maximisation (EM). Together they
give the block's match probability, so the same rule can link two rare names but not two common
ones. Accepted blocks are then merged into persons using connected components.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.catalog.tables import overwrite_table
from quaywork.functions.text import normalize_text, null_if_empty
from quaywork.models.ages import plausible_age
from quaywork.operators.components import find_connected_components
from quaywork.operators.counting import union_all
from quaywork.operators.lookup import fits_broadcast, lookup_join
from quaywork.operators.picking import last_per_key
from quaywork.operators.reconcile import content_hashes
from quaywork.plans.customers.identity import usable_name
from quaywork.session import create_small_df
from quaywork.storage.scratch import ScratchSpace

SAME, NEAR, ANY = "same", "near", "any"

_NAMES = ("custfname", "custlname")
_ATTRIBUTES = (*_NAMES, "custage", "custprofession")


@dataclass(frozen=True)
class MatchRule:
    """Required match level per attribute. ``NEAR`` allows one typo or a one-year age difference."""

    name: str
    custfname: str = SAME
    custlname: str = SAME
    custage: str = SAME
    custprofession: str = SAME

    def attributes(self, *levels: str) -> list[str]:
        return [name for name in _ATTRIBUTES if getattr(self, name) in levels]


MATCH_RULES = (
    MatchRule("all_equal"),
    MatchRule("other_profession", custprofession=ANY),
    MatchRule("birthday", custage=NEAR, custprofession=ANY),
    MatchRule("other_age", custage=ANY),
    MatchRule("first_name_typo", custfname=NEAR, custprofession=ANY),
    MatchRule("last_name_typo", custlname=NEAR, custprofession=ANY),
    MatchRule(
        "first_name_typo_and_birthday", custfname=NEAR, custage=NEAR, custprofession=ANY
    ),
    MatchRule(
        "last_name_typo_and_birthday", custlname=NEAR, custage=NEAR, custprofession=ANY
    ),
    MatchRule("other_last_name", custlname=ANY),
)

# Below this length, a one-character edit is likely a different name rather than a typo.
_MIN_FUZZY_NAME_LENGTH = 4
_FIT_STEPS = 200
_MODEL_SCHEMA = "rule string, blocks bigint, duplicate_rate double"


def link_customers(
    records: DataFrame, table: str, model_table: str, *, min_probability: float = 0.9
) -> None:
    """Link customer ids that belong to the same person. An id may have multiple record versions.

    Writes one row per id to ``table``: ``person_id`` (the person's minimum id), ``person_ids``
    (their id count), and the ``rule`` and ``probability`` of the id's best match, null if unmatched.
    Writes the fitted model to ``model_table``: the estimated fraction of duplicate ids per rule.
    """
    spark = records.sparkSession
    with ScratchSpace(spark) as scratch:
        profiles = scratch.store(_build_profiles(records)).rows
        ids = scratch.store(profiles.select("id").distinct())
        profiles = scratch.store(
            _with_frequencies_and_fuzzy_keys(profiles, ids.count, scratch)
        ).rows
        members = union_all(
            _assign_blocks(profiles, rule, ids.count) for rule in MATCH_RULES
        )
        blocks = scratch.store(_candidate_blocks(members)).rows

        # The model has only one row per rule, so it is safe to broadcast.
        model = create_small_df(
            spark, _fit_duplicate_rates(blocks, ids.count), _MODEL_SCHEMA
        )
        overwrite_table(model.coalesce(1), model_table)
        probability = F.col("duplicate_rate") / (
            F.col("duplicate_rate") + F.col("chance")
        )
        accepted_blocks = (
            blocks.join(F.broadcast(model), "rule")
            .select("rule", "key", "least_id", probability.alias("probability"))
            .filter(F.col("probability") >= min_probability)
        )

        member_keys = members.select("id", "rule", "key")
        matches = (
            lookup_join(member_keys, scratch.store(accepted_blocks), ["rule", "key"])
            .drop("key")
            .dropna()
        )
        matches = scratch.store(matches).rows
        best_matches = last_per_key(
            matches.drop("least_id"), ["id"], ["probability", "rule"]
        )
        edges = matches.selectExpr("least_id AS a", "id AS b")
        persons = find_connected_components(ids.rows, edges, scratch).toDF(
            "id", "person_id", "person_ids"
        )
        overwrite_table(persons.join(best_matches, "id", "left"), table)


def _build_profiles(records: DataFrame) -> DataFrame:
    """Return the distinct versions of each id, with unusable values set to null."""
    cleaned = records.filter(F.isnotnull("id")).select(
        "id",
        *map(usable_name, _NAMES),
        plausible_age().alias("custage"),
        null_if_empty(normalize_text(F.col("custprofession"))).alias("custprofession"),
    )
    return cleaned.distinct()


def _with_frequencies_and_fuzzy_keys(
    profiles: DataFrame, id_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``_share`` (fraction of ids with the same value) and ``_near`` (fuzzy keys) per attribute.

    Age and profession are correlated, so their joint frequency is added as ``joint_share``.
    """
    value_cols = {name: F.col(name).cast("string") for name in _ATTRIBUTES}
    value_cols["joint"] = F.concat("custage", F.lit(","), "custprofession")
    unpivoted = profiles.withColumns(value_cols).unpivot(
        "id", list(value_cols), "kind", "value"
    )
    by_value = unpivoted.dropna().groupBy("kind", "value")
    frequencies = scratch.store(
        by_value.agg((F.count_distinct("id") / id_count).alias("share"))
    ).rows
    frequencies = frequencies.withColumn("entry", F.xxhash64("kind", "value"))
    fuzzy_keys = _build_fuzzy_name_keys(
        frequencies.filter(F.col("kind").isin(*_NAMES)), scratch
    )
    vocabulary = scratch.store(
        frequencies.join(fuzzy_keys, "entry", "left").drop("entry")
    )

    for kind, value in value_cols.items():
        entries = vocabulary.rows.filter(F.col("kind") == kind).drop("kind")
        lookup = replace(
            vocabulary, rows=entries.toDF("value", f"{kind}_share", f"{kind}_near")
        )
        profiles = lookup_join(
            profiles.withColumn("value", value), lookup, ["value"]
        ).drop("value")
        if not fits_broadcast(vocabulary):
            profiles = scratch.store(profiles).rows
    # Two ages share one of these keys if they are at most a year apart.
    return profiles.withColumn("custage_near", F.array("custage", F.col("custage") + 1))


def _build_fuzzy_name_keys(names: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the fuzzy keys (``near``) that each ``entry`` shares with a name one typo away.

    The keys cover the name itself and every single-character deletion, which catches insertions,
    deletions, substitutions and transpositions. Each key is the XOR of its (character, position)
    hashes, so all keys can be derived from a prefix and a suffix XOR, regardless of name length.
    """
    # Append a null sentinel; deleting it yields the key of the unmodified name.
    char_array = F.array_append(F.split("value", ""), F.lit(None).cast("string"))
    long_enough = (F.length("value") >= _MIN_FUZZY_NAME_LENGTH).alias("long_enough")
    chars = names.select(
        "kind", "entry", long_enough, char_array.alias("spelt")
    ).selectExpr("kind", "entry", "long_enough", "posexplode(spelt) AS (place, letter)")

    def cumulative_xor(order: Column, shift: int) -> Column:
        char_hash = F.when(
            F.isnotnull("letter"), F.xxhash64("letter", F.col("place") - shift)
        )
        window = Window.partitionBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.bit_xor(char_hash).over(window.orderBy(order)))

    key = cumulative_xor(F.asc("place"), 0).bitwiseXOR(
        cumulative_xor(F.desc("place"), 1)
    )
    name_keys = chars.withColumn("key", key).filter(
        F.col("long_enough") | F.isnull("letter")
    )
    name_keys = scratch.store(name_keys.select("kind", "entry", "key").distinct()).rows

    # Drop keys that are unique to one name, since they cannot produce a match.
    shared_keys = name_keys.groupBy("kind", "key").count().filter(F.col("count") > 1)
    matchable_keys = name_keys.join(shared_keys, ["kind", "key"], "semi")
    return matchable_keys.groupBy("entry").agg(F.collect_list("key").alias("near"))


def _assign_blocks(profiles: DataFrame, rule: MatchRule, id_count: int) -> DataFrame:
    """Return one row per profile and block of a rule, with the expected ``chance`` match count."""
    members = profiles.dropna(subset=rule.attributes(SAME, NEAR))
    fuzzy_key_cols = [f"{name}_near" for name in rule.attributes(NEAR)]
    for column in fuzzy_key_cols:
        members = members.withColumn(column, F.explode(column))
    hashes = content_hashes([*rule.attributes(SAME), *fuzzy_key_cols])
    return members.select(
        "id",
        *_ATTRIBUTES,
        F.lit(rule.name).alias("rule"),
        F.struct(*(hash_col.alias(name) for name, hash_col in hashes.items())).alias(
            "key"
        ),
        (_chance_match_rate(rule) * id_count).alias("chance"),
    )


def _chance_match_rate(rule: MatchRule) -> Column:
    """Return the probability that an unrelated customer matches a profile under a rule."""
    attributes = rule.attributes(SAME, NEAR)
    if {"custage", "custprofession"} <= set(attributes):
        attributes = [*(name for name in attributes if name in _NAMES), "joint"]
    # There are two adjacent ages, each about as frequent as the profile's own.
    rate = F.lit(2.0 if rule.custage == NEAR else 1.0)
    for name in attributes:
        rate *= F.col(f"{name}_share")
    return rate


def _candidate_blocks(members: DataFrame) -> DataFrame:
    """Return blocks with multiple ids whose members differ on the attributes their rule relaxes.

    If the members agree more closely, a stricter rule also produces the block, and counting it
    here would inflate the looser rule's duplicate rate.
    """
    mismatch_flags = {
        name: (F.min(F.xxhash64(name)) != F.max(F.xxhash64(name))).alias(name)
        for name in _ATTRIBUTES
    }
    blocks = members.groupBy("rule", "key").agg(
        F.min("id").alias("least_id"),
        F.max("id").alias("greatest_id"),
        F.max("chance").alias("chance"),
        *mismatch_flags.values(),
    )
    requires_rule = F.lit(False)
    for rule in MATCH_RULES:
        rule_applies = F.col("rule") == rule.name
        relaxed_attrs = rule.attributes(NEAR, ANY)
        # Profession must differ only when it is the rule's sole relaxed attribute.
        for name in [
            name for name in relaxed_attrs if name != "custprofession"
        ] or relaxed_attrs:
            rule_applies &= F.col(name)
        requires_rule |= rule_applies
    candidates = blocks.filter(
        requires_rule & (F.col("least_id") < F.col("greatest_id"))
    )
    return candidates.drop(*_ATTRIBUTES)


def _fit_duplicate_rates(
    blocks: DataFrame, id_count: int
) -> list[tuple[str, int, float]]:
    """Return each rule's name, block count and EM estimate of the fraction of duplicate ids.

    Blocks with the same id range count once, under their strictest rule. The fit runs on a
    log-scale histogram of expected chance matches, which has a few hundred rows per rule.
    """
    rule_rank = F.array_position(
        F.lit([rule.name for rule in MATCH_RULES]), F.col("rule")
    )
    deduplicated = blocks.groupBy("least_id", "greatest_id").agg(
        F.min(F.struct(rule_rank, "chance", "rule")).alias("block")
    )
    bin_index = F.floor(F.log("block.chance") * 10).alias("step")
    histogram = deduplicated.groupBy("block.rule", bin_index).count().collect()

    estimates = []
    for rule in MATCH_RULES:
        bins = [row for row in histogram if row.rule == rule.name]
        counts = np.array([row["count"] for row in bins])
        chance_matches = np.exp([(row.step + 0.5) / 10 for row in bins])
        rate = counts.sum() / max(id_count, 1)
        for _ in range(_FIT_STEPS):
            rate = (counts * rate / (rate + chance_matches)).sum() / max(id_count, 1)
        estimates.append((rule.name, int(counts.sum()), float(rate)))
    return estimates
