"""Replace PII in text with realistic surrogates, using only Spark expressions and joins.

Detects email, IP, MAC and street addresses, phone, card, account and social security numbers,
secrets, and person names. A surrogate preserves the format, case and script of the original, and
the gender of a name. Across the corpus, all spellings of an entity map to the same surrogate, and
distinct entities map to distinct surrogates. Once a name is detected in a document, every
occurrence of each of its words in that document is replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.llm.corpus import spread
from quaywork.llm.pii_entities import (
    GIVEN_NAMES,
    IDENTIFIER,
    NamePools,
    find_identifiers,
    find_name_words,
    parse_identifier,
)
from quaywork.llm.surrogates import (
    assign_surrogates,
    normalize_entity,
    match_original_format,
)
from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace, MaterializedFrame

_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
_WORD_BOUNDARY = rf"(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?=\p{{Lu}})"


def replace_pii(docs: DataFrame, key: str, pools: NamePools = GIVEN_NAMES) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text`` and the entity ``kinds`` replaced.

    The result is deterministic for a given ``key`` and corpus. Text without PII, including null or
    empty text, is unchanged. Null and duplicate ids are passed through.
    """
    return _apply_replacements(docs.select("doc_id", "text"), key, pools).select(
        "row.doc_id", "text", "kinds"
    )


def pseudonymise(
    docs: DataFrame, key: str, pools: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` as :func:`replace_pii` does, preserving all rows and columns."""
    row = F.col("row").withField("text", F.col("text"))
    return (
        _apply_replacements(docs, key, pools).select(row.alias("row")).select("row.*")
    )


def _apply_replacements(docs: DataFrame, key: str, pools: NamePools) -> DataFrame:
    """Return each input ``row`` as a struct, with its new ``text`` and the detected ``kinds``."""
    if not key:
        raise ValueError("surrogates need a key")
    rows = docs.select(F.struct("*").alias("row"), _text_digest())
    joined = lookup_join(rows, _plan_replacements(docs, key, pools), ["digest"])

    text = F.col("row.text")
    identifiers = F.col("identifiers")
    names = F.col("names")
    segments = F.zip_with(
        F.split(text, IDENTIFIER),
        identifiers,
        lambda segment, identifier: F.concat_ws(
            "", _replace_names(segment, names), identifier
        ),
    )
    return joined.select(
        "row",
        F.when(identifiers.isNull(), text)
        .otherwise(F.array_join(segments, ""))
        .alias("text"),
        F.coalesce("kinds", F.array()).alias("kinds"),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _replace_names(text: Column, name_map: Column) -> Column:
    words = F.transform(
        F.split(text, _WORD_BOUNDARY), lambda word: F.coalesce(name_map[word], word)
    )
    return F.when(F.size(name_map) == 0, text).otherwise(F.array_join(words, ""))


def _plan_replacements(
    docs: DataFrame, key: str, pools: NamePools
) -> MaterializedFrame:
    """Build a lookup table of replacements, keyed by the ``digest`` of each text containing PII.

    Each row holds the replacement ``identifiers`` in order and a ``names`` map. Intermediate tables
    that map real identifiers to surrogates are deleted before this returns.
    """
    kind, original = F.col("kind"), F.col("written")
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = _extract_mentions(docs, pools, scratch).withColumn(
            "value", normalize_entity(kind, original)
        )
        mentions = scratch.write(mentions)
        entities = mentions.select("kind", "value").distinct()
        surrogates = scratch.store(assign_surrogates(entities, key, pools, scratch))

        replacement = F.concat(
            "lead", match_original_format(kind, F.col("surrogate"), original)
        )
        edits = lookup_join(mentions, surrogates, ["kind", "value"]).withColumn(
            "new", replacement
        )
        identifiers = F.collect_list(F.when(kind != "name", F.struct("place", "new")))
        names = F.collect_list(F.when(kind == "name", F.struct("written", "new")))
        edits_by_digest = edits.groupBy("digest").agg(
            F.sort_array(identifiers)["new"].alias("identifiers"),
            F.map_from_entries(names).alias("names"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
        return ScratchSpace(docs.sparkSession).store(edits_by_digest)


def _extract_mentions(
    docs: DataFrame, pools: NamePools, scratch: ScratchSpace
) -> DataFrame:
    """Extract PII mentions, deduplicated across identical texts.

    The output columns are ``digest``, ``place``, ``kind``, ``lead`` and ``written``.
    """

    def tag_mentions(matches: Column, is_name: bool) -> Column:
        flag = F.lit(is_name).alias("is_name")
        return F.transform(
            matches, lambda mention: F.struct(mention.alias("mention"), flag)
        )

    text = F.col("text")
    identifiers = find_identifiers(text)
    names = find_name_words(text, pools)
    matches = F.concat(
        tag_mentions(identifiers, False), tag_mentions(names, True)
    ).alias("found")
    # Materialize before exploding to avoid recomputing the regex matches and the digest.
    extracted = scratch.write(
        spread(docs.select("text")).select(_text_digest(), matches)
    )
    exploded = extracted.select(
        "digest", F.posexplode("found").alias("place", "one")
    ).distinct()

    mention = F.col("one.mention")
    name = F.struct(
        F.lit("name").alias("kind"), F.lit("").alias("lead"), mention.alias("written")
    )
    parsed = F.when(F.col("one.is_name"), name).otherwise(parse_identifier(mention))
    return exploded.select("digest", "place", F.inline(F.array(parsed)))
