"""Keyed, format-preserving pseudonymization of PII, using Spark expressions and joins.

An entity is a ``kind`` and a ``value``, normalized for case or separators where those do not
matter. Its surrogate is derived from an HMAC of both, so it cannot be reversed without the key.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.errors import JobError
from quaywork.llm.corpus import let
from quaywork.llm.pii_entities import NamePools
from quaywork.session import create_small_df
from quaywork.storage.scratch import ScratchSpace

_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 64
_MAX_OCTET_VALUES = 223, 254, 254, 254
_SEPARATED_KINDS = "phone", "card", "ssn", "iban"

# Replacement alphabet for each lowercase character class. Vowels and consonants are separate to
# keep words pronounceable. The last entry is the fallback for letters of any unlisted script.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ýÿ]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرزسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHiragana}": "あいうえおかきくけこさしたなまみやらわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシタナマミヤラワ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周明华文平安山林",
    r"\p{IsHangul}": "김이박최정강조윤민서지현우진",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Gendered suffixes of Russian, Polish and Greek family names, and of European given names.
_FAMILY_ENDINGS = "[ое]ва?|ина?|ск(?:ий|ая)|[oe]va?|[sc]k[ia]|[οό]ς|ο[υύ]|[ηήαά]ς"
_GIVEN_ENDINGS = "ette|elle|ine|us|[ao]|[аяй]|[αάηή]"
_GENDERED_ENDING = f"(?<=..)(?:{_FAMILY_ENDINGS}|{_GIVEN_ENDINGS})$"


def normalize_entity(kind: Column, original: Column) -> Column:
    """Return the canonical form shared by all spellings of an entity."""
    # The dotted capital I is the only letter that gets longer when lowercased.
    lowered = F.lower(F.replace(original, F.lit("İ"), F.lit("I")))
    return (
        F.when(kind == "secret", original)
        .when(kind.isin(*_SEPARATED_KINDS), F.regexp_replace(original, "[^A-Z0-9]", ""))
        .otherwise(lowered)
    )


def match_original_format(kind: Column, surrogate: Column, original: Column) -> Column:
    """Apply the separators or the case of the original text to its surrogate."""

    def count_alnum(text: Column) -> Column:
        return F.regexp_count(text, F.lit("[A-Z0-9]"))

    def replace_alnum(char: Column, index: Column) -> Column:
        replacement = F.substring(
            surrogate, count_alnum(F.left(original, index + 1)), 1
        )
        return F.when(count_alnum(char) == 1, replacement).otherwise(char)

    def match_case(char: Column, index: Column) -> Column:
        return _match_case(F.substring(original, index + 1, 1), char)

    suffix = F.substr(surrogate, count_alnum(original) + 1)
    return (
        F.when(kind.isin("secret", "ipv4"), surrogate)
        .when(
            kind.isin(*_SEPARATED_KINDS),
            F.concat(_map_chars(original, replace_alnum), suffix),
        )
        .otherwise(_map_chars(surrogate, match_case))
    )


def assign_surrogates(
    entities: DataFrame, key: str, pools: NamePools, scratch: ScratchSpace
) -> DataFrame:
    """Add a ``surrogate``, unique within its kind, to distinct rows of ``kind`` and ``value``.

    A known given name maps to another name in its pool. Other entities retry until their candidate
    collides with neither a real value nor an assigned surrogate. If several share a candidate, the
    smallest value gets it. Candidates grow by one character after every fourth attempt, in case
    the format has too few unused values.
    """
    given_names = create_small_df(
        entities.sparkSession,
        _rotate_given_names(key, pools),
        "kind string, value string, surrogate string",
    )
    pending = scratch.store(entities.join(given_names, ["kind", "value"], "anti"))
    originals = pending.rows.select("kind", F.col("value").alias("surrogate"))
    assigned = [given_names]
    for attempt in count():
        if attempt == _MAX_ATTEMPTS:
            raise JobError(f"no free surrogate was found for {pending.count} entities")
        candidate = _generate_candidate(F.col("kind"), F.col("value"), key, attempt)
        reserved = reduce(
            DataFrame.union, (df.drop("value") for df in assigned), originals
        )
        candidates = pending.rows.withColumn("surrogate", candidate).unionByName(
            reserved, allowMissingColumns=True
        )
        resolved = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value"),
            F.bool_and(F.isnotnull("value")).alias("is_free"),
        )
        accepted = scratch.store(
            resolved.filter("is_free").select(*given_names.columns)
        )
        assigned.append(accepted.rows)
        if accepted.count == pending.count:
            return reduce(DataFrame.union, assigned)
        pending = scratch.store(
            pending.rows.join(accepted.rows, ["kind", "value"], "anti")
        )


def _rotate_given_names(key: str, pools: NamePools) -> list[tuple[str, str, str]]:
    """Map each name one-to-one to the next in its pool in HMAC order, never to itself."""
    rows, seen = [], set()
    for pool, names in pools.items():
        unique = {name.lower() for name in names} - seen
        if len(unique) < 2:
            raise ValueError(f"the pool {pool} needs at least two names of its own")
        ring = sorted(
            unique, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        rows += [("name", *pair) for pair in zip(ring, ring[1:] + ring[:1])]
        seen |= unique
    return rows


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of ``message``."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    inner_hash = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, inner_hash), 256)


def _generate_candidate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a candidate surrogate with the same type and format as ``value``."""
    prefix_len = F.when(kind == "card", 1).when(kind == "iban", 4).otherwise(0)
    suffix = (
        F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0))
        .when(kind == "name", F.regexp_extract(value, _GENDERED_ENDING, 0))
        .otherwise("")
    )
    middle = F.substring(
        value, prefix_len + 1, F.length(value) - prefix_len - F.length(suffix)
    )
    middle = F.concat(
        F.repeat(F.left(middle, F.lit(1)), attempt // _ATTEMPTS_PER_LENGTH), middle
    )
    is_hex = kind.isin("secret", "ipv6", "mac") & value.rlike(r"\A[\p{XDigit}:-]++\z")

    def assemble(scrambled: Column) -> Column:
        candidate = F.concat(F.left(value, prefix_len), scrambled, suffix)
        return (
            F.when(kind == "card", _with_luhn_digit(candidate))
            .when(kind == "iban", _with_iban_check_digits(candidate))
            .otherwise(candidate)
        )

    def from_seed(seed: Column) -> Column:
        limits = enumerate(_MAX_OCTET_VALUES)
        octets = (
            F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(limit)) + 1 for i, limit in limits
        )
        scrambled = let(is_hex, lambda use_hex: _scramble(middle, seed, use_hex))
        address = F.concat_ws(".", *(octet.cast("string") for octet in octets))
        return F.when(kind == "ipv4", address).otherwise(let(scrambled, assemble))

    return let(
        hmac_sha256(key, F.concat_ws(" ", F.lit(str(attempt)), kind, value)), from_seed
    )


def _scramble(template: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with one of the same script, class and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lowered = F.lower(char)
        alphabet = F.when(is_hex & lowered.rlike("[a-f]"), "abcdef")
        for pattern, choices in _ALPHABETS.items():
            alphabet = alphabet.when(lowered.rlike(pattern), choices)
        replacement = let(
            alphabet.otherwise(char),
            lambda chars: F.substring(
                chars, F.pmod(F.hash(seed, index), F.length(chars)) + 1, 1
            ),
        )
        return _match_case(char, replacement)

    return _map_chars(template, replace_char)


def _map_chars(text: Column, func) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _match_case(model: Column, char: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(char)).otherwise(char)


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of a card number with its Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    digits = F.split(F.reverse(payload), "").cast("array<int>")
    doubled = F.transform(digits, lambda digit, index: digit * (2 - index % 2))
    digit_sums = F.transform(doubled, lambda n: F.when(n > 9, n - 9).otherwise(n))
    total = F.aggregate(digit_sums, F.lit(0), lambda acc, n: acc + n)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with its mod-97 check digits."""

    def mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
