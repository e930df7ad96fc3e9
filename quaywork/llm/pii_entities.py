"""PII detection patterns for Spark's regular expression functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names keyed by (script, gender), used both to detect person names and as surrogates.
NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words. Pass longer lists for better recall.
GIVEN_NAMES: NamePools = {
    ("Latin", "female"): (
        "Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily "
        "Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Margaret Maria "
        "Marie Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward Francisco George Hans Henry "
        "Jacques James Javier John Joseph Juan Klaus Lukas Matthew Michael Miguel Mohammed Pablo "
        "Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics that precede a name.
_TITLES = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sra|Srta)\.?|Sr\.|Miss|Herrn?|Frau|Madame|Monsieur"
    r"|Señora?|Господин|Госпожа"
)
_NAME_WORD = (
    r"(?:\p{Lu}['’])?(?:\p{Lu}[\p{Ll}\p{M}]{1,30}+-?){1,3}(?<!-)(?![\p{L}\p{N}])"
)

# English street suffixes.
_STREET_TYPES = r"Street|Avenue|Road|Lane|Drive|Boulevard|(?:St|Ave|Rd|Blvd)(?=[.,])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}"
_SECRET_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
)
_KEY_END = r"[+/=\s]{0,16}+-----END"
# Colons also occur in prose, so a value after a colon must be quoted or contain a digit to match.
_ASSIGNMENT = (
    r"[ \t]{0,8}(?:=|:(?=[ \t]{0,8}(?:[\"']|[^\s\"',;]{0,64}\d)))[ \t]{0,8}[\"']?"
)


@dataclass(frozen=True)
class IdentifierPattern:
    """Regex fragments for one format of an identifier ``kind``.

    ``value`` matches only between the ``lead`` prefix and the ``sequel`` lookahead. Both are
    preserved when the value is replaced.
    """

    kind: str
    value: str
    lead: str = ""
    sequel: str = ""


_EMAIL = IdentifierPattern(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
)
_ALPHANUMERIC_PATTERNS = (
    IdentifierPattern(
        "secret",
        r"[^\s\"',;]{5,}[A-Za-z0-9]",
        _SECRET_NAME + _ASSIGNMENT,
    ),
    IdentifierPattern("secret", r"[A-Z0-9]{16}", r"AKIA|ASIA"),
    IdentifierPattern(
        "secret",
        r"[\w.-]{19,}[A-Za-z0-9]",
        r"Bearer |gh[oprsu]_|xox[abprs]-|sk-|[ps]k_(?:live|test)_|AIza|eyJ",
    ),
    IdentifierPattern(
        "secret",
        r"[A-Za-z0-9+/\s]{19,16384}[A-Za-z0-9]",
        r"PRIVATE KEY-----\s",
        _KEY_END,
    ),
    IdentifierPattern(
        "secret", r"[^\s/@:]{3,128}+", r"[a-z]{2,16}+://[^\s/@:]{1,64}+:", "@"
    ),
    IdentifierPattern(
        "mac", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", sequel=r"(?!:\p{XDigit})"
    ),
    IdentifierPattern(
        "iban",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d[A-Z0-9]{0,2})?",
    ),
    IdentifierPattern("ipv6", rf"{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}"),
    IdentifierPattern(
        "ipv6", rf"\p{{XDigit}}{{4}}(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}}"
    ),
)
_NUMERIC_PATTERNS = (
    IdentifierPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    IdentifierPattern(
        "card", r"(?<!\d\.)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    IdentifierPattern("ssn", r"\d{3}-\d{2}-\d{4}"),
    IdentifierPattern(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", r"\+1[ .-]?|1-|"
    ),
    IdentifierPattern("phone", r"\d{3} ?\d{3} ?\d{4}", r"\+1 ?"),
    IdentifierPattern(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){5,11}(?!\.\d)",
        r"\+\d{1,3}[ -]|\+\d\d",
    ),
    IdentifierPattern(
        "street",
        r"\d{1,5}+(?: \p{Lu}\p{Ll}{1,30}+){1,3}",
        sequel=rf" (?:{_STREET_TYPES})(?!\p{{L}})",
    ),
)
_IDENTIFIER_PATTERNS = (_EMAIL, *_NUMERIC_PATTERNS, *_ALPHANUMERIC_PATTERNS)


def _build_alternation(patterns: Sequence[IdentifierPattern]) -> str:
    return "|".join(
        f"(?:{pattern.lead})(?:{pattern.value})(?={pattern.sequel})"
        for pattern in patterns
    )


# The lookahead skips ordinary words, which make up most of a text, without trying each pattern.
IDENTIFIER = (
    r"(?<![A-Za-z0-9])(?=[\p{L}\p{N}+(])(?!(?!Bearer )\p{L}\p{Ll}{0,63}+[.,]?\s\p{L})"
    rf"(?:{_build_alternation([_EMAIL])}|(?=[\d+(])(?:{_build_alternation(_NUMERIC_PATTERNS)})|{_build_alternation(_ALPHANUMERIC_PATTERNS)})"
    r"(?![A-Za-z0-9])"
)


def find_identifiers(text: Column) -> Column:
    """Extract all identifiers from a text in order, including their prefixes."""
    return F.regexp_extract_all(text, F.lit(IDENTIFIER), 0)


def parse_identifier(identifier: Column) -> Column:
    """Parse a :func:`find_identifiers` match into ``kind``, ``lead`` and the ``written`` value."""

    def try_parse(pattern: IdentifierPattern) -> Column:
        anchored_regex = rf"\A({pattern.lead})({pattern.value})\z"
        parsed = F.struct(
            F.lit(pattern.kind).alias("kind"),
            F.regexp_extract(identifier, anchored_regex, 1).alias("lead"),
            F.regexp_extract(identifier, anchored_regex, 2).alias("written"),
        )
        return F.when(identifier.rlike(anchored_regex), parsed)

    return F.coalesce(*map(try_parse, _IDENTIFIER_PATTERNS))


def find_name_words(text: Column, pools: NamePools) -> Column:
    """Extract the distinct words of all person names in a text.

    A name is one or two capitalised words after a title, or known given names plus one more word.
    """
    given_names = (
        "|".join(rf"\Q{name}\E" for names in pools.values() for name in names) or "(?!)"
    )
    name_prefix = (
        rf"(?!(\p{{L}}++) \2(?!\p{{L}}))(?:(?:{given_names}) ){{1,3}}(?:\p{{Lu}}\. )?"
    )
    person_regex = (
        r"(?=\p{Lu}\p{Ll}{1,30}+\.? \p{Lu})(?<![\p{L}\p{N}])"
        rf"(?:(?:(?:{_TITLES}) ){{1,3}}+|(?=(?:{given_names}) ))"
        rf"({name_prefix}{_NAME_WORD}|(?<=(?:{_TITLES}) ){_NAME_WORD}(?: {_NAME_WORD})?)"
    )
    names = F.array_join(F.regexp_extract_all(text, F.lit(person_regex), 1), " ")
    return F.array_distinct(F.regexp_extract_all(names, F.lit(r"[\p{L}\p{M}]{2,}"), 0))
