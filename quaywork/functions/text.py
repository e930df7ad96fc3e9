"""String normalization helpers. Whitespace is any character up to and including U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = "".join(map(chr, range(0x21)))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(r"[^\x00-\x20]")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase ``text`` so that manually entered values can be compared."""
    return F.lower(trimmed(text))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
