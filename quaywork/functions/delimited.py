r"""Field parsing and formatting for the two delimited formats.

*CSV* supports quoting. A field that starts with a quote extends to its closing quote or the end of
the line; inside it, separators are literal, ``\"`` is a quote and ``\\`` is a backslash. An empty
field is null.

*Plain text* is the format of warehouse text tables. Every separator ends a field and quotes are
literal. ``\N`` is null, empty strings stay empty, and unparseable numbers become null.

Lines and fields are passed as column names or SQL expressions, so that DataFrames and catalog views
share the same parsing rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

PLAIN_NULL = r"\N"

_OPEN_QUOTED = r'"(?:[^"\\]++|\\.?)*+'
_QUOTING = r'^"|"\z|\\(["\\])'
_PLAIN_INTEGER = r"^[+-]?[0-9]++(\.[0-9]*+)?\z"
_PLAIN_DECIMAL = (
    r"^ *+[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|NaN|Infinity) *+\z"
)


def split_csv_line(line: str, sep: str = ",") -> Column:
    """Split a CSV line into any number of unquoted fields, leaving empty fields as empty strings.

    Nearly all lines contain no quotes and take the fast path of a plain split.
    """
    sep_pattern = _separator_pattern(sep)
    field_pattern = f"(?s){sep_pattern}((?:{_OPEN_QUOTED})?[^{sep_pattern}]*+)"
    return F.expr(f"""CASE WHEN contains({line}, '"') THEN transform(
            regexp_extract_all(concat(r"{sep}", {line}), r'{field_pattern}'),
            text -> if(startswith(text, '"'), regexp_replace(text, r'{_QUOTING}', '$1'), text)
        ) ELSE {plain_fields_sql(line, sep)} END""")


def plain_fields_sql(line: str, sep: str = ",") -> str:
    """Return SQL that splits a plain text line into an array of fields."""
    return f"split({line}, r'{_separator_pattern(sep)}')"


def plain_value_sql(field: str, data_type: DataType) -> str:
    """Return SQL that casts a plain text field to ``data_type``. Integer casts truncate."""
    sql_type = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        integer_sql = f"try_cast(substring_index({field}, '.', 1) AS {sql_type})"
        return f"CASE WHEN {field} RLIKE r'{_PLAIN_INTEGER}' THEN {integer_sql} END"
    if isinstance(data_type, FractionalType):
        return f"CASE WHEN {field} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({field} AS {sql_type}) END"
    text_sql = f"CASE WHEN {field} != r'{PLAIN_NULL}' THEN {field} END"
    return (
        text_sql
        if isinstance(data_type, StringType)
        else f"try_cast({text_sql} AS {sql_type})"
    )


def format_plain_line(columns: Iterable[str], sep: str = ",") -> Column:
    """Serialize the columns as one plain text line.

    The format cannot escape a separator or line break inside a value. Such a row fails the job,
    because writing it would silently shift columns or split the row in two.
    """
    values = ", ".join(
        f"coalesce(string(`{name}`), r'{PLAIN_NULL}')" for name in columns
    )
    return F.expr(
        rf"""CASE WHEN concat({values}) RLIKE r'[{_separator_pattern(sep)}\r\n]'
            THEN raise_error('a plain text value holds a separator or a line break')
            ELSE concat_ws(r"{sep}", {values}) END"""
    )


def _separator_pattern(sep: str) -> str:
    if len(sep) != 1 or sep in '"\\\r\n':
        raise ValueError(f"not a usable field separator: {sep!r}")
    return sep if sep in ",;" else rf"\x{{{ord(sep):x}}}"
