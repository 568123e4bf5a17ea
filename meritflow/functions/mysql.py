"""Parse the tuples, literals and type names of a MySQL dump with built-in regex functions.

The patterns use possessive quantifiers for all repetition, so they run in linear time and constant
stack space, even on multi-megabyte lines.
"""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# A doubled quote needs no special case here: it matches as two adjacent strings.
QUOTED = r"'(?:[^'\\]++|\\(?s:.))*+'"

# Identifiers can be backtick-quoted, double-quoted or unquoted.
QUOTED_NAME = r'`(?:[^`]++|``)*+`|"(?:[^"]++|"")*+"'
NAME = rf"(?:{QUOTED_NAME}|[\w$\P{{ASCII}}]++)"

_LISTED_NAME = rf"\G[\s(,]*+({NAME})[^,]*+"
_TUPLE = rf"\G[\s,]*+\((?:((?:[^')]++|{QUOTED})*+\))|(?s:.*+))"
_FIELD = rf"\G(?!\A\s*+\))\s*+((?:[^',)\s]++|{QUOTED}|\s++(?![,)]))*+)\s*+[,)]"
_HEX = r"\A0x[0-9A-Fa-f]++\z"

# Stricter than Spark's casts, which also accept NaN, 1f, or a bare year.
_NUMBER = r"\A[\s\d.eE+-]++\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T][\d:.]++)?\z"

# Maximum number of digits that fit in a 64-bit integer.
MAX_HEX_DIGITS = 16
MAX_BITS = 64

# MySQL types by target Spark type. Decimals keep precision and scale; all others load as strings.
_DECLARED_TYPES = {
    "bigint": ("tinyint", "smallint", "mediumint", "int", "integer", "bigint", "bit"),
    "double": ("float", "double", "real"),
    "date": ("date",),
    "timestamp_ntz": ("datetime", "timestamp"),
    "binary": ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"),
}
_DECIMAL_TYPES = ("decimal", "numeric", "dec", "fixed")
_DECIMAL_DIGITS = r"decimal\((\d+),(\d+)\)"
_MAX_DECIMAL_DIGITS = 38


def extract_tuples(values: Column) -> Column:
    """Extract the leading tuples from ``(..),(..)``, each without its opening parenthesis.

    If the input is truncated inside a tuple, the last element is empty.
    """
    return F.regexp_extract_all(values, F.lit(_TUPLE))


def extract_fields(tuple_text: str) -> Column:
    """Split an element of :func:`extract_tuples` into raw literals, trimming whitespace."""
    return F.regexp_extract_all(tuple_text, F.lit(_FIELD))


def name_text(name: Column) -> Column:
    """Unquote an identifier matched by :data:`NAME`."""
    quote = F.left(name, F.lit(1))
    inner = F.substring(name, 2, F.length(name) - 2)
    return F.when(
        quote.isin("`", '"'), F.replace(inner, F.repeat(quote, 2), quote)
    ).otherwise(name)


def extract_names(column_list: Column) -> Column:
    """Extract and unquote the names in a list such as ``(a, `b`(10) DESC)``, preserving order."""
    return F.transform(
        F.regexp_extract_all(column_list, F.lit(_LISTED_NAME)), name_text
    )


def folded(word: Column) -> Column:
    """Lowercase the ASCII letters of a keyword or column name for case-insensitive comparison."""
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def is_hex(literal: Column) -> Column:
    return literal.startswith("0x") & literal.rlike(_HEX)


def hex_value(literal: Column) -> Column:
    """Convert the first 16 digits of ``0x..`` to a signed 64-bit integer, as a decimal string."""
    return F.conv(F.substring(literal, 3, MAX_HEX_DIGITS), 16, -10)


def is_long_hex(literal: Column) -> Column:
    """Check whether :func:`hex_value` would truncate the literal."""
    return F.octet_length(literal) > len("0x") + MAX_HEX_DIGITS


def bit_value(literal: Column) -> Column:
    """Convert the last 64 bits of ``b'..'`` to a signed 64-bit integer, as a decimal string."""
    return F.conv(F.right(F.translate(literal, "bB'", ""), F.lit(MAX_BITS)), 2, -10)


def is_long_bits(literal: Column) -> Column:
    """Check whether :func:`bit_value` would truncate the literal."""
    return F.octet_length(literal) > len("b''") + MAX_BITS


def unquote(literal: Column) -> Column:
    """Unquote a string literal and decode its escape sequences exactly once.

    ``\\n`` and ``\\r`` are decoded first, and only after an even number of backslashes. Neither
    produces a quote or backslash, so the last step still sees the original escape sequences.
    Unrecognised sequences are left unchanged.
    """
    inner = decoded = F.substring(literal, 2, F.length(literal) - 2)
    for letter, character in (("n", "\n"), ("r", "\r")):
        decoded = F.regexp_replace(
            decoded, rf"(?<!\\)((?:\\\\)*+)\\{letter}", f"$1{character}"
        )
    decoded = F.regexp_replace(decoded, r"""\\([\\'"])|'(')""", "$1$2")
    return F.when(may_contain_escape(literal), decoded).otherwise(inner)


def may_contain_escape(text: Column) -> Column:
    """Check cheaply for possible escape sequences, ruling out most strings and lines."""
    return text.contains("\\") | text.contains("''")


def literal_text(literal: Column) -> Column:
    """Decode a literal to text: unquote strings, convert hex to decimal, map ``NULL`` to null."""
    return (
        F.when(literal.startswith("'"), unquote(literal))
        .when(is_hex(literal), hex_value(literal))
        .when(~literal.isin("NULL", "null"), literal)
    )


def default_literal(default: Column, now: str) -> Column:
    """Convert a column's declared default to a tuple literal, or null if it has no default."""
    return (
        F.when(default.rlike(r"\A[bB]'"), bit_value(default))
        .when(
            default.rlike(r"(?i)\A(?:CURRENT_TIMESTAMP|LOCALTIME|NOW)"),
            F.lit(f"'{now}'"),
        )
        .when(folded(default) == "true", "1")
        .when(folded(default) == "false", "0")
        .when(~folded(default).isin("", "null"), default)
    )


def typed_value(literal: str, text: str, dtype: str) -> Column:
    """Cast a literal, given its :func:`literal_text`, to ``dtype``. Invalid values become null."""
    return F.expr(_conversion_sql(literal, text, dtype))


def comparable_value(literal: str, text: str, type_expr: str) -> str:
    """Build SQL for a string key with the same equality as :func:`typed_value`, so 7 equals '007'.

    ``type_expr`` is itself a SQL expression, so one plan can handle tables with any schema.
    """
    exprs = {
        dtype: f"string({_conversion_sql(literal, text, dtype)})"
        for dtype in _DECLARED_TYPES
    }
    exprs["binary"] = f"hex({_conversion_sql(literal, text, 'binary')})"
    exprs["string"] = text
    cases = " ".join(f"WHEN '{dtype}' THEN {expr}" for dtype, expr in exprs.items())
    return (
        f"CASE {type_expr} {cases} ELSE string(try_cast({text} AS decimal(38, 18))) END"
    )


def target_type(mysql_type: str, type_args: str) -> Column:
    """Map a lowercase MySQL type name and its precision and scale arguments to a Spark type."""
    precision = f"coalesce(try_cast(split_part({type_args}, ',', 1) AS int), 10)"
    scale = f"coalesce(try_cast(split_part({type_args}, ',', 2) AS int), 0)"
    decimal = F.expr(f"concat('decimal(', {precision}, ',', {scale}, ')')")
    cases = F.when(F.col(mysql_type).isin(*_DECIMAL_TYPES), decimal)
    for spark_type, names in _DECLARED_TYPES.items():
        cases = cases.when(F.col(mysql_type).isin(*names), spark_type)
    return cases.otherwise("string")


def storable_type(dtype: Column) -> Column:
    """Return the storage type. Decimals too wide for Spark are validated but stored as strings."""
    precision = F.regexp_extract(dtype, _DECIMAL_DIGITS, 1).try_cast("int")
    return F.when(precision > _MAX_DECIMAL_DIGITS, "string").otherwise(dtype)


def _conversion_sql(literal: str, text: str, dtype: str) -> str:
    if (match := re.fullmatch(_DECIMAL_DIGITS, dtype)) and int(
        match[1]
    ) > _MAX_DECIMAL_DIGITS:
        fits = _fits_integer_digits(text, int(match[1]) - int(match[2]))
        return f"if({fits}, trim({text}), NULL)"
    cast = f"try_cast({text} AS {dtype})"
    decimal = f"try_cast({text} AS decimal(38, 18))"
    exprs = {
        "bigint": f"coalesce({cast}, if({decimal} % 1 = 0, try_cast({decimal} AS bigint), NULL))",
        "double": f"if({text} RLIKE r'{_NUMBER}' AND abs({cast}) < double('inf'), {cast}, NULL)",
        "binary": f"if({literal} RLIKE r'{_HEX}', unhex(substring({literal}, 3)), {cast})",
        **dict.fromkeys(
            ("date", "timestamp_ntz"), f"if({text} RLIKE r'{_DATE}', {cast}, NULL)"
        ),
    }
    return exprs.get(dtype, cast)


def _fits_integer_digits(text: str, max_digits: int) -> str:
    """Build SQL that checks ``text`` is a number with at most ``max_digits`` integer digits."""
    plain = rf"\A *+[+-]?(?=\.?\d)0*+\d{{0,{max_digits}}}+(?:\.\d*+)? *+\z"
    scientific = r"\A *+[+-]?[\d.]++[eE][+-]?\d++ *+\z"
    in_range = f"abs(try_cast({text} AS double)) < 1e{max_digits}"
    return f"{text} RLIKE r'{plain}' OR {text} RLIKE r'{scientific}' AND {in_range}"
