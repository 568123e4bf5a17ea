"""Value formatting for CSV exports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

UNRANKED = "-"

# A cell is quoted if and only if it contains one of these characters.
_QUOTE_TRIGGER_CHARS = ',"\r'
_UNQUOTED_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType, TimestampType)
_CELL_PATTERN = r'(?:"[^"]*+"|[^,"]++)*+'

# Upper bound on the decimal places in a float's shortest representation.
_MAX_DECIMALS = 340


def rank_text(rank: str) -> Column:
    """Format a rank as a string, using a dash for unranked candidates."""
    return F.expr(f"coalesce(CAST({rank} AS string), '{UNRANKED}')")


def format_plain_number(number: str) -> Column:
    """Format a float in its shortest non-scientific form: 65, 66.5, 0.0001, 20000000."""
    return F.expr(_plain_number_sql(number))


def csv_record(columns: Mapping[str, DataType]) -> Column:
    """Serialize columns of any type as a CSV line, leaving nulls empty and removing line feeds."""
    cells = (
        f"coalesce({_cell_sql(name, dtype)}, '')" for name, dtype in columns.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(cells)})")


def csv_header(headings: Iterable[str | Column]) -> Column:
    """Build the CSV header line. Headings passed as Column expressions are not escaped."""

    def format_heading(heading: str | Column) -> Column:
        if isinstance(heading, Column):
            return heading
        text = heading.replace("\n", "")
        return F.lit(
            '"{}"'.format(text.replace('"', '""'))
            if {*text} & {*_QUOTE_TRIGGER_CHARS}
            else text
        )

    return F.concat_ws(",", *map(format_heading, headings))


def cell_at(record: str, index: int) -> Column:
    """Extract the cell at zero-based ``index`` from a CSV record, without unquoting it."""
    return F.regexp_extract(
        record, rf"\A(?:{_CELL_PATTERN},){{{index}}}({_CELL_PATTERN})", 1
    )


def _cell_sql(value: str, dtype: DataType) -> str:
    text = _text_sql(value, dtype)
    if isinstance(dtype, _UNQUOTED_TYPES):
        return text
    haystack = value if isinstance(dtype, StringType) else text
    needs_quotes = " OR ".join(
        f"contains({haystack}, char({ord(char)}))" for char in _QUOTE_TRIGGER_CHARS
    )
    return f"""if({needs_quotes}, '"' || replace({text}, '"', '""') || '"', {text})"""


def _text_sql(value: str, dtype: DataType) -> str:
    if isinstance(dtype, (DoubleType, FloatType)):
        return _plain_number_sql(value)
    if isinstance(dtype, DecimalType) and dtype.scale > 0:
        return _strip_trailing_zeros(f"CAST({value} AS string)")
    if isinstance(dtype, StringType):
        # contains() is much cheaper than a replace() with no matches.
        return f"if(contains({value}, char(10)), replace({value}, char(10)), {value})"
    if isinstance(dtype, BinaryType):
        return f"hex({value})"
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return f"to_json({value})"
    return f"CAST({value} AS string)"


def _plain_number_sql(number: str) -> str:
    text = f"CAST({number} AS string)"
    return f"""CASE WHEN {number} = rint({number}) AND abs({number}) < 1e15
                    THEN CAST(CAST({number} AS bigint) AS string)
                    WHEN abs({number}) >= 1e-3 AND abs({number}) < 1e7 OR NOT contains({text}, 'E')
                    THEN {text}
                    ELSE format_number(double({text}), '0.' || repeat('#', {_MAX_DECIMALS})) END"""


def _strip_trailing_zeros(decimal_text: str) -> str:
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_text}))"
