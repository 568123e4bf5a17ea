"""Slugs for file names and normalized keys for matching free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace. The lookbehind keeps matching linear on long inner runs.
_PADDING = r"(?U)\A\s++|(?<!\s)\s++\z"

MIN_TELEPHONE_DIGITS = 7

STREAM_SLUG_SEPARATORS = " ()"
UNKNOWN_DISTRICT = "unknown_district"


def stream_slug(stream: str) -> Column:
    """Lowercase a stream name and replace spaces and parentheses with underscores."""
    return F.translate(
        F.lower(stream), STREAM_SLUG_SEPARATORS, "_" * len(STREAM_SLUG_SEPARATORS)
    )


def district_label(district: Column) -> Column:
    """Return the district name for export paths, with a fallback if it is null or empty."""
    return F.when(district != "", district).otherwise(UNKNOWN_DISTRICT)


def centre_slug(centre_name: str) -> Column:
    """Trim and lowercase a centre name, replacing spaces, ``/`` and ``,`` with underscores."""
    return F.translate(
        F.lower(F.regexp_replace(centre_name, _PADDING, "")), " /,", "___"
    )


def school_key(school: str) -> Column:
    """Normalize the case and whitespace of a school name, returning null if it is blank."""
    single_spaced = F.regexp_replace(F.lower(school), r"[ \t\r\n]+", " ")
    return F.nullif(F.trim(single_spaced), F.lit(""))


def email_key(email: str) -> Column:
    """Trim and lowercase an email address, returning null for placeholders without ``@``."""
    return F.expr(f"if(contains({email}, '@'), lower(trim({email})), NULL)")


def telephone_key(telephone: str) -> Column:
    """Extract a phone number's digits, returning null for placeholders (too short or all zeros)."""
    digits = F.regexp_replace(telephone, "[^0-9]+", "")
    return F.when(
        (F.length(digits) >= MIN_TELEPHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
