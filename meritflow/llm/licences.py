"""Licence detection by hashing normalized text, using only built-in Spark functions.

Each text is normalized to a canonical form that ignores case, punctuation, line breaks, copyright
statements and spelling variants, broadly following the SPDX matching guidelines. Its digest is then
hash-joined to the digests of known texts. Matching is exact, so any changed word prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.functions.constants import constant, constant_table
from meritflow.llm.licence_texts import LONG_TEXT_DIGESTS, known_texts
from meritflow.llm.tables import text_or_empty
from meritflow.operators.joins import lookup_join
from meritflow.storage.scratch import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Words that start a licence or state a condition, so they never match as part of a holder's name.
NAME_STOPWORDS = """
    all any commercial copying copyright distributed do everyone except for forbidden holders? if
    is laws? licen[cs]e[ds]? may must no non not notices? only owners? permission prohibited
    redistributions? released reserved restricted rights spdx this under unless use without you
""".split()

# Lowercase words allowed between the parts of a copyright holder's name, and at its end.
NAME_CONNECTORS = (
    "&",
    "and",
    "by",
    "de",
    "der",
    "its",
    "of",
    "or",
    "other",
    "the",
    "van",
    "von",
)
NAME_SUFFIXES = (
    "affiliates",
    "authors",
    "contributors",
    "developers",
    "et al",
    "others",
)

# May end a copyright statement or appear alone. Treated as a notice, not as licence text.
_RIGHTS_RESERVED_TEXT = "all rights reserved"


def _build_copyright_pattern() -> str:
    """Build a regex for a copyright statement: symbols and years, then any name on the same line.

    The only capture group matches a trailing "all rights reserved".
    """
    placeholder = r"(?:<[^<>]{1,60}>|\[[^\[\]]{1,60}\]|\{[^{}]{1,60}\})"
    field_lookahead = (
        r"(?=.(?i:year|yyyy|name\b|fullname|(?:copyright\s)?(?:holder|owner))|\S+[@/])"
    )
    field = field_lookahead + placeholder
    marker = rf"(?:(?i:\bcopyright\b|\(c\)|present\b)|©|\d{{2,4}}\b|{field})"
    marker_lookahead = (
        rf"(?=(?i:\bcopyright[:\s]*+(?:\(c\)|©|\d{{4}}|{field})|©|\(c\)\s*+\d{{4}}))"
    )

    not_stopword = rf"(?!(?i:{'|'.join(NAME_STOPWORDS)})\b)"
    word = rf"{not_stopword}[\pL\pN](?:[\pL\pN'’@_-]|\.(?=\p{{Ll}})){{0,60}}+"
    abbreviation = r"(?:(?i:inc|ltd|co|corp|jr)|\p{Lu})\."
    name_part = rf"(?:{abbreviation}|(?=\p{{Lu}}){word}|{field}|(?:{'|'.join(NAME_SUFFIXES)})\b)"
    name = rf"(?:[\h,]*+(?:(?:{'|'.join(NAME_CONNECTORS)})[\h/]++){{0,3}}{name_part}){{0,12}}"
    short_name = rf"(?:\h*+(?!\p{{Lu}}){word}){{1,2}}+(?=\h*+(?:[.<]|\v|\z))"

    marker_prefix = rf"{marker_lookahead}{marker}(?:[\s,:–-]{{0,9}}+{marker}){{0,40}}+"
    bare_prefix = rf"(?:\bCopyright|(?<!(?s:.))COPYRIGHT)(?::|\b)(?=\h++(?=\p{{Lu}}){not_stopword})"
    rights_reserved = r"\s++".join(_RIGHTS_RESERVED_TEXT.split())
    return rf"(?=[Cc©(])(?:{marker_prefix}|{bare_prefix})(?:{short_name})?{name}([\s.,;]*+(?i:{rights_reserved}))?"


def standard_digests(spark: SparkSession) -> DataFrame:
    """Return the digests of the built-in catalogue in :mod:`.licence_texts`."""
    texts = [{"licence": licence, "text": text} for licence, text in known_texts()]
    precomputed = [
        {"licence": name, "looked_up": digest}
        for name, digest in LONG_TEXT_DIGESTS.items()
    ]
    return compute_catalogue_digests(
        constant_table(spark, texts, "licence string, text string")
    ).union(constant_table(spark, precomputed, "licence string, looked_up string"))


def compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return each ``licence`` with the digest of its text as the join key ``looked_up``."""
    entries = catalogue.select("licence", _canonical_lines().alias("lines"))
    # An entry containing only "all rights reserved" must not normalize to an empty string.
    text = F.coalesce(F.nullif(_canonical_text(), F.lit("")), F.get("lines", 0))
    return entries.filter(F.size("lines") > 0).select(
        "licence", _digest(text).alias("looked_up")
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory of files named ``<licence>`` or ``<licence>.txt``."""
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(name.alias("licence"), F.col("value").alias("text"))


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full text, and each of its lines, against a ``(licence, text)`` catalogue.

    Returns ``doc_id``, the ``digest`` of the canonical text, the ``licence`` matching the full text
    (null if none) and ``notices``, the sorted licences matching individual lines. If several
    licences share a text, the first by name is reported.

    Null, empty and punctuation-only texts get the digest of the empty string and match nothing.
    Texts may have any length. Rows are deduplicated by id (including null) and canonical text.
    Other columns are ignored, and empty input produces empty output.
    """
    known_digests = (
        standard_digests(docs.sparkSession)
        if catalogue is None
        else compute_catalogue_digests(catalogue)
    )
    known_digests = materialize(
        known_digests.groupBy("looked_up").agg(F.min("licence").alias("licence"))
    )

    doc_digests = (
        docs.select("doc_id", _canonical_lines().alias("lines"))
        .select("doc_id", _digest(_canonical_text()).alias("digest"), "lines")
        .select(
            "doc_id",
            "digest",
            F.posexplode(
                F.array_prepend(F.transform("lines", _digest), F.col("digest"))
            ),
        )
        .toDF("doc_id", "digest", "line", "looked_up")
    )
    return (
        lookup_join(doc_digests, known_digests, ["looked_up"], "left")
        .filter("line = 0 OR licence IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            F.expr("min(licence) FILTER (WHERE line = 0) AS licence"),
            F.expr(
                "sort_array(collect_set(licence) FILTER (WHERE line > 0)) AS notices"
            ),
        )
    )


def _canonical_lines() -> Column:
    """Normalize ``text`` into non-empty lines of lowercase words separated by single spaces."""

    def normalize_line(line: Column) -> Column:
        # Avoid rewriting single spaces, which are by far the most common separator.
        return F.trim(F.regexp_replace(line, r"(?! [a-z])[^a-z\pL\pN]+", " "))

    without_copyright = F.regexp_replace(
        text_or_empty(), _build_copyright_pattern(), "\n$1\n"
    )
    lowercased = F.replace(F.lower(without_copyright), F.lit("&"), F.lit(" and "))
    return F.array_remove(F.transform(F.split(lowercased, r"\v"), normalize_line), "")


def _canonical_text() -> Column:
    return F.array_join(F.array_remove("lines", _RIGHTS_RESERVED_TEXT), " ")


def _digest(words: Column) -> Column:
    """Return the SHA-256 of ``words`` after normalizing spelling variants."""
    replacements = [
        [f" {variant} ", f" {canonical} "]
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    ]
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    normalized = F.aggregate(
        constant(replacements, "array<array<string>>"),
        padded,
        # Consecutive occurrences of a variant share a space, so a second pass is needed.
        lambda text, pair: F.replace(
            F.replace(text, pair[0], pair[1]), pair[0], pair[1]
        ),
    )
    has_variant = padded.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)}) ")
    return F.sha2(F.when(has_variant, F.trim(normalized)).otherwise(words), 256)
