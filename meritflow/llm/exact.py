"""Exact deduplication by chunk recipes, using only built-in Spark functions.

Content-defined chunking splits shared content into the same chunks regardless of its offset. Only
chunks whose hash occurs more than once are shuffled for deduplication and verification. Elsewhere
a document is represented by its *recipe*, the list of its chunk IDs, which is about 1% of its
size.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritflow.errors import InputError
from meritflow.llm.tables import (
    document_key,
    filter_kept_documents,
    bloom_prefilter,
    self_cleaning,
    text_or_empty,
)
from meritflow.operators.joins import lookup_join
from meritflow.storage.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

# This encoding maps each byte to one character, so a regular expression can scan bytes.
_BYTES_AS_TEXT = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunking and chunk hashing. They do not affect which texts are duplicates.

    After ``min_bytes``, a chunk ends at each position with probability ``1 / 2 ** boundary_bits``,
    and it never exceeds ``max_bytes``. ``hash_bits`` is the width of a chunk's hash.
    """

    min_bytes: int = 512
    boundary_bits: int = 9
    max_bytes: int = 8192
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.boundary_bits <= self.min_bytes <= self.max_bytes:
            raise InputError(
                "chunking needs 0 < boundary_bits <= min_bytes <= max_bytes"
            )
        if not 0 < self.hash_bits <= 64:
            raise InputError(f"hash_bits must be from 1 to 64, not {self.hash_bits}")

    def chunks(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into an array of content-defined chunks."""
        n_skip = self.min_bytes - self.boundary_bits
        n_search = self.max_bytes - self.min_bytes
        boundary = "".join(_random_byte_class(bit) for bit in range(self.boundary_bits))
        pattern = (
            f"(?s).{{{n_skip}}}.{{0,{n_search}}}?{boundary}|.{{1,{self.max_bytes}}}"
        )
        latin1_text = F.decode(text.cast("binary"), _BYTES_AS_TEXT)
        matches = F.regexp_extract_all(latin1_text, F.lit(pattern), 0)
        return F.transform(matches, lambda chunk: F.encode(chunk, _BYTES_AS_TEXT))

    def hash(self, chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - self.hash_bits)


def exact_duplicate_groups(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Returns each row's ``doc_id``, the ``keep_id`` of its group's retained row, ``group_size``,
    ``kept``, the ``text_sha256`` of the text without whitespace, and ``n_chunks``.

    The row with the most code points is kept, with ties broken by smallest ID, nulls last. Null,
    empty and blank texts form one group. Duplicate rows are all counted, and exactly one row per
    group is kept. Texts may have any length. Other columns are ignored. Empty input produces empty
    output.
    """
    return _compute_dedup_decisions(docs, chunking).drop("doc")


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` keeps, with all their columns."""
    return filter_kept_documents(docs, _compute_dedup_decisions(docs, chunking))


@self_cleaning
def _compute_dedup_decisions(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    recipes = _build_chunk_recipes(texts, chunking)
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("size"), F.min("claim").alias("best")
    )
    # Materialize the groups so AQE can split join partitions skewed by a heavily duplicated recipe.
    joined = recipes.join(materialize(groups.filter("size > 1")), "recipe", "left")
    return joined.withColumn("best", F.coalesce("best", "claim")).selectExpr(
        "claim.doc AS doc",
        "claim.doc.doc_id AS doc_id",
        "best.doc.doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "claim.row_id = best.row_id AS kept",
        "text_sha256",
        "size(recipe) AS n_chunks",
    )


def _build_chunk_recipes(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Build each row's ``recipe`` and its sort key, ``claim``. The lowest key in a group is kept.

    A chunk ID consists of the chunk's hash and its *variant*, its index among the distinct chunks
    with that hash. Equal recipes therefore imply equal texts, even when hashes collide.
    """
    sort_key = "struct(-length(text) AS shortness, doc, monotonically_increasing_id() AS row_id)"
    hashed = materialize(
        texts.select(
            F.expr(sort_key).alias("claim"), _remove_whitespace().alias("text")
        ).select(
            "claim",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunking.chunks(F.col("text")), chunking.hash).alias("hashes"),
        )
    ).withColumn("doc", F.col("claim.doc"))
    variants = _variants(_find_candidate_chunks(texts, hashed, chunking))
    chunk_id = "struct(hash AS hash, coalesce(try_element_at(variants, position), 0) AS variant)"
    return hashed.join(variants, "doc", "left").selectExpr(
        "claim",
        "text_sha256",
        f"transform(hashes, (hash, position) -> {chunk_id}) AS recipe",
    )


def _find_candidate_chunks(
    texts: DataFrame, hashed: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return every ``chunk`` with a repeated ``hash``, along with its ``doc`` and ``position``.

    The result may include Bloom filter false positives. A hash that occurs once cannot collide, so
    texts with only unique hashes do not need to be chunked again.
    """
    doc_hashes = hashed.select("doc", F.explode("hashes").alias("hash"))
    dup_hashes = materialize(
        doc_hashes.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidate_docs = materialize(
        bloom_prefilter(doc_hashes, dup_hashes, "hash").select("doc").distinct()
    )
    chunks = F.posexplode(chunking.chunks(_remove_whitespace())).alias(
        "position", "chunk"
    )
    exploded = bloom_prefilter(texts, candidate_docs, "doc").select("doc", chunks)
    return bloom_prefilter(
        exploded.withColumn("hash", chunking.hash(F.col("chunk"))), dup_hashes, "hash"
    )


def _variants(placed: DataFrame) -> DataFrame:
    """Materialize ``variants``, a map of position to nonzero variant, for each affected ``doc``."""
    dictionary = (
        placed.groupBy("hash")
        .agg(F.array_sort(F.collect_set("chunk")).alias("different"))
        .select("hash", F.posexplode("different").alias("variant", "chunk"))
    )
    # If there are no collisions, Spark eliminates the join and skips its scan of the texts.
    collisions = materialize(dictionary.filter("variant > 0"))
    return materialize(
        lookup_join(placed, collisions, ["hash", "chunk"])
        .groupBy("doc")
        .agg(
            F.expr(
                "map_from_entries(collect_set(struct(position, variant))) AS variants"
            )
        )
    )


def _remove_whitespace() -> Column:
    return reduce(F.replace, map(F.lit, WHITE_SPACE), F.col("text"))


def _random_byte_class(seed: int) -> str:
    """Build a pseudo-random regex character class. A sequence of these tests rolling hash bits."""
    members = (
        byte for byte in range(256) if sha256(bytes([seed, byte])).digest()[0] & 1
    )
    return "[" + "".join(f"\\x{byte:02x}" for byte in members) + "]"
