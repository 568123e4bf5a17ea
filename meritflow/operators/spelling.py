"""Find each text's highest-weight match within two edits, exactly and without comparing all pairs.

A target of length ``n`` has ``2n + 1`` edit *sites*: its characters and the gaps around them. The
sites are divided into *cells*. Two edits affect at most two cells, so a text within two edits
equals the target outside those two masked cells, or *holes*. Each text therefore generates a
*probe* for every pair of holes and every length difference (-1, 0 or +1) between each hole and the
target's. The text outside the holes is the blocking key, and probes that share it form a *block*.

Small blocks are compared pairwise. Names with a long common substring, such as "Central College",
produce oversized blocks, in which each probe is compared only with the highest-weight target.
Unresolved probes retry with half the cell width, making the blocking key more selective. Once each
cell is a single site, every target in a block matches, and the highest-weight one is selected.

Materialized probes store only the text id. Texts are joined back only for distinct candidate pairs
and for probes that are retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritflow.operators.joins import lookup_join, measure_table_bytes
from meritflow.operators.skew import repartition_for_fanout
from meritflow.storage.scratch import materialize

MAX_EDITS = 2

# Blocks with more probes than this are treated as oversized.
MAX_BLOCK_PROBES = 128

# Initial fan-out: ten pairs from four cells, times three lengths for each of the two holes.
_PROBES_PER_TEXT = 90

_BLOCK_KEY = ("block", "exact_block")
_PROBE_COLUMNS = (
    "id",
    "weight",
    "size",
    "width",
    "hole1",
    "hole2",
    "growth1",
    "growth2",
    "seeking",
)
_PAIR_KEY = ["id", "match_id"]
_IS_TARGET = "growth1 = 0 AND growth2 = 0"


def find_best_fuzzy_matches(
    texts: DataFrame, max_block_probes: int = MAX_BLOCK_PROBES
) -> DataFrame:
    """For distinct ``text`` values with a ``weight``, add the best ``match`` and its ``distance``.

    Matches are ranked by highest weight, then smallest distance, then code point order. A text
    matches itself at distance 0, so only texts with strictly higher weight need to be considered.
    Null texts are dropped.
    """
    # Assign ids in text order so that they can replace the text as a tiebreaker.
    non_null = materialize(texts.select("text", "weight")).filter("text IS NOT NULL")
    texts = materialize(
        non_null.orderBy("text").withColumn("id", F.monotonically_increasing_id())
    )
    texts_bytes = measure_table_bytes(texts)
    scored_dfs = [
        texts.selectExpr(
            "id", "id AS match_id", "weight AS match_weight", "0 AS distance"
        )
    ]
    probes = _initial_probes(repartition_for_fanout(texts, _PROBES_PER_TEXT, "id"))
    while True:
        keyed = materialize(_with_block_key(probes))
        oversized = materialize(_find_oversized_blocks(keyed, max_block_probes))
        blocks_bytes = measure_table_bytes(oversized)
        pairs = _pairs_within_blocks(
            lookup_join(keyed, oversized, _BLOCK_KEY, "anti", known_bytes=blocks_bytes)
        )
        top_pairs = lookup_join(keyed, oversized, _BLOCK_KEY, known_bytes=blocks_bytes)
        scored_dfs.append(
            materialize(
                _compute_edit_distances(
                    pairs.unionByName(top_pairs), texts, texts_bytes
                )
            )
        )
        if not blocks_bytes:
            break
        distances = scored_dfs[-1].drop("match_weight")
        active = _filter_active_probes(
            materialize(top_pairs.join(distances, _PAIR_KEY, "left")), blocks_bytes
        )
        # Group the probes by id so that each text is joined only once.
        grouped = active.groupBy("id").agg(
            F.collect_list(F.struct(*_PROBE_COLUMNS[2:])).alias("probes")
        )
        probes = _halve_cells(
            texts.join(grouped, "id").select(*texts.columns, F.inline("probes"))
        )

    best_matches = (
        reduce(DataFrame.unionByName, scored_dfs)
        .filter("distance >= 0")
        .groupBy("id")
        .agg(F.expr("min((-match_weight, distance, match_id)) AS best"))
        .select("id", "best.match_id", "best.distance")
    )
    matched_texts = _with_texts(materialize(best_matches), texts, texts_bytes)
    return matched_texts.select("text", "weight", "match", "distance")


def _initial_probes(texts: DataFrame) -> DataFrame:
    """Generate probes for three or four cells, whose ``width`` in edit sites is a power of two."""
    return (
        texts.selectExpr("*", "true AS seeking", "explode(array(-1, 0, 1)) AS growth1")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS growth2")
        .selectExpr("*", "length(text) - growth1 - growth2 AS size")
        .filter("size >= 0")
        .selectExpr(
            "*", "shiftleft(1, greatest(length(bin(2 * size)) - 2, 0)) AS width"
        )
        .selectExpr("*", "explode(sequence(0, int(2 * size / width))) AS hole2")
        .selectExpr("*", "explode(sequence(0, hole2)) AS hole1")
    )


def _with_block_key(probes: DataFrame) -> DataFrame:
    def offset_expr(cell: str) -> str:
        return f"least(shiftright(({cell}) * width, 1), size)"

    hole1_end = offset_expr("hole1 + 1")
    prefix = f"left(text, {offset_expr('hole1')})"
    middle = f"substring(text, {hole1_end} + growth1 + 1, {offset_expr('hole2')} - {hole1_end})"
    suffix = f"right(text, size - {offset_expr('hole2 + 1')})"
    key_expr = (
        f"concat_ws(' ', size, width, hole1, hole2, {prefix}, {middle}, {suffix})"
    )
    # An xxhash64 collision only merges two blocks, which is harmless as long as probes can still
    # be retried.
    return probes.selectExpr(*_PROBE_COLUMNS, f"{key_expr} AS outside").selectExpr(
        *_PROBE_COLUMNS,
        "xxhash64(outside) AS block",
        "if(width = 1, sha2(outside, 256), '') AS exact_block",
    )


def _find_oversized_blocks(probes: DataFrame, max_block_probes: int) -> DataFrame:
    """Return the oversized blocks, each with its highest-weight target, if any."""
    return (
        probes.groupBy(*_BLOCK_KEY)
        .agg(
            F.expr("count(1) AS probes"),
            F.expr(
                f"min((-weight AS lightness, id)) FILTER (WHERE {_IS_TARGET}) AS best"
            ),
        )
        .filter(F.col("probes") > max_block_probes)
        .selectExpr(
            *_BLOCK_KEY, "best.id AS match_id", "-best.lightness AS match_weight"
        )
    )


def _pairs_within_blocks(probes: DataFrame) -> DataFrame:
    targets = probes.filter(_IS_TARGET).selectExpr(
        *_BLOCK_KEY, "id match_id", "weight match_weight"
    )
    return probes.join(targets, list(_BLOCK_KEY))


def _compute_edit_distances(
    pairs: DataFrame, texts: DataFrame, texts_bytes: int
) -> DataFrame:
    """Return distinct candidate pairs with their edit ``distance``, or -1 above ``MAX_EDITS``."""
    candidates = pairs.filter("seeking AND match_weight > weight").select(
        *_PAIR_KEY, "match_weight"
    )
    return _with_texts(
        materialize(candidates.distinct()), texts, texts_bytes
    ).selectExpr(
        *candidates.columns, f"levenshtein(text, match, {MAX_EDITS}) AS distance"
    )


def _with_texts(pairs: DataFrame, texts: DataFrame, texts_bytes: int) -> DataFrame:
    """Add ``text`` and ``weight`` for each ``id``, and ``match`` for each ``match_id``."""
    match_texts = texts.selectExpr("id AS match_id", "text AS match")
    joined = lookup_join(pairs, match_texts, ["match_id"], known_bytes=texts_bytes)
    return lookup_join(joined, texts, ["id"], known_bytes=texts_bytes)


def _filter_active_probes(scored_probes: DataFrame, blocks_bytes: int) -> DataFrame:
    """Keep unresolved (``seeking``) probes and the higher-weight targets in their blocks.

    A probe is unresolved if it did not match the highest-weight target, or if it represents a
    single edit but matched at distance 2, since an equal-weight target at distance 1 would win.
    """
    single_edit = "hole1 = hole2 AND growth2 = 0"
    unresolved = (
        f"width > 1 AND (distance < 0 OR distance = {MAX_EDITS} AND {single_edit})"
    )
    probes = scored_probes.withColumn(
        "seeking", F.expr(f"(seeking AND {unresolved}) IS TRUE")
    )
    active_blocks = (
        probes.filter("seeking")
        .groupBy(*_BLOCK_KEY)
        .agg(F.expr("min(weight) AS lightest"))
    )
    return lookup_join(
        probes, active_blocks, _BLOCK_KEY, known_bytes=blocks_bytes
    ).filter(f"seeking OR {_IS_TARGET} AND weight > lightest")


def _halve_cells(probes: DataFrame) -> DataFrame:
    return (
        probes.withColumn("width", F.expr("shiftright(width, 1)"))
        .withColumn("hole1", F.expr("explode(array(2 * hole1, 2 * hole1 + 1))"))
        .withColumn("hole2", F.expr("explode(array(2 * hole2, 2 * hole2 + 1))"))
        .filter("hole1 <= hole2 AND hole2 * width <= 2 * size")
    )
