"""Queries that run each corpus operator with production settings over a full table in a folder.

These are audit reports, so any text or token ids an operator produces are returned as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.llm.collocations import mine_collocations
from meritflow.llm.exact import exact_duplicate_groups
from meritflow.llm.language import identify_languages, learn_frequencies
from meritflow.llm.licences import scan_licences
from meritflow.llm.packing import chunk_documents, pack_pieces
from meritflow.llm.piece_model import load_piece_model
from meritflow.llm.quality import evaluate_quality
from meritflow.llm.sentence_pieces import piece_round_trip
from meritflow.llm.sharding import HashRing, assign_shards
from meritflow.llm.simhash import near_duplicate_groups
from meritflow.llm.substrings import find_repeats
from meritflow.llm.tables import text_or_empty
from meritflow.llm.tokens import load_vocabulary, round_trip
from meritflow.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_content,
    train_url_model,
)

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
SHARDS = 16
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs = read_documents(spark, folder)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, learn_frequencies(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_trip_df = round_trip(
        read_documents(spark, folder), load_vocabulary(TOKENIZER_FILE)
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate document quality. ``base_failed`` flags word count or 8-gram word violations."""
    return evaluate_quality(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "dup_8gram_words AS n_repeat_words",
        "arrays_overlap(broken_rules, array('min_words', 'dup_8gram_words')) AS base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate spans of 200+ bytes, and hash the remainder."""
    return find_repeats(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(rest) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(rest, 256) AS kept_sha256",
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard documents with the ``rows`` balancing policy, so row counts differ by at most one.

    With bounded-load hashing, a row's shard depends on the other rows, so ``grown_shard`` is null.
    """
    doc_sizes = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, HashRing(SHARDS)).selectExpr(
        *doc_sizes.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    docs = read_documents(spark, folder)
    vocabulary = load_vocabulary(TOKENIZER_FILE)
    pieces = chunk_documents(docs, vocabulary, end_id=END_OF_DOCUMENT)
    return pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's full-text licence match and the licences declared in its lines."""
    return scan_licences(read_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_duplicate_groups(read_documents(spark, folder)).drop("n_chunks")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using URL rules or a tree model trained to flag low-quality URLs."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return classify_urls(pages, URL_RULES, train_url_model(label_by_content(pages)))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank collocations by language. ``a``, ``l`` and ``r`` are phrase, left and right counts."""
    return mine_collocations(read_documents(spark, folder)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document with an EOS token, returning digests of its ids and decoded text."""
    docs = read_documents(spark, folder)
    model = load_piece_model(PIECE_MODEL_FILE)
    return piece_round_trip(docs, model, add_end=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
