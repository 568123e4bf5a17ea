"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory.
All stages except the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meritflow.llm.exact import drop_exact_duplicates
from meritflow.llm.packing import chunk_documents, pack_pieces
from meritflow.llm.quality import drop_low_quality
from meritflow.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE, read_documents
from meritflow.llm.simhash import SimHashConfig, drop_near_duplicates
from meritflow.llm.substrings import RepeatConfig, remove_repeats
from meritflow.llm.tokens import load_vocabulary
from meritflow.session import build_session
from meritflow.storage.files import write_and_read
from meritflow.storage.scratch import resolve_output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or repetitive.

    Null and empty texts count as too short. Each row is evaluated independently on its full text,
    so duplicate rows are either all kept or all dropped. Other columns, including their nulls, pass
    through unchanged. Empty input produces empty output.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Duplicate rows collapse
    to one. Null and empty texts are treated as equal, and long texts are compared in full. Other
    columns pass through unchanged. Empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, and duplicate rows collapse to one. Null and empty texts form one cluster,
    and long texts are not truncated. Other columns pass through unchanged. Empty input produces
    empty output.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and recompute ``n_chars``.

    Texts are searched in full regardless of length. Rows whose text is removed entirely are
    dropped, including duplicate rows of at least 200 bytes. Null and empty texts, null ids and
    other columns pass through unchanged. Empty input produces empty output.
    """
    return remove_repeats(docs, RepeatConfig(min_length=200), length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with token ids and a checksum, into sequences.

    A null or empty text yields only the end-of-document token, and long texts are split into
    multiple chunks. Duplicate rows get distinct positions, and null document ids stay null. Other
    columns are ignored. Empty input produces empty output.
    """
    chunks = chunk_documents(
        docs, load_vocabulary(TOKENIZER_FILE), end_id=END_OF_DOCUMENT
    )
    return pack_pieces(chunks).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``, and return the last one's rows.

    Each stage is written to a new Parquet table ``<output>/<stage>`` and read again by the next, so
    a lost executor never costs more than part of one stage. Without ``output``, a new folder in
    ``spark.checkpoint.dir`` is used.
    """
    output_dir = resolve_output_folder(spark, output)
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = write_and_read(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a text corpus."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
