"""Small corpora for tests. All text is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren tus sha dor vel ni pa zu ge thi bran ol wy é ñu ßa".split()

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = """
    doc DOC_ copy kept claim recipe chunk hash fingerprint spans start end place lot tie slice row
    piece arc position sector first measures guess lines digest licence n_words rest host path query
    rule verdict features label count node tree leaf root proof part owned phrase ids coded
    a.b a`b
""".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random text with about twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).rstrip()


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty, blank and very long text, ties and duplicate rows/IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (
            5,
            "no\u00a0break\u2003space \x1cfile 🎓 கமல ΟΔΟΣ İ e\u0301 #1 <b> 5% a|b \x00",
        ),
        (None, generate_text(1, 60)),
        (None, None),
        (6, generate_text(2, 70)),
        (6, generate_text(2, 70)),
        (7, generate_text(3, 70)),
        (7, generate_text(4, 70)),
        (-8, generate_text(5, 40)),
        (2**40, generate_text(5, 40)),
        (9, generate_text(6, 200_000)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra colliding columns, each set to its own name."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    extra_cols = (F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table).repartition(n_partitions).select("*", *extra_cols)
    )


def normalise_row_order(rows: Iterable) -> list[tuple]:
    """Return rows as sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def assert_preserves_columns(
    result_df: DataFrame, expected: Iterable[Document]
) -> None:
    """Assert the documents match and the extra :func:`create_documents_df` columns are intact."""
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    expected_rows = [(*document, *COLLIDING_COLUMN_NAMES) for document in expected]
    assert normalise_row_order(result_df.collect()) == normalise_row_order(
        expected_rows
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
