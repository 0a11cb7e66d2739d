"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    size Shard slot words copies count lot slice digest key target rejected_by carried_0 origin
    label score component start n_words kept a.b
""".split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\xa0break here\x1c\x85 nul\x00 \x00",
    "İstanbul STRAẞE 日本語のテキスト 🙂🙂 é",
    "x" * 100_000,
    "again " * 3000,
    generate_text("long", 60_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[str | None | dict]
) -> DataFrame:
    """Create a documents DataFrame from strings or dicts. `doc_id` defaults to the row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    table = pa.Table.from_pylist(
        [{"doc_id": n} | row for n, row in enumerate(records)], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add every column in `CONFLICTING_COLUMN_NAMES`, set to the literal 'extra'."""
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
