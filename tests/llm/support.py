"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re

import pyarrow as pa
from tokenizers import Tokenizer

from gatetally.llm.packing import DEFAULT_TOKENIZER

# Names that the operators use for their own intermediate and result columns.
CLASHING_NAMES = (
    "doc",
    "key",
    "line",
    "block",
    "score",
    "rank",
    "count",
    "n_words",
    "removed",
    "odd.name",
)


def documents(spark, rows, partitions: int = 2):
    """Create a ``(doc_id, text)`` DataFrame. Plain texts are assigned sequential ids starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return table(spark, rows, partitions, doc_id=pa.int64(), text=pa.string())


def table(spark, rows, partitions: int = 2, **column_types):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_NAMES])


def words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def load_reference_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
