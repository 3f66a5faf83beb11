"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "turn",
    "slice",
    "earlier",
    "block",
    "content",
    "digest",
    "node",
    "words",
    "text_hash",
    "a.b",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu va wen zor é ß".split()
_FUNCTION_WORDS = "the of and to in is that for with".split()


def table(spark: SparkSession, schema: pa.Schema, rows) -> DataFrame:
    """Create a DataFrame from tuples in schema order, filling missing trailing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*COLLIDING_COLUMNS, *extra_columns))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudowords mixed with English function words."""
    words = []
    for _ in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 1, 1, 1])[0])
    return "".join(words).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly delete, duplicate or replace words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [words[index]] * 2, [f"x{rng.randrange(1000)}"]]
        )
    return " ".join(words)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_sample_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        tuple(row.values())
        for row in query_duckdb(
            data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    ]
