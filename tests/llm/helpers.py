"""Small synthetic corpora and simple reference implementations for testing the operators."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "score",
    "label",
    "removed",
    "bucket",
    "component_id",
    "levels",
    "pos",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "Ünï 中文 😀\u00a0x\u2003 y\r\n",
    "a <|endoftext|>  b \n c,d.",
    "x" * 30_000,
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_MAP))


def random_text(rng: random.Random, length: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
