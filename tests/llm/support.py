"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.runtime import session_settings

# Column names that the operators use internally.
CLASHING_COLUMNS = """row key chunk score line line_no line_hash dropped site digest node identity repeat
    part block ids segment count _salt fingerprint is_training messages n_words toxic""".split()

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and `source`, padding short rows with nulls."""
    return make_df(spark, rows, doc_id="int64", text="string", source="string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CLASHING_COLUMNS, "a.b c"])
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def without_broadcasts(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins to simulate large tables."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER_CASE)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `num_words` random placeholder words."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return document rows that cover edge cases.

    These include null, empty, blank, long and non-ASCII texts; null, non-unique and extreme IDs;
    and duplicate rows.
    """
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "Ünï cödé 字 😀\x00 İ\r\nx",
        random_text(77, 60_000),
    ]
    duplicate_text = random_text(78, 30)
    return [
        *enumerate(texts, first_id),
        *[(first_id + 50, duplicate_text)] * 2,
        (first_id + 50, random_text(79, 30)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), random_text(80, 20)),
    ]
