"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key serial digest kept score label ids piece start node root segment term pieces "
    "host path rule verdict has payload content original winner_id _tasks _salt spelling"
).split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "Été à  Zürich,\r\n東京 😀 end here"),
    (6, generate_text("repeated", 30)),
    (6, generate_text("repeated", 30)),
    (7, generate_text("first under one id", 30)),
    (7, generate_text("second under one id", 30)),
    (None, generate_text("repeated", 30)),
    (None, generate_text("nameless", 30)),
    (-8, LONG_TEXT),
    (2**63 - 1, LONG_TEXT + " tail"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def assert_matches_corpus_sql(actual_df: DataFrame, source_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        path = f"{source_dir}/{name}.parquet"
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [path])
    assert_same_rows(actual_df, connection.sql(sql).to_arrow_table())
