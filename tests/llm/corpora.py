"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from phreatic.llm.tables import SCHEMAS
from phreatic.sources.tables import table_path
from tests.support import make_arrow_table, make_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "members salt rows chosen digest rank score leaks removed bucket hash host side start a.b".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words. Different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("bdfgklmnprstaeiouñé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(seed, count))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with multiple partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to ``df``, each with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def run_corpus_sql(folder: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL with the corpus tables as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
            )
        return connection.sql(sql).fetchall()
