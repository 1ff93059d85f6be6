"""Test helpers for generating synthetic text and querying a supplied corpus with DuckDB."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.inputs import table_path

SYLLABLES = "ba ko mi nu re sa ti vo lu de fa gi".split()


def generate_words(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(seed, num_words, syllables))


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(range(len(texts)), "int64"),
                "text": pa.array(texts, "str"),
            }
        )
    )


def collect_sorted_values(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))
