"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.runtime import create_small_df

SYLLABLES = "ba ce di fo gu ha ki lo mé nu pa qui ra sö tu ve".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` tuples."""
    return create_small_df(spark, {id_column: "bigint", "text": "string"}, rows)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(lit(f"own {name}").alias(name) for name in [*column_names.split(), "a.b`c"]),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def edit_distance(a, b, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from ``a`` to ``b`` or, with ``anywhere``, to the closest substring of ``b``."""
    row = [0] * (len(b) + 1) if anywhere else list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return min(row) if anywhere else row[-1]
