"""Shared helpers for corpus operators: materialization, size-bounded Arrow batches and skew-safe grouping.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Lower ids are treated as earlier.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.operators.joins import hot_keys_from_counts, lookup
from erario.runtime import materialize, ship_package
from erario.session import temporarily

# Approximate amount of text a Python task processes at a time, sized to keep its arrays in the CPU cache.
SLICE_BYTES = 512 << 10

# Composite document key. The version distinguishes rows with the same id but different text.
DOCUMENT_KEY = ("doc_id", "version")

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    with temporarily(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``version`` for rows with a non-null id."""
    return (
        select_texts(docs)
        .where(col("doc_id").isNotNull())
        .withColumn("version", F.hash("text"))
    )


def broadcast_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by ``doc_id`` hash for a broadcast join. Input ids must be unique."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(1, df.count())))
    # Pre-filter so the single task that applies the limit does not receive every row.
    return broadcast(
        df.where(hash_bucket < 2 * limit).orderBy(hash_bucket, "doc_id").limit(limit)
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``annotations_df``, which has one row per ``DOCUMENT_KEY``, as a uniquely named struct column."""
    struct_name = f"marks_{uuid4().hex}"
    annotation = col(struct_name)
    join_condition = (annotation["doc_id"] == col("doc_id")) & (
        annotation["version"] == F.hash("text")
    )
    return (
        docs.join(
            annotations_df.select(struct("*").alias(struct_name)),
            join_condition,
            "left",
        ),
        annotation,
    )


def with_struct_fields(
    df: DataFrame, columns: Sequence[str], struct_col: Column
) -> DataFrame:
    """Select ``columns`` and flatten ``struct_col`` into top-level columns, replacing any with the same name.

    ``struct_col`` is evaluated once per row: Spark does not push later filters or projections into a generator.
    """
    struct_name = f"result_{uuid4().hex}"
    quoted_columns = ("`" + column.replace("`", "``") + "`" for column in columns)
    df = df.select(*quoted_columns, explode(array(struct_col)).alias(struct_name))
    return df.withColumns(
        {
            field: col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], dict | list],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices holding about ``size`` bytes in ``column``. Rows are never split.

    ``func`` returns either a dict of columns or a list of row tuples.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
                // size
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                result = func(batch[start:end])
                if isinstance(result, dict):
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)
                elif result:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(result, pa.struct(arrow_schema))
                    )

    return df.mapInArrow(process_partition, schema)


def find_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, joined with the per-key ``aggregates``.

    Unlike a window function, this never forces a key's rows into one partition: they are aggregated before the
    shuffle, and the counts identify hot keys for the join to split. ``df`` is read twice, so it should be materialized.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    duplicate_keys_df = store(
        df.groupBy(*key).agg(count("*").alias("_rows"), *agg_exprs).where("_rows > 1"),
        "shared-keys",
    )
    hot_keys = hot_keys_from_counts(duplicate_keys_df, key, "_rows")
    return lookup(df, duplicate_keys_df.drop("_rows"), key, "inner", hot=hot_keys)
