"""An exact self-join on strings at edit distance 1, without comparing all pairs.

Two strings differ by a substitution if deleting the same position makes them equal, and by an insertion
if a deletion turns one into the other. So every string is keyed by its own hash and by the hashes of its
single-deletion variants, and only strings that share one of these blocking keys are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    overlay,
    posexplode_outer,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from erario.runtime import materialize

# Strings are hashed in chunks of this many code points, so a deletion rehashes one chunk instead of the whole string.
CHUNK = 64


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return the pairs of rows, as structs ``a`` and ``b``, whose ``column`` values differ by one code point.

    Values must be distinct; nulls and empty strings are ignored. ``a`` holds the value that sorts first.
    """
    row_struct = struct(*df.columns)
    df = materialize(
        df.withColumn("id", monotonically_increasing_id()), "texts"
    ).filter(col(column) != "")
    pairs = _candidate_pairs(_deletion_keys(df, column))
    for side in "ab":
        pairs = pairs.join(
            df.select(col("id").alias(f"id_{side}"), row_struct.alias(side)),
            f"id_{side}",
        )

    a, b = col("a"), col("b")
    is_match = _delete_char_at(a[column], col("deleted_a")) == _delete_char_at(
        b[column], col("deleted_b")
    )
    is_ordered = a[column] < b[column]
    return (
        pairs.filter(is_match)
        .select(
            when(is_ordered, a).otherwise(b).alias("a"),
            when(is_ordered, b).otherwise(a).alias("b"),
        )
        .distinct()
    )


def _candidate_pairs(keys: DataFrame) -> DataFrame:
    """Return the pairs of ids that share a blocking key, with the position deleted on each side."""
    # Only strings within one insertion of the same string share a key, which bounds the window partition size.
    keys = keys.withColumn("sharers", count("*").over(Window.partitionBy("key")))
    shared_keys = materialize(keys.filter(col("sharers") > 1), "shared-keys")
    deletions = shared_keys.filter(col("position") > 0)
    originals = shared_keys.filter(col("position") == 0)

    def alias_side(side: str, df: DataFrame) -> DataFrame:
        return df.select(
            "key",
            col("id").alias(f"id_{side}"),
            col("position").alias(f"deleted_{side}"),
        )

    substitutions = (
        alias_side("a", deletions)
        .join(alias_side("b", deletions), "key")
        .filter("deleted_a = deleted_b AND id_a < id_b")
    )
    insertions = alias_side("a", deletions).join(alias_side("b", originals), "key")
    return substitutions.union(insertions)


def _deletion_keys(df: DataFrame, column: str) -> DataFrame:
    """Compute a ``key`` per string and deleted ``position`` (0 for no deletion) as the XOR of the chunk hashes."""
    # A window is a chunk plus the next code point, which shifts into the chunk after a deletion.
    starts = sequence(lit(1), length(column), lit(CHUNK))
    windows = transform(starts, lambda start: substring(column, start, CHUNK + 1))

    def hash_chunks(start: int) -> Column:
        return transform(
            "windows",
            lambda window, index: _chunk_hash(substring(window, start, CHUNK), index),
        )

    hashed = df.select("id", windows.alias("windows"))
    hashed = hashed.withColumns(
        {"in_place": hash_chunks(1), "moved_up": hash_chunks(2)}
    )

    chunk_index = col("number")
    window = col("window")
    offset = col("offset")
    other_hashes = concat(
        F.slice("in_place", 1, chunk_index),
        F.slice("moved_up", chunk_index + 2, size("moved_up")),
    )
    deletions = (
        hashed.select(
            "id",
            "in_place",
            "moved_up",
            posexplode_outer("windows").alias("number", "window"),
        )
        .select("id", chunk_index, window, _xor(other_hashes).alias("others"))
        .withColumn(
            "offset", explode(sequence(lit(1), least(length(window), lit(CHUNK))))
        )
        .select(
            "id",
            (chunk_index * CHUNK + offset).alias("position"),
            col("others")
            .bitwiseXOR(_chunk_hash(_delete_char_at(window, offset), chunk_index))
            .alias("key"),
        )
    )
    return deletions.union(hashed.select("id", lit(0), _xor(col("in_place"))))


def _delete_char_at(text: Column, position: Column) -> Column:
    """Remove the code point at the 1-based ``position`` from ``text``; position 0 deletes nothing."""
    return when(position > 0, overlay(text, lit(""), position, 1)).otherwise(text)


def _chunk_hash(chunk: Column, chunk_index: Column) -> Column:
    return when(chunk == "", 0).otherwise(xxhash64(chunk_index, chunk))


def _xor(hashes: Column) -> Column:
    return aggregate(hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))
