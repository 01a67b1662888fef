"""Upsert by key for tables that do not support MERGE."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from erario.operators.joins import NO_HOT_KEYS, HotKeys, hot_keys, lookup
from erario.runtime import materialize


class MergeResult(NamedTuple):
    """The merged ``rows`` and the metadata needed to look up each row's merge action later."""

    rows: DataFrame
    key: Sequence[str]
    actions: DataFrame
    hot: HotKeys

    def explained(self, merged_df: DataFrame) -> DataFrame:
        """Add an ``action`` column (``updated``, ``inserted`` or ``kept``) to a stored copy of the merged rows."""
        return lookup(
            merged_df, self.actions, self.key, nulls_match=True, hot=self.hot
        ).fillna({"action": "kept"})


def upsert(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> MergeResult:
    """Upsert ``source_df`` into ``target_df`` using null-safe key equality.

    ``source_df`` must have one row per key, which replaces all target rows with that key.
    Matching keys are computed once, using only the key columns.
    """
    skewed_keys = hot_keys(target_df, key)
    matched_keys = lookup(
        target_df.select(*key),
        source_df.select(*key),
        key,
        "left_semi",
        nulls_match=True,
        hot=skewed_keys,
    )
    matched_keys = materialize(matched_keys.distinct(), "matching-keys")
    unchanged_df = lookup(
        target_df, matched_keys, key, "left_anti", nulls_match=True, hot=skewed_keys
    )
    updated_keys = matched_keys.withColumn("action", lit("updated"))
    actions = lookup(
        source_df.select(*key), updated_keys, key, nulls_match=True, hot=NO_HOT_KEYS
    )
    return MergeResult(
        unchanged_df.unionByName(source_df),
        key,
        actions.fillna({"action": "inserted"}),
        skewed_keys,
    )
