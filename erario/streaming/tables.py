"""Row-level tables updated incrementally from streams of raw records.

These jobs are stateless. Records can arrive arbitrarily late, so streaming state could never expire; the stored
table takes its place. Batch writes are append-only, idempotent and independent of batch order.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from erario import storage
from erario.operators.dedup import keep_first
from erario.operators.joins import NO_HOT_KEYS, lookup
from erario.plans.cleaning import deduplicate, parse_records
from erario.runtime import materialize
from erario.schema import (
    DATE,
    EXPENSES,
    INTEGER,
    MEMBER_ID,
    MEMBERS,
    MONTH_KEY,
    MONTH_COLUMNS,
    NET_AMOUNT,
)
from erario.sources.tables import MonthlyTable, Table, cluster_by_month, collect_months
from erario.streaming.files import Schedule

# `posicao` is stored as a tiebreaker between an existing record and one from a later batch.
EXPENSE_COLUMNS = {
    **EXPENSES.columns,
    **MONTH_COLUMNS,
    "dt_carga": DATE,
    "posicao": INTEGER,
}
MEMBER_COLUMNS = {
    **MEMBERS.columns,
    "first_seen": DATE,
    "last_seen": DATE,
    "posicao": INTEGER,
}
FEED_COLUMNS = {
    **MONTH_COLUMNS,
    **dict.fromkeys(EXPENSES.key, INTEGER),
    "posicao": INTEGER,
    NET_AMOUNT: EXPENSES.columns[NET_AMOUNT],
}

# Below this size, merging on every read is cheaper than compacting the table.
SMALLEST_REWRITE_BYTES = 64 << 20


class MergingTable:
    """A merge-on-read table with size-based compaction.

    ``merge`` must return the same rows however its input was batched, previously merged or duplicated. The table
    is compacted whenever it doubles in size, so the amortized cost of a batch is linear in the batch size.
    """

    def __init__(self, backing_table: Table, merge: Callable[[DataFrame], DataFrame]):
        self.spark = backing_table.spark
        self.stored = backing_table
        self._merge = merge
        self._size_file = f"{backing_table.swap.versions}/merged-bytes"

    def read(self) -> DataFrame:
        """Return the merged view of the stored rows."""
        return self._merge(self.stored.read())

    def add(self, rows: DataFrame) -> None:
        """Append new rows. Existing rows are read only when compaction is due."""
        self.stored.append(self._grouped(self._merge(rows)))
        compacted_bytes = int(storage.read_text(self.spark, self._size_file) or 0)
        if self._bytes() > max(2 * compacted_bytes, SMALLEST_REWRITE_BYTES):
            self.stored.update(self._grouped(self.read()))
            storage.write_text(self.spark, self._size_file, str(self._bytes()))

    def _bytes(self) -> int:
        return storage.get_disk_usage(self.spark, self.stored.path)[1]

    def _grouped(self, rows: DataFrame) -> DataFrame:
        return (
            rows.hint("rebalance", *MONTH_KEY)
            if isinstance(self.stored, MonthlyTable)
            else rows
        )


def expense_table(spark: SparkSession, path: str) -> MergingTable:
    """Return a table of each month's latest snapshot, deduplicated to the last record per expense."""
    return MergingTable(MonthlyTable(spark, path, EXPENSE_COLUMNS), _current_expenses)


def member_table(spark: SparkSession, path: str) -> MergingTable:
    """Return a table of every member ever listed, with their latest record and first and last seen dates."""
    return MergingTable(Table(spark, path, MEMBER_COLUMNS), _current_members)


def maintain_expenses(
    records: DataFrame, table: MergingTable, schedule: Schedule
) -> StreamingQuery:
    """Stream raw expense records into an :func:`expense_table`."""
    return schedule.start(
        records,
        lambda batch, _: table.add(
            parse_records(batch, EXPENSES).select(*EXPENSE_COLUMNS)
        ),
    )


def maintain_members(
    records: DataFrame, table: MergingTable, schedule: Schedule
) -> StreamingQuery:
    """Stream raw member records into a :func:`member_table`."""

    def write_batch(batch: DataFrame, _: int) -> None:
        members_df = parse_records(batch, MEMBERS).filter(col(MEMBER_ID).isNotNull())
        table.add(
            members_df.withColumns(
                {"first_seen": col("dt_carga"), "last_seen": col("dt_carga")}
            )
        )

    return schedule.start(records, write_batch)


def announce_expenses(
    records: DataFrame, feed: MonthlyTable, schedule: Schedule
) -> StreamingQuery:
    """Append each expense key to the feed once, when it first arrives. Existing rows are never rewritten."""
    return schedule.start(records, partial(_append_new_expenses, feed))


def _current_expenses(rows: DataFrame) -> DataFrame:
    # Safe to broadcast: there is only one row per month.
    latest_loads_df = broadcast(
        rows.groupBy(*MONTH_KEY).agg(F.max("dt_carga").alias("dt_carga"))
    )
    return deduplicate(
        rows.join(latest_loads_df, latest_loads_df.columns, "left_semi"), EXPENSES
    ).select(*EXPENSE_COLUMNS)


def _current_members(rows: DataFrame) -> DataFrame:
    # Keep the record with the latest date, breaking ties by lowest position.
    priority = struct("last_seen", bitwise_not("posicao"))
    latest_record = max_by(
        struct(*MEMBERS.attributes, "last_seen", "posicao"), priority
    ).alias("newest")
    members_df = rows.groupBy(MEMBER_ID).agg(
        latest_record, F.min("first_seen").alias("first_seen")
    )
    return members_df.select(MEMBER_ID, "newest.*", "first_seen").select(
        *MEMBER_COLUMNS
    )


def _append_new_expenses(feed: MonthlyTable, batch: DataFrame, _: int) -> None:
    """Append expenses missing from the feed. Semi-joining it first avoids shuffling the feed for a small batch."""
    key_cols = [*EXPENSES.key, *MONTH_KEY]
    deduped_df = keep_first(
        parse_records(batch, EXPENSES, [*EXPENSES.key, NET_AMOUNT]).select(
            *FEED_COLUMNS
        ),
        key_cols,
        ["posicao"],
    )
    deduped_df = materialize(deduped_df, "arrived-keys")
    months = collect_months(deduped_df)
    join_on_key = partial(lookup, key=key_cols, nulls_match=True, hot=NO_HOT_KEYS)
    existing_keys_df = join_on_key(
        feed.read(months).select(*key_cols),
        deduped_df.select(*key_cols),
        how="left_semi",
    )
    feed.append(
        cluster_by_month(
            join_on_key(deduped_df, existing_keys_df, how="left_anti"), months
        )
    )
