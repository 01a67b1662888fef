"""Build the Silver tables from the latest Bronze snapshots."""

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from erario.errors import MalformedSnapshotError, MissingDataError
from erario.functions.months import in_months
from erario.operators.merge import upsert
from erario.plans import cleaning
from erario.plans.quality import violated_rules
from erario.runtime import run_in_parallel, materialize
from erario.schema import EXPENSES, MEMBERS, MONTH_KEY, Month, get_latest_snapshots
from erario.sources import array_files
from erario.sources.bronze import Bronze
from erario.sources.lake import Lake
from erario.sources.tables import cluster_by_month, collect_months

log = logging.getLogger(__name__)

# Maximum number of malformed files listed in an error message.
MAX_REPORTED_FILES = 10


class RawMonths(NamedTuple):
    """Raw ``records`` for the ``accepted`` months, plus the months ``refused`` because of malformed files."""

    records: DataFrame
    accepted: list[Month]
    refused: list[Month]

    def require_all(self) -> None:
        """Raise if any month was rejected because of malformed files."""
        if self.refused:
            raise MalformedSnapshotError(
                f"refused for malformed files: {', '.join(map(str, self.refused))}"
            )


def latest_members(bronze: Bronze, lake: Lake) -> DataFrame:
    """Read the latest member snapshot. Raise if there is none or if it contains a malformed file."""
    snapshots = bronze.latest_members()
    if not snapshots:
        raise MissingDataError("no member snapshot")
    records_df, malformed_df = bronze.read_leniently(MEMBERS.name, snapshots)
    if malformed_df is not None:
        audit_table = lake.malformed_member_files
        audit_table.replace(malformed_df)
        if paths := [
            row.caminho
            for row in audit_table.read().orderBy("caminho").take(MAX_REPORTED_FILES)
        ]:
            raise MalformedSnapshotError(
                f"refused the members for {', '.join(paths)}; {audit_table.path} lists all such files"
            )
    return records_df


def latest_expenses(
    bronze: Bronze, lake: Lake, months: Iterable[Month] | None = None
) -> RawMonths:
    """Read the latest snapshot for each of ``months`` (all by default). Raise if a requested month has none."""
    snapshots = bronze.latest_expenses(months)
    return _reject_malformed_months(
        lake,
        *bronze.read_leniently(EXPENSES.name, snapshots),
        [snapshot.period for snapshot in snapshots],
    )


def build_members(bronze: Bronze, lake: Lake, loaded_at: datetime) -> None:
    """Overwrite the Silver members with the latest snapshot. Older snapshots are never merged or used as a fallback."""
    lake.members.replace(
        cleaning.clean(latest_members(bronze, lake), MEMBERS, loaded_at)
    )


def build_expenses(
    bronze: Bronze,
    lake: Lake,
    loaded_at: datetime,
    months: Iterable[Month] | None = None,
) -> list[Month]:
    """Overwrite Silver month partitions with their latest snapshots and return the months written.

    Defaults to all months that have a snapshot. An empty snapshot clears its month. A month with a malformed
    file keeps its existing Silver data and raises an error after the other months are written.
    """
    raw = latest_expenses(bronze, lake, months)
    write_expenses(raw, lake, loaded_at)
    raw.require_all()
    return raw.accepted


def write_expenses(
    raw: RawMonths,
    lake: Lake,
    loaded_at: datetime,
    order_by: Sequence[str] = ("posicao",),
) -> None:
    """Overwrite the Silver partitions of the accepted months with their cleaned records."""
    cleaned_df = cleaning.clean(raw.records, EXPENSES, loaded_at, order_by)
    lake.expenses.replace(cluster_by_month(cleaned_df, raw.accepted), raw.accepted)


def build_expenses_with_quarantine(
    bronze: Bronze,
    lake: Lake,
    loaded_at: datetime,
    months: Iterable[Month] | None = None,
) -> None:
    """Like :func:`build_expenses`, but write rows that violate the quality rules to the quarantine table instead."""
    raw = latest_expenses(bronze, lake, months)
    months = raw.accepted
    is_invalid = col("reasons") != ""
    df = (
        cleaning.parse_records(raw.records, EXPENSES).withColumn(
            "reasons", violated_rules()
        )
        # Keep the raw text only for invalid rows, since it would otherwise dominate the shuffle size.
        .withColumn("registro", when(is_invalid, col("registro")))
    )
    df = materialize(
        cluster_by_month(cleaning.deduplicate(df, EXPENSES), months), "judged-expenses"
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.expenses.replace(
            cleaning.add_load_timestamp(df.filter(~is_invalid), EXPENSES, loaded_at),
            months,
        ),
        lambda: lake.quarantine.replace(df.filter(is_invalid), months),
    )
    raw.require_all()


def merge_expenses(
    bronze: Bronze,
    lake: Lake,
    loaded_at: datetime,
    months: Iterable[Month] | None = None,
) -> DataFrame:
    """Upsert the latest snapshots into Silver, keeping expenses that are no longer in the source.

    Only months with source rows are rewritten, once each. A malformed file raises an error before the merge starts.
    Returns the full table with each row's ``action``.
    """
    raw = latest_expenses(bronze, lake, months)
    raw.require_all()
    source_df = materialize(
        cleaning.clean(raw.records, EXPENSES, loaded_at), "merge-source"
    )
    affected_months = collect_months(source_df)
    result = upsert(
        lake.expenses.read(affected_months), source_df, [*EXPENSES.key, *MONTH_KEY]
    )
    lake.expenses.update(cluster_by_month(result.rows, affected_months))
    unaffected_df = lake.expenses.read(
        set(lake.expenses.months()) - set(affected_months)
    )
    return unaffected_df.withColumn("action", lit("kept")).unionByName(
        result.explained(lake.expenses.read(affected_months))
    )


def import_archived_expenses(root: str, lake: Lake, loaded_at: datetime) -> None:
    """Like :func:`build_expenses`, but read JSON array files of any name and depth in snapshot folders under ``root``."""
    snapshot_key = [*MONTH_KEY, "dt_carga"]
    files_df = (
        array_files.list_archived_files(lake.spark, root)
        .withColumns(array_files.parse_snapshot_path())
        .dropna()
    )
    files_df = materialize(files_df, "archived-files")
    # Safe to broadcast, since there is only one row per month.
    latest_df = broadcast(
        files_df.groupBy(*MONTH_KEY).agg(F.max("dt_carga").alias("dt_carga"))
    )
    records_df = array_files.read_records(
        lake.spark, root, files_df.join(latest_df, snapshot_key, "left_semi")
    )
    records_df = materialize(records_df, "archived-records")
    raw = _reject_malformed_months(
        lake, records_df, records_df.filter("malformed"), collect_months(files_df)
    )
    write_expenses(raw, lake, loaded_at, array_files.RECORD_ORDER)
    raw.require_all()


def reconcile_row_counts(bronze: Bronze, lake: Lake) -> DataFrame:
    """Return the latest snapshot and Silver row counts, and their difference, for the members and each expense month."""
    members = lake.members.read().select(lit(MEMBERS.name).alias("entidade"))
    expenses = lake.expenses.read().select(
        lit(EXPENSES.name).alias("entidade"), *MONTH_KEY
    )
    silver_df = expenses.unionByName(members, allowMissingColumns=True).withColumn(
        "stored", lit(True)
    )
    rows_read = F.sum("records")
    rows_loaded = count("stored")
    return (
        bronze.record_counts(
            get_latest_snapshots(
                bronze.snapshots(MEMBERS.name) + bronze.snapshots(EXPENSES.name)
            )
        )
        .unionByName(silver_df, allowMissingColumns=True)
        .groupBy("entidade", *MONTH_KEY)
        .agg(
            F.max("dt_carga").alias("dt_carga"),
            rows_read.alias("rows_read"),
            (rows_read - rows_loaded).alias("rows_dropped"),
            rows_loaded.alias("rows_loaded"),
        )
        .filter(col("dt_carga").isNotNull())
    )


def _reject_malformed_months(
    lake: Lake,
    records_df: DataFrame,
    malformed_df: DataFrame | None,
    months: Collection[Month],
) -> RawMonths:
    """Reject each month that has a malformed file, and record those files in the lake's audit table."""
    if malformed_df is None:
        return RawMonths(records_df, sorted(months), [])
    lake.malformed_files.replace(malformed_df, months)
    rejected_months = collect_months(lake.malformed_files.read(months))
    for month in rejected_months:
        log.warning(
            "refused %s: its malformed files are listed in %s",
            month,
            lake.malformed_files.path,
        )
    accepted_months = sorted(set(months) - set(rejected_months))
    return RawMonths(
        records_df.filter(in_months(accepted_months)), accepted_months, rejected_months
    )
