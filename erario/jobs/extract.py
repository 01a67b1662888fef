"""Fetch members and expenses from the API and land them as Bronze snapshots."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, shiftleft, shiftright, when

from erario.errors import ExtractionAbortedError
from erario.functions import json_text
from erario.operators.joins import lookup
from erario.operators.ordered import add_row_numbers
from erario.plans.cleaning import parse_records
from erario.runtime import run_in_parallel, materialize, create_small_df
from erario.schema import (
    EXPENSES,
    INTEGER,
    MEMBER_ID,
    MEMBERS,
    MONTH_KEY,
    SNAPSHOT_COLUMNS,
    TEXT,
    Month,
    Snapshot,
)
from erario.sources import paging
from erario.sources.api import Api, expenses_endpoint, extract_member_id
from erario.sources.lake import Lake
from erario.sources.paging import SCAN_KEY

log = logging.getLogger(__name__)

# An expense's `posicao` packs its record position into these low bits and its member's list position above them.
# Records from a scan that completes later therefore sort correctly without renumbering the others.
RECORD_BITS = 32

SCAN_RESULT_COLUMNS = {
    "member_position": INTEGER,
    MEMBER_ID: INTEGER,
    "nome_deputado": TEXT,
    "failed": "boolean",
    "records": INTEGER,
}


class ExtractionResult(NamedTuple):
    """The ``snapshots`` that an extraction wrote, and the number of ``records`` in them."""

    snapshots: list[Snapshot]
    records: int


def fetch_order_columns() -> list[Column]:
    """Unpack an expense's ``posicao`` into 1-based ``member_position`` and ``record_position`` columns."""
    return [
        shiftright("posicao", RECORD_BITS).alias("member_position"),
        col("posicao").bitwiseAND((1 << RECORD_BITS) - 1).alias("record_position"),
    ]


def extract_members(api: Api, lake: Lake, load_date: date) -> Snapshot:
    """Land the member list as the snapshot for ``load_date``. Raises without writing if any page fails."""
    return _land_members(lake, fetch_members(api, lake.spark), load_date)


def extract_expenses(
    api: Api, lake: Lake, month: Month, load_date: date, member_limit: int = 0
) -> ExtractionResult:
    """Land the member list and the month's expenses for its first ``member_limit`` entries (0 means all).

    Raises without writing if the list cannot be fetched or a selected entry has no valid id.
    """
    members = fetch_members(api, lake.spark)
    scans = list_scans(members, month, member_limit)
    _, result = run_in_parallel(
        lake.spark,
        lambda: _land_members(lake, members, load_date),
        lambda: land_scans(api, lake, scans, [month], load_date),
    )
    return result


def fetch_members(api: Api, spark: SparkSession) -> DataFrame:
    """Fetch the member list, returning each entry's 1-based ``posicao`` and raw ``registro``."""
    attempts = api.member_list(spark)
    pages = materialize(paging.read_pages(attempts, api.paging), "member-pages")
    if failure := pages.filter("failed").first():
        raise ExtractionAbortedError(f"page {failure.pagina} of the member list failed")
    return paging.records(pages, attempts).select(
        col("record_position").alias("posicao"), "registro"
    )


def list_scans(members: DataFrame, month: Month, member_limit: int = 0) -> DataFrame:
    """Return one expense scan for each of the first ``member_limit`` entries in the member list (0 means all).

    Members listed twice are not deduplicated. An entry without a valid id aborts the extraction.
    """
    if member_limit < 0:
        raise ValueError("the member limit cannot be negative")
    if member_limit:
        members = members.filter(col("posicao") <= member_limit)
    entries = materialize(
        parse_records(members, MEMBERS, [MEMBER_ID, "nome_deputado"]).drop("registro"),
        "entries",
    )
    if invalid_entry := entries.filter(col(MEMBER_ID).isNull()).first():
        raise ExtractionAbortedError(
            f"entry {invalid_entry.posicao} of the member list has no readable id"
        )
    return entries.select(
        expenses_endpoint(MEMBER_ID).alias("endpoint"),
        *(
            lit(value).cast(INTEGER).alias(column)
            for column, value in zip(MONTH_KEY, month)
        ),
        col("posicao").alias("member_position"),
        MEMBER_ID,
        "nome_deputado",
    )


def get_scans_from_log(attempts: DataFrame) -> DataFrame:
    """Derive numbered scans from a request log, for landing recorded responses that have no member list."""
    scans = add_row_numbers(
        attempts.select(*SCAN_KEY).distinct(), SCAN_KEY, "member_position"
    )
    return materialize(
        scans.withColumn(MEMBER_ID, extract_member_id("endpoint")), "scans"
    )


def land_scans(
    api: Api,
    lake: Lake,
    scans: DataFrame,
    months: Sequence[Month],
    load_date: date,
    objects_only: bool = True,
) -> ExtractionResult:
    """Run ``scans`` (see :func:`list_scans`) and land one snapshot per month, even if it is empty.

    A failed scan adds no records and does not block the others. It is recorded in ``lake.failed_scans``, and its
    successful pages are saved for :func:`retry_failed_scans`. A record that is not a JSON object cannot store a
    member id, so it fails its scan. If ``objects_only`` is false, it is wrapped in an object instead.
    """
    attempts = api.expenses(scans)
    pages = materialize(
        paging.read_pages(attempts, api.paging, objects_only).filter("reached"),
        "expense-pages",
    )
    scans = scans.select(
        *SCAN_KEY, "member_position", MEMBER_ID, lit(load_date).alias("dt_carga")
    )
    pages = materialize(
        lookup(paging.with_failed_page(pages), scans, SCAN_KEY, "inner"), "member-pages"
    )
    is_complete = col("failed_page").isNull()
    is_before_failure = col("pagina") < col("failed_page")
    snapshots = [Snapshot(EXPENSES.name, *month, load_date) for month in months]

    def save_pages_for_retry() -> None:
        # Materialize first so the planner knows this side of the join is small and avoids shuffling response bodies.
        partial_scan_pages = materialize(
            pages.filter(is_before_failure).drop("member_position").distinct(),
            "held-pages",
        )
        lake.held_pages.replace(
            paging.with_responses(partial_scan_pages, attempts), months
        )

    (record_count, failure_count), *_ = run_in_parallel(
        lake.spark,
        pages.agg(F.sum(when(is_complete, col("records"))), count_if("failed")).first,
        lambda: lake.bronze.write(
            EXPENSES.name,
            snapshots,
            _to_bronze_records(pages.filter(is_complete), attempts),
        ),
        lambda: lake.failed_scans.replace(pages.filter("failed"), months),
        save_pages_for_retry,
    )
    if failure_count:
        log.warning(
            "%d member scan(s) failed and are listed in %s",
            failure_count,
            lake.failed_scans.path,
        )
    return ExtractionResult(snapshots, record_count or 0)


def retry_failed_scans(
    api: Api, lake: Lake, months: Sequence[Month], objects_only: bool = True
) -> DataFrame:
    """Resume each failed scan from its failed page and append the records of recovered scans to their snapshots.

    Scans that fail again remain in ``lake.failed_scans``. Returns one row per scan with its ``failed_page``,
    ``recovered`` flag and ``records`` count.
    """
    snapshots = lake.bronze.latest_expenses(months)
    snapshots_df = create_small_df(lake.spark, SNAPSHOT_COLUMNS, snapshots)
    failed_scans = lake.failed_scans.read(months).join(
        snapshots_df, [*MONTH_KEY, "dt_carga"], "left_semi"
    )
    scans = failed_scans.select(*SCAN_KEY, "failed_page").distinct()

    saved_pages = lookup(lake.held_pages.read(months), scans, SCAN_KEY, "left_semi")
    attempts = materialize(
        saved_pages.unionByName(api.resume(scans)), "resumed-attempts"
    )
    pages = materialize(
        paging.read_pages(attempts, api.paging, objects_only), "resumed-pages"
    )
    recovered_pages = lookup(
        paging.complete_pages(pages),
        failed_scans.drop("failed_page"),
        SCAN_KEY,
        "inner",
    )
    scan_summary = paging.summarise(pages, api.paging).select(
        *SCAN_KEY, (~col("failed")).alias("recovered"), "records"
    )
    retry_results, _ = run_in_parallel(
        lake.spark,
        lambda: materialize(
            lookup(failed_scans, scan_summary, SCAN_KEY, "inner"), "retries"
        ),
        lambda: lake.bronze.extend(
            EXPENSES.name, snapshots, _to_bronze_records(recovered_pages, attempts)
        ),
    )
    lake.failed_scans.replace(retry_results.filter(~col("recovered")), months)
    return retry_results.select(
        *SCAN_KEY, "failed_page", "recovered", "records"
    ).distinct()


def get_scan_results(lake: Lake, scans: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the ``failed`` flag and ``records`` count for each scan of a landed snapshot."""
    member_position, _ = fetch_order_columns()
    record_counts = (
        lake.bronze.read(EXPENSES.name, [snapshot])
        .groupBy(member_position)
        .agg(count("*").alias("records"))
    )
    failed_scans = lake.failed_scans.read([snapshot.period]).select(
        "member_position", lit(True).alias("failed")
    )
    results = scans.join(failed_scans, "member_position", "left").join(
        record_counts, "member_position", "left"
    )
    return results.fillna({"failed": False, "records": 0}).select(*SCAN_RESULT_COLUMNS)


def compute_scan_coverage(members: DataFrame, scans: DataFrame) -> DataFrame:
    """Count listed members by scan status, and scans of unlisted members, for each month in the ``scans`` summary.

    Failed scans do not abort a run, so use this to check whether a month's totals are complete.
    """
    listed_members = parse_records(members, MEMBERS, [MEMBER_ID]).filter(
        col(MEMBER_ID).isNotNull()
    )
    listed_members = listed_members.select(
        expenses_endpoint(MEMBER_ID).alias("endpoint"), lit(True).alias("listed")
    ).distinct()
    listed_members = materialize(listed_members, "listed-members")
    member_count = listed_members.count()
    is_listed = col("listed").isNotNull()
    is_failed = col("failed")
    return (
        scans.join(listed_members, "endpoint", "left")
        .groupBy(*MONTH_KEY)
        .agg(
            lit(member_count).cast(INTEGER).alias("listed_members"),
            count_if(is_listed & (col("records") > 0)).alias("with_expenses"),
            count_if(is_listed & ~is_failed & (col("records") == 0)).alias(
                "without_expenses"
            ),
            count_if(is_listed & is_failed).alias("failed"),
            (member_count - count_if(is_listed)).alias("not_scanned"),
            count_if(~is_listed).alias("unlisted_scans"),
        )
    )


def _land_members(lake: Lake, members: DataFrame, load_date: date) -> Snapshot:
    snapshot = Snapshot(MEMBERS.name, None, None, load_date)
    lake.bronze.write(
        MEMBERS.name, [snapshot], members.withColumn("dt_carga", lit(load_date))
    )
    return snapshot


def _to_bronze_records(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Convert pages to Bronze records, adding each page's member id to its records because the API omits it."""
    return paging.records(pages, attempts).select(
        (shiftleft("member_position", RECORD_BITS) + col("record_position")).alias(
            "posicao"
        ),
        *MONTH_KEY,
        "dt_carga",
        json_text.set_integer_field(
            col("registro"), "idDeputado", col(MEMBER_ID)
        ).alias("registro"),
    )
