"""Reconstruct the pages and records that a paginating client receives from a log of request attempts.

A *scan* reads the pages of one endpoint in order, starting at page 1. Each page uses its first successful
attempt: a status below 400 with a JSON object as the body. The scan ends at the first empty page and fails
if a page exhausts its attempts. A partially filled page does not end the scan.

Response bodies are validated map-side. Only one small row per attempt is shuffled to select the attempts
to use, and even a single very large scan is distributed across tasks.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    floor,
    forall,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from erario.functions import json_text
from erario.functions.binding import let
from erario.operators.dedup import top_n_per_key
from erario.operators.joins import NO_HOT_KEYS, lookup
from erario.operators.ordered import running_totals
from erario.runtime import repartition_small_input
from erario.schema import INTEGER, MONTH_COLUMNS, TEXT

# Columns that identify a scan. Scans of the member list have no month.
SCAN_COLUMNS = {"endpoint": TEXT, **MONTH_COLUMNS}
SCAN_KEY = tuple(SCAN_COLUMNS)
# Schema of a request attempt; `id_resposta` orders the attempts for each page.
ATTEMPT_COLUMNS = {
    "pagina": INTEGER,
    "id_resposta": INTEGER,
    "status_http": INTEGER,
    "corpo": TEXT,
}

RECORDS_FIELD = "dados"
MIN_ERROR_STATUS = 400
PAGES_PER_BUCKET = 10_000


@dataclass(frozen=True)
class PagingConfig:
    """Pagination settings: requested page size, maximum attempts per page and an optional page limit."""

    page_size: int = 100
    attempts: int = 3
    max_pages: int | None = None


def read_pages(
    attempts: DataFrame, config: PagingConfig, objects_only: bool = False
) -> DataFrame:
    """Aggregate request attempts into one row per page.

    ``reached`` indicates whether the scan reaches this page, and ``failed`` whether it fails there.
    ``id_resposta`` identifies the first successful attempt, ``requests`` is the number of attempts used and
    ``records`` is the page's record count. ``records_before`` counts the records on the scan's earlier pages.
    With ``objects_only``, a scan also fails at a page containing a record that is not a JSON object.
    """
    scan_key = _get_scan_key(attempts)
    page = col("pagina")
    validated_df = repartition_small_input(attempts).select(
        *scan_key, page, "id_resposta", inline(array(_validate_response()))
    )
    successful_attempt = when(col("records").isNotNull(), col("attempt"))
    is_usable = col("all_objects") if objects_only else lit(True)
    pages = (
        top_n_per_key(
            validated_df,
            [*scan_key, "pagina"],
            ["id_resposta"],
            config.attempts,
            "attempt",
        )
        .groupBy(*scan_key, page)
        .agg(
            min_by("id_resposta", successful_attempt).alias("id_resposta"),
            coalesce(min_by("records", successful_attempt), lit(0)).alias("records"),
            coalesce(F.min(successful_attempt), lit(config.attempts)).alias("requests"),
            coalesce(min_by(is_usable, successful_attempt), lit(False)).alias("usable"),
        )
    )

    continues_scan = (page >= 1) & (col("records") > 0) & col("usable")
    pages = running_totals(
        pages,
        {
            "pages": continues_scan.cast("int"),
            "records": when(continues_scan, col("records")),
        },
        order=[page],
        group=scan_key,
        bucket=floor(page / PAGES_PER_BUCKET),
    )
    is_reached = (page == col("pages_before") + 1) & _is_within_page_limit(page, config)
    return pages.select(
        *scan_key,
        page,
        is_reached.alias("reached"),
        (is_reached & ~col("usable")).alias("failed"),
        "id_resposta",
        "requests",
        "records",
        "records_before",
    )


def summarise(pages: DataFrame, config: PagingConfig) -> DataFrame:
    """Return one row per scan with its failure status, failed page, request count and delivered page and record counts."""
    is_reached = col("reached")
    scans_df = pages.groupBy(*_get_scan_key(pages)).agg(
        F.min(when(col("failed"), col("pagina"))).alias("failed_page"),
        F.sum(when(is_reached, col("requests")).otherwise(0)).alias("requests"),
        count_if(is_reached).alias("reached"),
        count_if(is_reached & (col("records") > 0)).alias("pages"),
        F.sum(when(is_reached, col("records")).otherwise(0)).alias("records"),
    )
    has_failed = col("failed_page").isNotNull()
    # A page missing from the log counts as a single request that returned no records.
    ended_on_unlogged_page = (col("reached") == col("pages")) & _is_within_page_limit(
        col("pages") + 1, config
    )
    return scans_df.select(
        *_get_scan_key(pages),
        has_failed.alias("failed"),
        "failed_page",
        (col("requests") + ended_on_unlogged_page.cast("int")).alias("requests"),
        *(
            when(has_failed, 0).otherwise(col(column)).alias(column)
            for column in ("pages", "records")
        ),
    )


def with_failed_page(pages: DataFrame) -> DataFrame:
    """Add each scan's ``failed_page`` to ``pages``. It is null if the scan did not fail."""
    scan_key = _get_scan_key(pages)
    return lookup(
        pages,
        pages.filter("failed").select(*scan_key, col("pagina").alias("failed_page")),
        scan_key,
    )


def complete_pages(pages: DataFrame) -> DataFrame:
    """Filter out all pages that belong to failed scans."""
    scan_key = _get_scan_key(pages)
    return lookup(
        pages, pages.filter("failed").select(*scan_key), scan_key, "left_anti"
    )


def with_responses(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join each reached, non-empty page to the status and body of its successful attempt.

    Response bodies are not shuffled if ``pages`` is small enough to broadcast.
    """
    # JSON compresses so well that, without the hint, Spark could underestimate the bodies' size and broadcast them.
    non_empty_pages_df = pages.filter(col("reached") & (col("records") > 0)).hint(
        "shuffle_hash"
    )
    return lookup(
        attempts,
        non_empty_pages_df,
        [*_get_scan_key(attempts), "pagina", "id_resposta"],
        "inner",
        hot=NO_HOT_KEYS,
    )


def records(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Explode ``pages`` into one row per record, adding its ``record_position`` in the scan and the raw ``registro``."""
    explode_expr = posexplode(_record_texts()).alias("index", "registro")
    exploded_df = with_responses(pages, repartition_small_input(attempts)).select(
        *pages.columns, explode_expr
    )
    return exploded_df.withColumn(
        "record_position", col("records_before") + col("index") + 1
    ).drop("index")


def _get_scan_key(df: DataFrame) -> list[str]:
    return [column for column in SCAN_KEY if column in df.columns]


def _is_within_page_limit(page: Column, config: PagingConfig) -> Column:
    return lit(True) if config.max_pages is None else page <= config.max_pages


@cache
def _record_texts() -> Column:
    return json_text.elements(col("corpo"), RECORDS_FIELD)


@cache
def _validate_response() -> Column:
    """Return a struct with the ``records`` count (null for a failed attempt) and an ``all_objects`` flag."""
    body = when(col("status_http") < MIN_ERROR_STATUS, col("corpo"))

    def parse_records(element_type: str) -> Column:
        return json_text.parse(body, f"struct<{RECORDS_FIELD}: array<{element_type}>>")[
            RECORDS_FIELD
        ]

    def build_result(record_count: Column, all_objects: Column) -> Column:
        return struct(record_count.alias("records"), all_objects.alias("all_objects"))

    # Records are nearly always objects, which are fastest to count by parsing them as empty structs.
    def validate_records(objects: Column) -> Column:
        fallback_count = when(
            json_text.is_object(body),
            coalesce(array_size(parse_records("string")), lit(0)),
        )
        fast_path_result = build_result(
            array_size(objects), forall(objects, lambda record: record.isNotNull())
        )
        return when(objects.isNotNull(), fast_path_result).otherwise(
            let(fallback_count, lambda n: build_result(n, n == 0))
        )

    return let(parse_records("struct<>"), validate_records)
