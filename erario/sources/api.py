"""Live and recorded clients for the paginated API.

Both return a log of request attempts, which :mod:`erario.sources.paging` parses into records. All
downstream logic, including retry and failure handling, therefore behaves the same on recorded responses.
"""

from __future__ import annotations

import itertools
import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, regexp_extract, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.operators.dedup import top_n_per_key
from erario.operators.joins import lookup
from erario.operators.ordered import add_row_numbers
from erario.runtime import (
    run_in_parallel,
    materialize,
    scratch_folder,
    ship_package,
    create_small_df,
)
from erario.schema import INTEGER, TEXT, to_ddl
from erario.sources import exports
from erario.sources.paging import (
    ATTEMPT_COLUMNS,
    MIN_ERROR_STATUS,
    RECORDS_FIELD,
    SCAN_KEY,
    SCAN_COLUMNS,
    PagingConfig,
)

# API endpoints and the query parameters that set the sort order of their responses.
MEMBERS_ENDPOINT = "/deputados"
EXPENSES_ENDPOINT_TEMPLATE = "/deputados/%s/despesas"
MEMBER_ORDER = {"ordem": "ASC", "ordenarPor": "nome"}
EXPENSE_ORDER = {"ordem": "ASC"}
# The query parameters that specify the reference month.
MONTH_PARAMETERS = {"ano_referencia": "ano", "mes_referencia": "mes"}


def expenses_endpoint(member_id: Column | str) -> Column:
    """Build the expenses endpoint path for a member."""
    return format_string(EXPENSES_ENDPOINT_TEMPLATE, member_id)


def extract_member_id(endpoint: Column | str) -> Column:
    """Extract the member id from an expenses endpoint path. Return null for any other path."""
    return regexp_extract(
        endpoint, "^" + EXPENSES_ENDPOINT_TEMPLATE % r"(-?\d+)" + "$", 1
    ).try_cast(INTEGER)


class Api(Protocol):
    """A source of request attempts. Re-evaluating a returned DataFrame yields the same attempts."""

    paging: PagingConfig

    def member_list(self, spark: SparkSession) -> DataFrame:
        """Return the page request attempts for the member list."""

    def expenses(self, scans_df: DataFrame) -> DataFrame:
        """Return the page request attempts for each distinct endpoint and reference month in ``scans_df``."""

    def resume(self, scans_df: DataFrame) -> DataFrame:
        """Like :meth:`expenses`, but return new attempts starting at each scan's ``failed_page``."""


@dataclass(frozen=True)
class RecordedApi:
    """Replays responses from the exported request logs ``api_deputados`` and ``api_despesas`` in ``data_dir``."""

    data_dir: str
    paging: PagingConfig = PagingConfig()

    def expense_log(self, spark: SparkSession) -> DataFrame:
        """Return all recorded request attempts for the expenses endpoints."""
        month_columns = [
            col(parameter).alias(column)
            for column, parameter in MONTH_PARAMETERS.items()
        ]
        return exports.table(spark, self.data_dir, "api_despesas").select(
            "endpoint", *month_columns, *ATTEMPT_COLUMNS
        )

    def member_list(self, spark: SparkSession) -> DataFrame:
        log_df = exports.table(spark, self.data_dir, "api_deputados")
        return log_df.select(lit(MEMBERS_ENDPOINT).alias("endpoint"), *ATTEMPT_COLUMNS)

    def expenses(self, scans_df: DataFrame) -> DataFrame:
        return lookup(
            self.expense_log(scans_df.sparkSession),
            scans_df.select(*SCAN_KEY).distinct(),
            SCAN_KEY,
            "left_semi",
        )

    def resume(self, scans_df: DataFrame) -> DataFrame:
        log_df = lookup(
            self.expense_log(scans_df.sparkSession),
            scans_df.select(*SCAN_KEY, "failed_page").distinct(),
            SCAN_KEY,
            "inner",
        )
        page = col("pagina")
        attempt = col("attempt")
        max_attempts = self.paging.attempts
        # Order the attempts that already failed last, so a page with no further recorded response fails again.
        retries_df = top_n_per_key(
            log_df.where(page == col("failed_page")),
            SCAN_KEY,
            ["id_resposta"],
            2 * max_attempts,
            "attempt",
        )
        retries_df = retries_df.withColumn(
            "id_resposta",
            when(attempt > max_attempts, attempt).otherwise(attempt + 2 * max_attempts),
        )
        later_pages_df = log_df.where(page > col("failed_page"))
        return later_pages_df.select(*SCAN_KEY, *ATTEMPT_COLUMNS).union(
            retries_df.select(*SCAN_KEY, *ATTEMPT_COLUMNS)
        )


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. The status is None if no response was received."""
    try:
        with urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        ) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveApi:
    """Calls the API from the executors, with at most ``connections`` concurrent requests. Durations are in seconds.

    Each task runs ``scans_per_task`` scans and persists their attempts, so a task retry repeats only those
    scans and no downstream step resends a request.
    """

    base_url: str
    paging: PagingConfig = PagingConfig()
    timeout: float = 60.0
    retry_pause: float = 3.0
    page_pause: float = 0.5
    connections: int = 4
    scans_per_task: int = 50
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def member_list(self, spark: SparkSession) -> DataFrame:
        scans_df = create_small_df(
            spark, {"endpoint": TEXT, "first_page": INTEGER}, [(MEMBERS_ENDPOINT, 1)]
        )
        return self._fetch(scans_df, MEMBER_ORDER)

    def expenses(self, scans_df: DataFrame) -> DataFrame:
        return self._fetch(
            scans_df.select(*SCAN_KEY, lit(1).alias("first_page")), EXPENSE_ORDER
        )

    def resume(self, scans_df: DataFrame) -> DataFrame:
        return self._fetch(
            scans_df.select(*SCAN_KEY, col("failed_page").alias("first_page")),
            EXPENSE_ORDER,
        )

    def _fetch(self, scans_df: DataFrame, sort_params: Mapping[str, str]) -> DataFrame:
        key_columns = {
            column: data_type
            for column, data_type in SCAN_COLUMNS.items()
            if column in scans_df.columns
        }
        schema = StructType.fromDDL(to_ddl(key_columns | ATTEMPT_COLUMNS))
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for scan in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                for attempt in self._attempts(scan, sort_params):
                    yield pa.RecordBatch.from_pylist([scan | attempt], arrow_schema)

        spark = scans_df.sparkSession
        ship_package(spark)
        output_dir = scratch_folder(spark, "attempts")
        queue_df = materialize(
            add_row_numbers(scans_df.distinct(), scans_df.columns, "number"),
            "queued-scans",
        )

        def write_group(group_id: int) -> None:
            in_group = col("number").between(
                group_id * self.scans_per_task + 1, (group_id + 1) * self.scans_per_task
            )
            queue_df.where(in_group).coalesce(1).mapInArrow(
                fetch_partition, schema
            ).write.parquet(f"{output_dir}/{group_id}")

        group_ids = range(max(1, math.ceil(queue_df.count() / self.scans_per_task)))
        run_in_parallel(
            spark,
            *(partial(write_group, group_id) for group_id in group_ids),
            at_once=self.connections,
        )
        return spark.read.schema(schema).parquet(output_dir, recursiveFileLookup=True)

    def _attempts(self, scan: dict, sort_params: Mapping[str, str]) -> Iterator[dict]:
        month_params = {
            parameter: scan[column]
            for column, parameter in MONTH_PARAMETERS.items()
            if column in scan
        }
        page, attempt = scan["first_page"], 1
        while self.paging.max_pages is None or page <= self.paging.max_pages:
            query = urlencode(
                {
                    **month_params,
                    **sort_params,
                    "itens": self.paging.page_size,
                    "pagina": page,
                }
            )
            status, body = self.get(
                f"{self.base_url.rstrip('/')}{scan['endpoint']}?{query}", self.timeout
            )
            yield {
                "pagina": page,
                "id_resposta": attempt,
                "status_http": status,
                "corpo": body,
            }

            record_count = _count_records(status, body)
            if record_count:
                page, attempt = page + 1, 1
                time.sleep(self.page_pause)
            elif record_count is None and attempt < self.paging.attempts:
                attempt += 1
                time.sleep(self.retry_pause)
            else:
                return


def _count_records(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a response, or None if the request failed or the body is malformed."""
    if status is None or status >= MIN_ERROR_STATUS or body is None:
        return None
    try:
        # `int` rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    records = payload.get(RECORDS_FIELD)
    return len(records) if isinstance(records, list) else 0
