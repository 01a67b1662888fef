"""Fetching and landing. The API's answers are made up for the tests, and no network is used."""

import json
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from erario.errors import ExtractionAbortedError
from erario.jobs import extract
from erario.plans.cleaning import parse_records
from erario.schema import EXPENSES, MEMBERS, Month
from erario.sources import paging
from erario.sources.api import LiveApi, RecordedApi
from erario.sources.paging import PagingConfig
from tests.made_up_tables import (
    build_response_body,
    build_raw_expense,
    write_request_logs,
)
from tests.support import collect_sorted_rows

MARCH, DAY = Month(2026, 3), date(2026, 5, 1)
FIRST, SECOND, THIRD = (f"/deputados/{member_id}/despesas" for member_id in (1, 2, 3))


@dataclass(frozen=True)
class FakeServer:
    """HTTP stub that returns the nth scripted body for a page's nth request and logs every request to a file."""

    script: dict[tuple[str, int], list[str | None]]
    log: Path

    def __call__(self, url: str, timeout: float) -> tuple[int | None, str | None]:
        previous_attempts = self.requests().count(url)
        with self.log.open("a") as file:
            file.write(url + "\n")
        url_parts = urlsplit(url)
        bodies = self.script.get(
            (url_parts.path, int(dict(parse_qsl(url_parts.query))["pagina"])),
            [build_response_body()],
        )
        body = bodies[min(previous_attempts, len(bodies) - 1)]
        return (None, None) if body is None else (200, body)

    def requests(self) -> list[str]:
        return self.log.read_text().split() if self.log.exists() else []


def create_live_api(responses: dict, log_dir: Path, **paging_options) -> LiveApi:
    server = FakeServer(responses, log_dir / "requests.txt")
    return LiveApi(
        "https://api.example.org/",
        PagingConfig(**paging_options),
        retry_pause=0,
        page_pause=0,
        get=server,
    )


def create_recorded_api(
    data_dir: Path, members: list[dict], expenses: list[dict] = ()
) -> RecordedApi:
    return RecordedApi(write_request_logs(data_dir, members, expenses))


def read_bronze_expenses(lake) -> list[tuple]:
    parsed_df = parse_records(
        lake.bronze.read(EXPENSES.name, lake.bronze.latest_expenses()), EXPENSES
    )
    return collect_sorted_rows(
        parsed_df.select(*extract.fetch_order_columns(), "id_deputado", "cod_documento")
    )


def test_live_extraction_isolates_failures_and_retry_resumes_at_failed_page(
    lake, tmp_path
):
    api = create_live_api(
        {
            ("/deputados", 1): [
                '{"dados": [',
                build_response_body({"id": 2}, {"id": "1"}, {"id": 3}),
            ],
            (FIRST, 1): [build_response_body(build_raw_expense(10, idDeputado=99))],
            (SECOND, 1): [
                build_response_body(build_raw_expense(20), build_raw_expense(21))
            ],
            (SECOND, 2): [None, None, None, build_response_body(build_raw_expense(22))],
            (THIRD, 1): [None],
        },
        tmp_path,
    )
    extract.extract_expenses(api, lake, MARCH, DAY)
    assert read_bronze_expenses(lake) == [(2, 1, 1, 10)]
    assert collect_sorted_rows(
        lake.failed_scans.read(), "id_deputado", "failed_page"
    ) == [(2, 2), (3, 1)]
    initial_requests = api.get.requests()
    assert len(initial_requests) == 3 + 2 + 4 + 3
    assert (
        f"https://api.example.org{FIRST}?ano=2026&mes=3&ordem=ASC&itens=100&pagina=1"
        in initial_requests
    )

    retry_summary_df = extract.retry_failed_scans(api, lake, [MARCH])
    assert collect_sorted_rows(
        retry_summary_df, "endpoint", "recovered", "records"
    ) == [(SECOND, True, 3), (THIRD, False, 0)]
    assert read_bronze_expenses(lake) == [
        (1, 1, 2, 20),
        (1, 2, 2, 21),
        (1, 3, 2, 22),
        (2, 1, 1, 10),
    ]
    assert collect_sorted_rows(lake.failed_scans.read(), "id_deputado") == [(3,)]
    assert len(api.get.requests()) == len(initial_requests) + 2 + 3


def test_retry_is_idempotent_if_interrupted_before_updating_failed_scans(
    lake, tmp_path, monkeypatch
):
    attempts = [
        *[{"endpoint": FIRST, "status_http": 500}] * 3,
        {"endpoint": FIRST, "corpo": build_response_body(build_raw_expense(10))},
    ]
    api = create_recorded_api(
        tmp_path, [{"corpo": build_response_body({"id": 1})}], attempts
    )
    extract.extract_expenses(api, lake, MARCH, DAY)
    with monkeypatch.context() as patch:
        patch.setattr(lake.failed_scans, "replace", lambda *_: None)
        extract.retry_failed_scans(api, lake, [MARCH])
    extract.retry_failed_scans(api, lake, [MARCH])
    assert read_bronze_expenses(lake) == [(1, 1, 1, 10)]
    assert lake.failed_scans.read().isEmpty()


def test_member_and_page_limits_cap_requests(lake, tmp_path):
    responses = {
        ("/deputados", 1): [
            build_response_body(
                {"id": 1}, {"id": 2}, {"nome": "no id, but beyond the limit"}
            )
        ],
        (FIRST, 1): [build_response_body(build_raw_expense(10))],
        (FIRST, 2): [build_response_body(build_raw_expense(11))],
    }
    api = create_live_api(responses, tmp_path, max_pages=1, page_size=3)
    extract.extract_expenses(api, lake, MARCH, DAY, member_limit=1)
    assert read_bronze_expenses(lake) == [(1, 1, 1, 10)]
    assert [urlsplit(url).path for url in api.get.requests() if "itens=3" in url] == [
        "/deputados",
        FIRST,
    ]


@pytest.mark.parametrize("element", [None, 5, "{}", [{}]])
def test_non_object_record_fails_only_its_own_scan(lake, tmp_path, element):
    attempts = [
        {"endpoint": FIRST, "corpo": build_response_body(build_raw_expense(10))},
        {
            "endpoint": FIRST,
            "pagina": 2,
            "corpo": build_response_body(build_raw_expense(11), element),
        },
        {"endpoint": SECOND, "corpo": build_response_body(build_raw_expense(20))},
    ]
    api = create_recorded_api(
        tmp_path,
        [{"corpo": build_response_body({"id": 1}, {"id": 2}, {"id": 2})}],
        attempts,
    )
    assert extract.extract_expenses(api, lake, MARCH, DAY).records == 2
    assert read_bronze_expenses(lake) == [(2, 1, 2, 20), (3, 1, 2, 20)]
    assert collect_sorted_rows(
        lake.failed_scans.read(), "id_deputado", "failed_page"
    ) == [(1, 2)]


def test_live_scans_are_written_in_batches(spark, tmp_path):
    api = replace(
        create_live_api(
            {("/deputados", 1): [build_response_body(*({"id": n} for n in range(7)))]},
            tmp_path,
        ),
        scans_per_task=2,
    )
    attempts_df = api.expenses(
        extract.list_scans(extract.fetch_members(api, spark), MARCH)
    )
    assert collect_sorted_rows(
        attempts_df.groupBy("_metadata.file_path").count(), "count"
    ) == [(1,), (2,), (2,), (2,)]
    assert len(api.get.requests()) == 2 + 7


def test_failed_member_page_aborts_without_writing(lake, tmp_path):
    api = create_recorded_api(
        tmp_path,
        [{"corpo": build_response_body({"id": 1})}, {"pagina": 2, "corpo": "<html>"}],
    )
    with pytest.raises(ExtractionAbortedError, match="page 2"):
        extract.extract_expenses(api, lake, MARCH, DAY)
    assert lake.bronze.listing() == []


def test_invalid_member_id_aborts_without_writing(lake, tmp_path):
    api = create_recorded_api(
        tmp_path, [{"corpo": build_response_body({"id": 1}, {"id": "s/id"})}]
    )
    with pytest.raises(ExtractionAbortedError, match="entry 2"):
        extract.extract_expenses(api, lake, MARCH, DAY)
    assert lake.bronze.listing() == []


def test_empty_extraction_writes_empty_snapshot(lake, tmp_path):
    result = extract.extract_expenses(
        create_recorded_api(tmp_path, [{"corpo": build_response_body({"id": 1})}]),
        lake,
        MARCH,
        DAY,
    )
    assert (lake.bronze.latest_expenses(), 0) == result
    assert read_bronze_expenses(lake) == []
    assert lake.bronze.read(MEMBERS.name, lake.bronze.latest_members()).count() == 1


@pytest.mark.parametrize(
    ("options", "requests", "pages"),
    [
        (PagingConfig(), 9, 7),
        (PagingConfig(max_pages=5), 6, 5),
        (PagingConfig(attempts=1), 3, 0),
    ],
)
def test_record_positions_are_consecutive_across_page_buckets(
    spark, tmp_path, monkeypatch, options, requests, pages
):
    monkeypatch.setattr(paging, "PAGES_PER_BUCKET", 2)
    attempts = [{"endpoint": FIRST, "pagina": 3, "status_http": 429}]
    attempts += [
        {
            "endpoint": FIRST,
            "pagina": n,
            "corpo": build_response_body(*[{"page": n}] * n),
        }
        for n in (7, 6, 5, 4, 3, 2, 1, 9)
    ]
    log_df = create_recorded_api(tmp_path, [], attempts).expense_log(spark)
    pages_df = paging.read_pages(log_df, options)

    expected = [
        json.dumps({"page": n}).replace(" ", "")
        for n in range(1, pages + 1)
        for _ in range(n)
    ]
    assert collect_sorted_rows(
        paging.summarise(pages_df, options), "requests", "pages", "records"
    ) == [(requests, pages, len(expected))]
    records_df = paging.records(paging.complete_pages(pages_df), log_df)
    assert collect_sorted_rows(records_df, "record_position", "registro") == list(
        enumerate(expected, 1)
    )
