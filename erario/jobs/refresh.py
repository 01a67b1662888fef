"""Refresh the Gold tables and views, for a single month from the API or for multiple months from Bronze."""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import takewhile
from typing import NamedTuple

from erario import storage
from erario.errors import JobError, MissingDataError
from erario.jobs import extract, gold, publish, staging, transform, validate
from erario.operators.checks import get_failed_errors
from erario.runtime import run_in_parallel
from erario.schema import Month
from erario.sources.api import Api
from erario.sources.lake import Lake
from erario.sources.tables import month_folder, collect_months
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "quality", "load", "gold")


class StageResult(NamedTuple):
    """A stage's status (``done``, ``failed`` or ``skipped``) and its output expense row count for the month."""

    stage: str
    status: str
    expense_rows: int | None = None


@dataclass(frozen=True)
class MonthlyRefresh:
    """The five-stage pipeline for one month.

    Stages share state only through storage, and rerunning a stage overwrites its output. A scheduler can
    therefore run each stage as a separate task, and another process can resume an interrupted run. ``lake`` is
    the working copy; a month is written to ``published`` and the warehouse only after the quality stage.
    """

    api: Api | None
    lake: Lake
    published: Lake
    warehouse: Warehouse
    month: Month
    loaded_at: datetime
    member_limit: int = 0

    def run(self, skip: Collection[str] = ()) -> None:
        """Run the stages in order, except those in ``skip``. Stop and raise on the first failure."""
        if unknown := set(skip) - set(STAGES):
            raise ValueError(f"unknown stage: {', '.join(sorted(unknown))}")
        for stage in STAGES:
            if stage not in skip:
                self._run(stage)

    def resume(self) -> None:
        """Resume from the first stage that is not recorded as done."""
        completed = [
            result.stage
            for result in takewhile(
                lambda result: result.status == "done", self.progress()
            )
        ]
        if completed[-1:] == ["quality"] and not self._is_checked():
            completed.pop()
        self.run(skip=completed)

    def run_stage(self, stage: str) -> None:
        """Run a single stage, e.g. as a scheduler task. Raise if an earlier stage is recorded as failed.

        ``load`` also requires the current Silver version to have passed ``quality``. Only :meth:`run` can bypass this.
        """
        for upstream in self.progress()[: STAGES.index(stage)]:
            if upstream.status == "failed":
                raise JobError(
                    f"{self.month}: cannot run {stage} because {upstream.stage} failed"
                )
        if (
            stage == "load"
            and self.month in self.lake.expenses.months()
            and not self._is_checked()
        ):
            raise JobError(
                f"{self.month}: cannot run load because quality has not passed since Silver was written"
            )
        self._run(stage)

    def progress(self) -> list[StageResult]:
        """Return the recorded result of each stage. Stages that have not run are reported as ``skipped``."""
        recorded = json.loads(
            storage.read_text(self.lake.spark, self._progress_file) or "[]"
        )
        results = [StageResult(*result) for result in recorded]
        return results + [
            StageResult(stage, "skipped") for stage in STAGES[len(results) :]
        ]

    @property
    def _progress_file(self) -> str:
        return f"{self.lake.progress_folder}/{self.month}.json"

    @property
    def _checked_file(self) -> str:
        return f"{self.lake.progress_folder}/{self.month}.checked"

    def _silver_version(self) -> str:
        folders = (
            self.lake.members.path,
            f"{self.lake.expenses.path}/{month_folder(*self.month)}",
        )
        return "\n".join(
            storage.get_folder_version(self.lake.spark, folder) for folder in folders
        )

    def _is_checked(self) -> bool:
        return (
            storage.read_text(self.lake.spark, self._checked_file)
            == self._silver_version()
        )

    def _run(self, stage: str) -> None:
        """Run a stage and record its result, clearing the results of downstream stages."""
        stage_index = STAGES.index(stage)
        upstream_results = self.progress()[:stage_index]
        # Mark the stage as failed up front, so a failure is recorded even if the process is killed.
        self._record([*upstream_results, StageResult(stage, "failed")])
        row_count = (
            self._extract,
            self._transform,
            self._quality,
            self._load,
            self._gold,
        )[stage_index]()
        self._record([*upstream_results, StageResult(stage, "done", row_count)])
        log.info("%s: %s done with %d expense rows", self.month, stage, row_count)

    def _record(self, results: list[StageResult]) -> None:
        storage.write_text(self.lake.spark, self._progress_file, json.dumps(results))

    def _extract(self) -> int:
        if self.api is None:
            raise JobError("the extract stage needs an API")
        load_date = self.loaded_at.astimezone(timezone.utc).date()
        return extract.extract_expenses(
            self.api, self.lake, self.month, load_date, self.member_limit
        ).records

    def _transform(self) -> int:
        run_in_parallel(
            self.lake.spark,
            lambda: transform.build_members(
                self.lake.bronze, self.lake, self.loaded_at
            ),
            lambda: transform.build_expenses(
                self.lake.bronze, self.lake, self.loaded_at, [self.month]
            ),
        )
        return self._silver_rows()

    def _quality(self) -> int:
        version = self._silver_version()
        *_, row_count = run_in_parallel(
            self.lake.spark,
            lambda: validate.validate_members(self.lake),
            lambda: validate.validate_expenses(self.lake, [self.month]),
            self._silver_rows,
        )
        storage.write_text(self.lake.spark, self._checked_file, version)
        return row_count

    def _load(self) -> int:
        """Publish and load only this month, since other months in the working lake may have failed validation."""
        if self.month not in self.lake.expenses.months():
            raise MissingDataError(f"{self.month} has not been transformed")
        publish.publish(self.lake, self.published, months=[self.month])
        _, expenses_result = staging.load_staging(
            self.published, self.warehouse, months=[self.month]
        )
        return expenses_result.row_count

    def _gold(self) -> int:
        gold.build_gold(self.warehouse)
        return gold.read_fact(self.warehouse, [self.month]).count()

    def _silver_rows(self) -> int:
        return self.lake.expenses.read([self.month]).count()


def refresh_from_bronze(
    lake: Lake,
    published: Lake,
    warehouse: Warehouse,
    loaded_at: datetime,
    months: Collection[Month] | None = None,
) -> dict[Month, str]:
    """Run the stages after extraction for multiple months at once, by default all months in Bronze.

    Returns each month's status: ``malformed`` if its snapshot has a malformed file, ``rejected`` if it fails a
    quality check, ``blocked`` if the members are missing, malformed or invalid, and ``published`` otherwise.
    A failed month does not block the others, and the cause is recorded in the lake's audit tables. Gold is
    rebuilt with exactly the published months, or left unchanged if the months are blocked.
    """

    def build_and_validate_members() -> bool:
        try:
            transform.build_members(lake.bronze, lake, loaded_at)
            validate.validate_members(lake)
        except JobError as error:
            log.error("%s", error)
            return False
        return True

    def build_and_validate_expenses() -> dict[Month, str]:
        raw = transform.latest_expenses(lake.bronze, lake, months)
        transform.write_expenses(raw, lake, loaded_at)
        lake.expense_checks.replace(
            validate.build_expense_quality_report(lake, raw.accepted), raw.accepted
        )
        rejected_months = collect_months(
            get_failed_errors(lake.expense_checks.read(raw.accepted))
        )
        months_by_status = {
            "published": raw.accepted,
            "rejected": rejected_months,
            "malformed": raw.refused,
        }
        return {
            month: status
            for status, group in months_by_status.items()
            for month in group
        }

    members_valid, statuses = run_in_parallel(
        lake.spark, build_and_validate_members, build_and_validate_expenses
    )
    valid_months = [
        month for month, status in statuses.items() if status == "published"
    ]
    publish.publish(lake, published, "bronze", months)
    if not members_valid:
        return statuses | dict.fromkeys(valid_months, "blocked")
    publish.publish(lake, published, "silver", valid_months)
    storage.make_folder(lake.spark, published.expenses.path)
    staging.load_staging(published, warehouse, months=valid_months)
    gold.build_gold(warehouse)
    return statuses
