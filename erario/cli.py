"""Command-line interface with one subcommand per job, so that any scheduler can run them."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from erario.errors import JobError
from erario.jobs import (
    compact,
    extract,
    gold,
    publish,
    reprocess,
    staging,
    summary,
    transform,
    validate,
)
from erario.jobs.refresh import STAGES, MonthlyRefresh, refresh_from_bronze
from erario.models import category, disallowance
from erario.plans import reports
from erario.plans.views import VIEWS
from erario.queries import catalog
from erario.schema import EXPENSES, MEMBER_TABLE, MEMBERS, Month
from erario.session import build_session
from erario.sources.api import Api, LiveApi, RecordedApi
from erario.sources.bronze import BronzeFolder
from erario.sources.lake import LAYERS, Lake
from erario.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPENSE_WRITERS = {
    "replace": transform.build_expenses,
    "quarantine": transform.build_expenses_with_quarantine,
    "merge": transform.merge_expenses,
}
REPORTS = {
    "total": reports.total_net,
    "members": reports.by_member_name,
    "categories": reports.by_category,
    "suppliers": reports.by_supplier,
    "monthly": reports.by_month,
}
MODELS = {
    "category": category.train_and_test,
    "disallowance": disallowance.train_and_test,
}


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


OPTIONS = {
    "--lake": dict(required=True, help="root of the lake"),
    "--published": dict(required=True, help="root that the lake is published to"),
    "--warehouse": dict(required=True, help="folder of the staging and Gold tables"),
    "--database": dict(default="erario", help="catalog database of those tables"),
    "--api": dict(help="base URL of the API, or a folder of recorded answers"),
    "--connections": dict(
        type=int,
        default=LiveApi.connections,
        help="requests to the API under way at once",
    ),
    "--month": dict(type=Month.parse, required=True, metavar="YYYY-MM"),
    "--months": dict(
        type=Month.parse, nargs="+", metavar="YYYY-MM", help="default: all"
    ),
    "--member-limit": dict(
        type=int,
        default=0,
        help="fetch expenses for the first N members only; 0 means all",
    ),
    "--loaded-at": dict(
        type=_parse_utc_timestamp,
        metavar="ISO-TIME",
        help="load time, UTC unless stated; default: now",
    ),
    "--skip": dict(choices=STAGES, nargs="+", default=(), help="stages to leave out"),
    "--table": dict(choices=staging.TABLES, default="all"),
    "--strategy": dict(
        choices=EXPENSE_WRITERS,
        default="replace",
        help="how new expenses meet the stored ones",
    ),
    "--layer": dict(choices=(*LAYERS, "all"), default="all"),
    "--file-by-file": dict(
        action="store_true", help="replace files only, never a folder's earlier copy"
    ),
    "--file-mb": dict(
        type=int, default=compact.TARGET_FILE_BYTES >> 20, help="target size of a file"
    ),
    "--mode": dict(choices=staging.WRITE_MODES, default="truncate"),
    "--target": dict(choices=gold.TARGETS, default="all"),
    "--archive": dict(
        required=True, help="folder that holds the deputados and despesas array files"
    ),
    "--model-path": dict(required=True, help="new folder that the model is saved in"),
    "--held-out-from": dict(
        type=int,
        required=True,
        metavar="YYYY",
        help="first year that is not trained on",
    ),
    "--tables": dict(required=True, help="folder of exported tables"),
    "--output": dict(
        help="new Parquet folder for the whole result; default: print the first rows"
    ),
    "stage": dict(choices=STAGES),
    "model": dict(choices=MODELS),
    "view": dict(choices=VIEWS),
    "report": dict(choices=REPORTS),
    "query": dict(choices=catalog(), metavar="QUERY"),
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_API_OPTIONS = ("--api", "--connections")
_REFRESH_OPTIONS = (
    *_API_OPTIONS,
    "--lake",
    "--published",
    *_WAREHOUSE_OPTIONS,
    "--month",
    "--member-limit",
    "--loaded-at",
)


def command(*options: str) -> Callable:
    """Mark a :class:`Commands` method as a subcommand that accepts the given :data:`OPTIONS`."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    """Subcommand handlers, bound to a Spark session and the parsed arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.loaded_at = getattr(args, "loaded_at", None) or datetime.now(timezone.utc)
        self.lake = Lake(spark, args.lake) if "lake" in args else None
        self.published = Lake(spark, args.published) if "published" in args else None
        self.warehouse = (
            Warehouse(spark, args.database, args.warehouse)
            if "warehouse" in args
            else None
        )

    @command(*_REFRESH_OPTIONS, "--skip")
    def refresh(self) -> None:
        """Refresh one month end to end, from the API to the Gold tables and views."""
        self._monthly_refresh().run(self.args.skip)

    @command("--lake", "--published", *_WAREHOUSE_OPTIONS, "--months", "--loaded-at")
    def refresh_months(self) -> None:
        """Refresh multiple months from Bronze, without extraction. A failed month does not block the others."""
        statuses = refresh_from_bronze(
            self.lake, self.published, self.warehouse, self.loaded_at, self.args.months
        )
        if failures := [
            f"{month} is {status}"
            for month, status in sorted(statuses.items())
            if status != "published"
        ]:
            raise JobError("; ".join(failures))

    @command("stage", *_REFRESH_OPTIONS)
    def stage(self) -> None:
        """Run a single refresh stage as a scheduler task."""
        self._monthly_refresh().run_stage(self.args.stage)

    @command(*_REFRESH_OPTIONS)
    def resume(self) -> None:
        """Resume an interrupted refresh."""
        self._monthly_refresh().resume()

    @command(*_API_OPTIONS, "--lake", "--loaded-at")
    def extract_members(self) -> None:
        """Land the member list in Bronze."""
        extract.extract_members(self._required_api(), self.lake, self.loaded_at.date())

    @command(*_API_OPTIONS, "--lake", "--month", "--member-limit", "--loaded-at")
    def extract_expenses(self) -> None:
        """Land the member list and one month's expenses in Bronze."""
        load_date = self.loaded_at.date()
        extract.extract_expenses(
            self._required_api(),
            self.lake,
            self.args.month,
            load_date,
            self.args.member_limit,
        )

    @command(*_API_OPTIONS, "--lake", "--months")
    def retry(self) -> None:
        """Resume the member scans that failed."""
        months = self.args.months or self.lake.failed_scans.months()
        extract.retry_failed_scans(self._required_api(), self.lake, months).groupBy(
            "recovered"
        ).count().show()

    @command("--lake", "--table", "--months", "--strategy", "--loaded-at")
    def transform(self) -> None:
        """Build Silver from the latest Bronze snapshots."""
        if self.args.table != EXPENSES.name:
            transform.build_members(self.lake.bronze, self.lake, self.loaded_at)
        if self.args.table != MEMBERS.name:
            EXPENSE_WRITERS[self.args.strategy](
                self.lake.bronze, self.lake, self.loaded_at, self.args.months
            )

    @command("--archive", "--lake", "--table", "--loaded-at")
    def import_archive(self) -> None:
        """Build Silver from snapshots archived as JSON array files."""
        if self.args.table != EXPENSES.name:
            transform.build_members(
                BronzeFolder(self.spark, self.args.archive), self.lake, self.loaded_at
            )
        if self.args.table != MEMBERS.name:
            transform.import_archived_expenses(
                self.args.archive, self.lake, self.loaded_at
            )

    @command("--lake", "--months", "--file-mb")
    def compact(self) -> None:
        """Compact small files in Silver month partitions, sorting by member."""
        months = compact.compact(
            self.lake.expenses, self.args.months, self.args.file_mb << 20
        )
        log.info("compacted %d month(s)", len(months))

    @command("--lake", "--months")
    def validate(self) -> None:
        """Run data quality checks on the Silver tables."""
        validate.validate_members(self.lake)
        validate.validate_expenses(
            self.lake, self.args.months or self.lake.expenses.months()
        )

    @command("--lake", "--published", "--layer", "--months", "--file-by-file")
    def publish(self) -> None:
        """Copy Bronze and Silver to another root."""
        args = self.args
        publish.publish(
            self.lake,
            self.published,
            args.layer,
            args.months,
            whole_folders=not args.file_by_file,
        )

    @command("--lake", *_WAREHOUSE_OPTIONS, "--table", "--months", "--mode")
    def load(self) -> None:
        """Load Silver into the staging tables."""
        staging.load_staging(
            self.lake, self.warehouse, self.args.table, self.args.months, self.args.mode
        )

    @command(*_WAREHOUSE_OPTIONS, "--target")
    def gold(self) -> None:
        """Build the star schema and its views from staging."""
        gold.build_gold(self.warehouse, self.args.target)

    @command("--lake", *_WAREHOUSE_OPTIONS, "--loaded-at")
    def reprocess(self) -> None:
        """Reprocess every month that passes validation from Bronze, and rebuild Gold."""
        for month, status in reprocess.reprocess(
            self.lake.bronze, self.lake, self.warehouse, self.loaded_at
        ).items():
            log.info("%s: %s", month, status)

    @command("--lake")
    def summarise(self) -> None:
        """Refresh the monthly per-member summary from Bronze."""
        log.info(
            "refreshed %d month(s)",
            len(summary.refresh_summary(self.lake.bronze, self.lake)),
        )

    @command("model", "--lake", "--model-path", "--held-out-from", "--output")
    def train(self) -> None:
        """Train and save a model on the Silver expenses, and score the held-out years with it."""
        train_and_test = MODELS[self.args.model]
        args = self.args
        self._deliver(
            train_and_test(
                self.lake.expenses.read(), args.model_path, args.held_out_from
            )
        )

    @command("view", *_WAREHOUSE_OPTIONS, "--output")
    def view(self) -> None:
        """Read one of the Gold views."""
        if not self.warehouse.exists(self.args.view):
            gold.create_views(self.warehouse)
        self._deliver(self.warehouse.table(self.args.view))

    @command("report", *_WAREHOUSE_OPTIONS, "--months", "--output")
    def report(self) -> None:
        """Generate a sorted spending report from the Gold tables."""
        expenses = gold.read_fact(self.warehouse, self.args.months)
        members = (
            [self.warehouse.table(MEMBER_TABLE)]
            if self.args.report == "members"
            else []
        )
        self._deliver(REPORTS[self.args.report](expenses, *members))

    @command("query", "--tables", "--output")
    def query(self) -> None:
        """Run a named query over a folder of exported tables."""
        self._deliver(catalog()[self.args.query](self.spark, self.args.tables))

    def _monthly_refresh(self) -> MonthlyRefresh:
        args = self.args
        stores = (self.lake, self.published, self.warehouse)
        return MonthlyRefresh(
            args.api and self._required_api(),
            *stores,
            args.month,
            self.loaded_at,
            args.member_limit,
        )

    def _required_api(self) -> Api:
        if self.args.api is None:
            raise JobError("this command fetches data and needs --api")
        if self.args.api.startswith(("http://", "https://")):
            return LiveApi(self.args.api, connections=self.args.connections)
        return RecordedApi(self.args.api)

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="erario", description="Jobs and queries on parliamentary expense claims."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0 on success, 1 if the job raises :class:`JobError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    try:
        args.run(Commands(build_session(), args))
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
