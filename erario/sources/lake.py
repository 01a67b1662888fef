"""The layout of a data lake under a single storage root."""

from pyspark.sql import SparkSession

from erario import storage
from erario.functions.measures import EXPENSE_COUNT, NET_TOTAL
from erario.operators.checks import REPORT_COLUMNS
from erario.schema import (
    DATE,
    EXPENSES,
    INTEGER,
    MEMBER_ID,
    MEMBER_LABELS,
    MEMBERS,
    MONTH_COLUMNS,
    TEXT,
    TOTAL_TYPE,
)
from erario.sources.bronze import BronzeFolder
from erario.sources.paging import ATTEMPT_COLUMNS, SCAN_COLUMNS
from erario.sources.tables import MonthlyTable, Table

LAYERS = ("bronze", "silver")

FAILED_SCAN_COLUMNS = {
    **SCAN_COLUMNS,
    "dt_carga": DATE,
    "member_position": INTEGER,
    MEMBER_ID: INTEGER,
    "failed_page": INTEGER,
}
QUARANTINE_COLUMNS = {
    "posicao": INTEGER,
    **MONTH_COLUMNS,
    "registro": TEXT,
    "reasons": TEXT,
}
MALFORMED_FILE_COLUMNS = {**MONTH_COLUMNS, "caminho": TEXT}
MEMBER_HISTORY_COLUMNS = {
    MEMBER_ID: INTEGER,
    "valid_from": DATE,
    "valid_to": DATE,
    **dict.fromkeys(MEMBER_LABELS, TEXT),
}
MEMBER_SUMMARY_COLUMNS = {
    **MONTH_COLUMNS,
    MEMBER_ID: INTEGER,
    NET_TOTAL: TOTAL_TYPE,
    EXPENSE_COUNT: INTEGER,
}
SUMMARY_VERSION_COLUMNS = {**MONTH_COLUMNS, "as_of": DATE}


class Lake:
    """The tables under ``root``, which can be any URI that Spark can write to.

    Only ``bronze`` and ``silver`` are published. ``audit`` holds diagnostics for operators to review after a run,
    and ``_versions`` holds staging folders and backups of replaced folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.versions = f"{root}/_versions"

        self.bronze = BronzeFolder(spark, f"{root}/bronze")
        self.members, self.expenses = (
            table_class(
                spark,
                f"{root}/silver/{entity.name}",
                entity.silver_columns,
                f"{self.versions}/{entity.name}",
            )
            for table_class, entity in ((Table, MEMBERS), (MonthlyTable, EXPENSES))
        )

        self.member_history = Table(
            spark, f"{root}/gold/member_history", MEMBER_HISTORY_COLUMNS
        )
        self.member_summary = MonthlyTable(
            spark, f"{root}/gold/member_summary", MEMBER_SUMMARY_COLUMNS
        )
        self.summary_versions = Table(
            spark, f"{root}/gold/member_summary_versions", SUMMARY_VERSION_COLUMNS
        )

        self.progress_folder = f"{root}/audit/progress"
        self.failed_scans = MonthlyTable(
            spark, f"{root}/audit/failed_scans", FAILED_SCAN_COLUMNS
        )
        self.held_pages = MonthlyTable(
            spark, f"{root}/audit/held_pages", SCAN_COLUMNS | ATTEMPT_COLUMNS
        )
        self.malformed_files = MonthlyTable(
            spark, f"{root}/audit/malformed_files", MALFORMED_FILE_COLUMNS
        )
        self.malformed_member_files = Table(
            spark, f"{root}/audit/malformed_member_files", {"caminho": TEXT}
        )
        self.quarantine = MonthlyTable(
            spark, f"{root}/audit/quarantine", QUARANTINE_COLUMNS
        )
        self.member_checks = Table(spark, f"{root}/audit/member_checks", REPORT_COLUMNS)
        self.expense_checks = MonthlyTable(
            spark, f"{root}/audit/expense_checks", MONTH_COLUMNS | REPORT_COLUMNS
        )

    def create(self) -> "Lake":
        """Create the Bronze and Silver folders, so an empty lake can be distinguished from a mistyped root."""
        for layer in LAYERS:
            storage.make_folder(self.spark, f"{self.root}/{layer}")
        return self
