"""Crash-safe folder replacement: a failure at any point leaves a complete version readable."""

import json
from collections.abc import Iterable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from erario import storage

# Relative path used to swap the root folder itself.
ROOT_FOLDER = ""


class FolderSwap:
    """Replaces folders under ``root`` with staged versions.

    Writing the plan file commits a swap. After that, readers use each staged folder until it has been moved,
    and the next writer completes any pending moves. Nothing is deleted: replaced folders are kept next to
    their staging folder in ``versions``, where they can be restored or expired.
    """

    def __init__(self, spark: SparkSession, root: str, versions_path: str):
        self.spark = spark
        self.root = root
        self.versions = versions_path
        self._plan_file = f"{versions_path}/plan.json"

    def new_stage(self) -> str:
        """Return a unique staging path for the next version, which should use the same layout as the root."""
        return f"{self.versions}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def commit(self, staging_path: str, folders: Iterable[str]) -> None:
        """Replace ``folders`` under the root with those in ``staging_path``, which must be fully written."""
        self.finish()
        storage.write_text(
            self.spark,
            self._plan_file,
            json.dumps(dict.fromkeys(folders, staging_path)) + "\n",
        )
        self.finish()

    def finish(self) -> None:
        """Complete any pending moves from the last swap. This is idempotent."""
        pending_moves = self.waiting()
        for folder, staging_path in pending_moves.items():
            target_path = _join_path(self.root, folder)
            if storage.exists(self.spark, target_path):
                storage.move(
                    self.spark,
                    target_path,
                    _join_path(f"{staging_path}-replaced", folder),
                )
            storage.move(self.spark, _join_path(staging_path, folder), target_path)
        if pending_moves:
            storage.write_text(self.spark, self._plan_file, "")

    def waiting(self) -> dict[str, str]:
        """Map each committed folder that has not been moved yet to its staging path."""
        plan = storage.read_text(self.spark, self._plan_file)
        # A plan without a trailing newline was only partially written and is treated as uncommitted.
        moves = json.loads(plan) if plan.endswith("\n") else {}
        return {
            folder: staging_path
            for folder, staging_path in moves.items()
            if storage.exists(self.spark, _join_path(staging_path, folder))
        }

    def root_of(self, folder: str) -> str:
        """Return the root or the staging path, whichever holds the current version of ``folder``."""
        return self.waiting().get(folder, self.root)


def _join_path(root: str, folder: str) -> str:
    return f"{root}/{folder}".rstrip("/")
