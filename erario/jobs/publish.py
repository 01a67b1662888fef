"""Copy the Bronze and Silver layers to another storage root."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    substring_index,
)

from erario import storage
from erario.errors import MissingDataError
from erario.schema import EXPENSES, MEMBERS, Month, Snapshot
from erario.sources import files
from erario.sources.bronze import snapshot_folder
from erario.sources.lake import LAYERS, Lake
from erario.sources.swaps import ROOT_FOLDER, FolderSwap
from erario.sources.tables import month_folder, month_partition_values

log = logging.getLogger(__name__)

# Extracts the snapshot, month partition or member table folder from a file path.
_DATA_FOLDER_PATTERN = rf"^(bronze/.*?/dt_carga=[^/]+|silver/{EXPENSES.name}/[^/]+/[^/]+|silver/{MEMBERS.name})/"


def publish(
    source: Lake,
    destination: Lake,
    layer: str = "all",
    months: Collection[Month] | None = None,
    *,
    whole_folders: bool = True,
) -> None:
    """Copy every file of ``bronze``, ``silver`` or ``all`` to the same relative path, byte for byte.

    Each snapshot, Silver month partition and member table is replaced as a unit once all files are staged.
    If ``whole_folders`` is false, files are overwritten individually by path, which suits stable file names.
    Other data at the destination is preserved. If ``months`` is given, only those months' expenses and the
    members are copied. A missing layer raises an error; an empty layer logs a warning.
    """
    spark = source.spark
    if layer not in (*LAYERS, "all"):
        raise ValueError(f"layer must be {', '.join(LAYERS)} or all")
    if storage.qualify_path(spark, source.root) == storage.qualify_path(
        spark, destination.root
    ):
        raise ValueError("a lake cannot be published onto itself")

    layers = LAYERS if layer == "all" else (layer,)
    for name in layers:
        if not storage.exists(spark, f"{source.root}/{name}"):
            raise MissingDataError(f"{source.root} has no {name} layer")

    swaps = {
        "bronze": FolderSwap(
            spark, destination.bronze.root, f"{destination.versions}/published"
        ),
        f"silver/{MEMBERS.name}": destination.members.swap,
        f"silver/{EXPENSES.name}": destination.expenses.swap,
    }
    folders_by_root = _list_data_folders(source, destination, layers, months)
    paths = [
        f"{root}/{folder}".rstrip("/")
        for root, folders in folders_by_root.items()
        for folder in folders
    ]
    staging_dir = swaps["bronze"].new_stage()

    is_staged = regexp_extract("caminho", _DATA_FOLDER_PATTERN, 1).isin(
        paths if whole_folders else []
    )
    files_df = files.listing(spark, source.root, layers if months is None else paths)
    copied_df = files.copy_files(
        files_df.withColumn("target", is_staged.cast("int")),
        source.root,
        [destination.root, staging_dir],
    )
    file_counts = dict(
        copied_df.groupBy(substring_index("caminho", "/", 1)).count().collect()
    )
    for name in layers:
        if name not in file_counts:
            log.warning("the %s layer of %s has nothing to publish", name, source.root)
    if whole_folders:
        for root, folders in folders_by_root.items():
            swaps[root].commit(f"{staging_dir}/{root}", folders)


def compute_checksums(lake: Lake) -> DataFrame:
    """Return the ``size_bytes`` and ``sha256`` of every file in a lake, for verifying the integrity of a copy."""
    contents_df = files.read(files.listing(lake.spark, lake.root), lake.root)
    size_bytes = length("content").cast("bigint").alias("size_bytes")
    return contents_df.select(
        "caminho", size_bytes, sha2("content", 256).alias("sha256")
    )


def build_inventory(lake: Lake) -> DataFrame:
    """Return one row per non-empty Bronze or Silver ``folder``, with its ``layer`` and record count."""
    month_segments = [
        concat(lit(f"{key}="), value) for key, value in month_partition_values().items()
    ]
    date_segment = concat(lit("dt_carga="), col("dt_carga").cast("string"))

    def count_by_folder(df: DataFrame, layer: str, entity: str, *segments) -> DataFrame:
        folder = concat_ws("/", lit(f"{layer}/{entity}"), *segments)
        return df.groupBy(folder.alias("folder")).agg(
            lit(layer).alias("layer"), count("*").alias("records")
        )

    def read_bronze(entity: str) -> DataFrame:
        return lake.bronze.read(entity, lake.bronze.snapshots(entity))

    return (
        count_by_folder(read_bronze(MEMBERS.name), "bronze", MEMBERS.name, date_segment)
        .union(
            count_by_folder(
                read_bronze(EXPENSES.name),
                "bronze",
                EXPENSES.name,
                *month_segments,
                date_segment,
            )
        )
        .union(count_by_folder(lake.members.read(), "silver", MEMBERS.name))
        .union(
            count_by_folder(
                lake.expenses.read(), "silver", EXPENSES.name, *month_segments
            )
        )
    )


def _list_data_folders(
    source: Lake,
    destination: Lake,
    layers: Collection[str],
    months: Collection[Month] | None,
) -> dict[str, list[str]]:
    """Return the snapshot, month partition and table folders to publish, keyed by their base path in the lake."""
    folders = {}
    if "bronze" in layers:
        folders["bronze"] = [
            snapshot_folder(snapshot)
            for snapshot in _list_snapshots_to_publish(source, destination, months)
        ]
    if "silver" in layers:
        source.members.swap.finish()
        source.expenses.swap.finish()
        selected_months = [
            month
            for month in source.expenses.months()
            if months is None or month in months
        ]
        folders[f"silver/{EXPENSES.name}"] = [
            month_folder(*month) for month in selected_months
        ]
        folders[f"silver/{MEMBERS.name}"] = (
            [ROOT_FOLDER] if source.members.exists() else []
        )
    return folders


def _list_snapshots_to_publish(
    source: Lake, destination: Lake, months: Collection[Month] | None
) -> list[Snapshot]:
    snapshots = source.bronze.listing()
    if months is None:
        return snapshots
    # A monthly run does not need to copy older member snapshots that are already published.
    published = set(destination.bronze.listing()) - set(source.bronze.latest_members())
    return [
        snapshot
        for snapshot in snapshots
        if (snapshot.period in months if snapshot.period else snapshot not in published)
    ]
