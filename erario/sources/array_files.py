"""Readers for archives in which each file is a single JSON array of records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    regexp_extract,
    struct,
    transform,
    try_validate_utf8,
)

from erario.functions import json_text
from erario.functions.coerce import to_day
from erario.schema import INTEGER, MONTH_KEY, TEXT
from erario.sources import files

RECORD_ORDER = ("caminho", "record_position")

_SNAPSHOT_FOLDER_PATTERN = r"(?:^|/)(?:ano=([0-9]{4})/mes=(0[1-9]|1[0-2])/)?dt_carga=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
# Success markers and checksum files that Hadoop writes alongside data files.
_MARKER_FILE_PATTERN = r"(?:^|/)(?:_SUCCESS|\.[^/]+\.crc)$"


def list_archived_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root``, excluding success markers and checksums."""
    return files.listing(spark, root).filter(
        ~col("caminho").rlike(_MARKER_FILE_PATTERN)
    )


def parse_snapshot_path() -> dict[str, Column]:
    """Parse the reference month and load date from the partition folders in ``caminho``; null where absent."""
    year, month, day = (
        regexp_extract("caminho", _SNAPSHOT_FOLDER_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        **dict(zip(MONTH_KEY, (year.try_cast(INTEGER), month.try_cast(INTEGER)))),
        "dt_carga": to_day(day),
    }


def read_records(
    spark: SparkSession,
    root: str,
    files_df: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per array element: its file's columns, ``record_position``, ``malformed`` and ``registro``.

    Reads the files in ``files_df``, which defaults to :func:`list_archived_files`. A file that is not exactly one
    UTF-8 JSON array yields a single row with position 0 and ``malformed`` set, or fails the job if ``strict``.
    JSON arrays are not splittable, so each file is read by a single task.
    """

    def build_record_struct(position: Column, record: Column) -> Column:
        return struct(
            position.cast(INTEGER).alias("record_position"),
            (position == 0).alias("malformed"),
            record.cast(TEXT).alias("registro"),
        )

    elements = transform(
        json_text.elements(col("text")),
        lambda record, index: build_record_struct(index + 1, record),
    )
    if strict:
        on_malformed = raise_error(concat(lit("not a JSON array: "), "caminho"))
    else:
        on_malformed = array(build_record_struct(lit(0), lit(None)))
    files_df = list_archived_files(spark, root) if files_df is None else files_df
    text_df = files.read(files_df, root).withColumn(
        "text", try_validate_utf8(col("content").cast(TEXT))
    )
    return text_df.select(*files_df.columns, inline(coalesce(elements, on_malformed)))
