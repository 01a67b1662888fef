"""Parse raw JSON records into typed, deduplicated rows."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from erario.functions import json_text
from erario.functions.coerce import coerce
from erario.operators.dedup import keep_first, keep_last
from erario.runtime import repartition_small_input
from erario.schema import Entity, Field


def clean(
    raw_df: DataFrame,
    entity: Entity,
    loaded_at: datetime,
    order: Sequence[str] = ("posicao",),
) -> DataFrame:
    """Transform raw records into Silver rows. The input must hold one snapshot per reference month."""
    return add_load_timestamp(
        deduplicate(parse_records(raw_df, entity), entity, order), entity, loaded_at
    )


def parse_records(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse the JSON in ``registro`` and add its fields as typed columns, limited to ``columns`` if given.

    Field names are case-sensitive. Unknown fields are dropped; missing and unparseable ones become null,
    as do all fields of a record that is not a well-formed JSON object.
    """
    return with_typed_fields(
        raw_df,
        [
            field
            for field in entity.fields
            if columns is None or field.column in columns
        ],
    )


def deduplicate(
    df: DataFrame, entity: Entity, order: Sequence[str] = ("posicao",)
) -> DataFrame:
    """Deduplicate by key and reference month, keeping the first record for members and the last for expenses."""
    dedup_fn = keep_first if entity.keep == "first" else keep_last
    return dedup_fn(df, [*entity.key, *entity.period], order)


def add_load_timestamp(df: DataFrame, entity: Entity, loaded_at: datetime) -> DataFrame:
    """Add the same load timestamp to every typed row and select the Silver columns."""
    return df.withColumn("data_carga", lit(loaded_at)).select(*entity.silver_columns)


def with_typed_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add typed columns as :func:`parse_records` does, for an arbitrary list of fields."""
    return with_raw_fields(raw_df, fields).select(
        *raw_df.columns, *(value_of(field).alias(field.column) for field in fields)
    )


def with_raw_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extract ``fields`` into the ``_texts`` column read by :func:`get_field_text` and :func:`value_of`."""
    # The explode ensures each record is parsed once. With a plain projection, every filter would parse it again.
    return repartition_small_input(raw_df).withColumn(
        "_texts", explode(array(_extract_field_texts(tuple(fields))))
    )


def get_field_text(field: Field) -> Column:
    """Return a field's raw text, or null if the field is missing or null."""
    return col("_texts")[field.source]


@cache
def value_of(field: Field) -> Column:
    """Return a field's typed value. Cached because building the expression takes hundreds of JVM calls."""
    return coerce(get_field_text(field), field.kind)


@cache
def _extract_field_texts(fields: tuple[Field, ...]) -> Column:
    return json_text.extract_json_fields(
        col("registro"), [field.source for field in fields]
    )
