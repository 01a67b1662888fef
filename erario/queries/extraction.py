"""Queries that ingest recorded API responses and archived files into Bronze and process them through to Gold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.functions.measures import EXPENSE_COUNT, MEMBER_COUNT
from erario.jobs import extract
from erario.jobs.refresh import STAGES, MonthlyRefresh, refresh_from_bronze
from erario.plans import cleaning, star, views
from erario.queries.sandbox import (
    DEFAULT_MONTH,
    LOAD_DAY,
    LOADED_AT,
    RECORDED_MONTHS,
    create_empty_lake,
    create_empty_warehouse,
    failure_logged,
    restore_lake,
)
from erario.runtime import create_small_df
from erario.schema import (
    DATE,
    EXPENSES,
    FACT_TABLE,
    GOLD_TABLES,
    INTEGER,
    MEMBER_ID,
    MEMBER_TABLE,
    MEMBERS,
    MONTH_KEY,
    MONTH_COLUMNS,
    NET_AMOUNT,
    TEXT,
    Field,
    Month,
)
from erario.sources import array_files, paging
from erario.sources.api import MONTH_PARAMETERS, RecordedApi
from erario.sources.bronze import BronzeTables
from erario.sources.tables import collect_months


def source_paginated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pagination status, request cost and records fetched per endpoint and month in the request log."""
    return (
        _summarise_recorded_scans(spark, RecordedApi(data_dir))
        .drop("failed_page")
        .withColumnsRenamed(MONTH_PARAMETERS)
    )


def extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw member list to Bronze and return it in source order. Empty if any page fails."""
    lake = create_empty_lake(spark)
    with failure_logged():
        extract.extract_members(RecordedApi(data_dir), lake, LOAD_DAY)
    records = lake.bronze.read(MEMBERS.name, lake.bronze.latest_members())
    records = cleaning.with_typed_fields(
        records, (Field("id", "id", TEXT), Field("nome", "nome", TEXT))
    )
    return records.select(
        col("posicao").alias("member_position"), "id", "nome", "dt_carga", "registro"
    )


def extract_expenses(
    spark: SparkSession,
    data_dir: str,
    month: Month = DEFAULT_MONTH,
    member_limit: int = 0,
) -> DataFrame:
    """Extract a month's raw expenses to Bronze and return them with their member ids. Empty if the run aborts."""
    lake = create_empty_lake(spark)
    with failure_logged():
        extract.extract_expenses(
            RecordedApi(data_dir), lake, month, LOAD_DAY, member_limit
        )
    output_cols = [MEMBER_ID, "cod_documento", NET_AMOUNT]
    records = cleaning.parse_records(
        lake.bronze.read(EXPENSES.name, lake.bronze.latest_expenses()),
        EXPENSES,
        output_cols,
    )
    return records.select(*extract.fetch_order_columns(), *output_cols, "registro")


def extract_first_members(
    spark: SparkSession,
    data_dir: str,
    month: Month = DEFAULT_MONTH,
    member_limit: int = 5,
) -> DataFrame:
    """Smoke test expense extraction, returning a scan result for each of the first ``member_limit`` list entries."""
    api = RecordedApi(data_dir)
    lake = create_empty_lake(spark)
    with failure_logged():
        scans = extract.list_scans(
            extract.fetch_members(api, spark), month, member_limit
        )
        (snapshot,) = extract.land_scans(
            api, lake, scans, [month], LOAD_DAY, objects_only=False
        ).snapshots
        return extract.get_scan_results(lake, scans, snapshot)
    return create_small_df(spark, extract.SCAN_RESULT_COLUMNS)


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed members that were fully extracted per month, to verify that totals are complete."""
    api = RecordedApi(data_dir)
    members = create_small_df(spark, {"registro": TEXT})
    with failure_logged():
        members = extract.fetch_members(api, spark)
    return extract.compute_scan_coverage(members, _summarise_recorded_scans(spark, api))


def retry_failed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log, retry each failed scan once, and return one row per retry with its outcome."""
    api = RecordedApi(data_dir)
    lake = create_empty_lake(spark)
    scans = extract.get_scans_from_log(api.expense_log(spark))
    months = collect_months(scans)
    extract.land_scans(api, lake, scans, months, LOAD_DAY, objects_only=False)
    return extract.retry_failed_scans(
        api, lake, months, objects_only=False
    ).withColumnsRenamed(MONTH_PARAMETERS)


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record with its source file and position, plus one marker row per unreadable file."""
    root = restore_lake(spark, data_dir, "bronze_arquivos").root
    output_cols = [MEMBER_ID, "ano", "mes", "nome_fornecedor", NET_AMOUNT]
    return cleaning.parse_records(
        array_files.read_records(spark, root), EXPENSES, output_cols
    ).drop("registro")


def sink_bronze_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots, rewrite those of the latest load date, and count the records per snapshot partition."""
    source = BronzeTables(spark, data_dir)
    lake = create_empty_lake(spark)
    snapshots = source.listing()
    latest_load_date = max((snapshot.day for snapshot in snapshots), default=None)
    lake.bronze.write_from(source, snapshots)
    lake.bronze.write_from(
        source, [snapshot for snapshot in snapshots if snapshot.day == latest_load_date]
    )
    latest_in_period = F.max("dt_carga").over(
        Window.partitionBy("entidade", *MONTH_KEY)
    )
    return lake.bronze.record_counts(lake.bronze.listing()).withColumn(
        "is_latest", col("dt_carga") == latest_in_period
    )


def refresh_period(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Run the full pipeline for one month and return the member ranking. Empty if the run is rejected."""
    job = _refresh(spark, data_dir, month)
    with failure_logged():
        job.run()
        return job.warehouse.table("vw_ranking_deputados")
    empty_dfs = [
        create_small_df(spark, entity.silver_columns) for entity in (EXPENSES, MEMBERS)
    ]
    return views.evaluate("vw_ranking_deputados", *empty_dfs)


def refresh_from_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from a lake of JSON array files, skipping extraction, and return each month's status and Gold metrics."""
    lake = restore_lake(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    status_by_month = refresh_from_bronze(
        lake, create_empty_lake(spark), warehouse, LOADED_AT
    )
    rows = [
        (*snapshot.period, snapshot.day, status_by_month[snapshot.period])
        for snapshot in lake.bronze.latest_expenses()
    ]
    status_df = create_small_df(
        spark, {**MONTH_COLUMNS, "dt_carga": DATE, "status": TEXT}, rows
    )
    fact, members = (
        (
            warehouse.table(name)
            if warehouse.exists(name)
            else create_small_df(spark, GOLD_TABLES[name])
        )
        for name in (FACT_TABLE, MEMBER_TABLE)
    )
    metrics = status_df.join(
        star.monthly_metrics(fact, members), list(MONTH_KEY), "left"
    )
    return metrics.fillna(0, [EXPENSE_COUNT, MEMBER_COUNT, "unmatched_expenses"])


def resume_staged_run(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = RECORDED_MONTHS
) -> DataFrame:
    """Run the five stages separately for each month and return their results.

    The run for ``DEFAULT_MONTH`` stops after ``transform`` and is then resumed.
    """
    base_job = _refresh(spark, data_dir, months[0])
    rows = []
    for month in months:
        job = replace(base_job, month=month)
        with failure_logged():
            for stage in (
                STAGES[: STAGES.index("transform") + 1]
                if month == DEFAULT_MONTH
                else STAGES
            ):
                job.run_stage(stage)
            resumed_job = replace(job, api=None)
            for stage in [
                result.stage
                for result in resumed_job.progress()
                if result.status != "done"
            ]:
                resumed_job.run_stage(stage)
        rows += [(*month, *result) for result in job.progress()]
    return create_small_df(
        spark,
        {**MONTH_COLUMNS, "stage": TEXT, "status": TEXT, "expense_rows": INTEGER},
        rows,
    )


def _summarise_recorded_scans(spark: SparkSession, api: RecordedApi) -> DataFrame:
    return paging.summarise(
        paging.read_pages(api.expense_log(spark), api.paging), api.paging
    )


def _refresh(spark: SparkSession, data_dir: str, month: Month) -> MonthlyRefresh:
    lake = create_empty_lake(spark)
    published_lake = create_empty_lake(spark)
    return MonthlyRefresh(
        RecordedApi(data_dir),
        lake,
        published_lake,
        create_empty_warehouse(spark),
        month,
        LOADED_AT,
    )
