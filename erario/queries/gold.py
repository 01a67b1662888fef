"""Staging, the star schema, its views, and the reports and summaries built on it."""

from pyspark.sql import DataFrame, SparkSession

from erario.functions.months import in_months
from erario.jobs import gold, staging, summary
from erario.plans import estimates, reports, star, views
from erario.queries.sandbox import (
    create_empty_lake,
    create_empty_warehouse,
    restore_silver,
)
from erario.runtime import scratch_folder, create_small_df
from erario.schema import (
    CATEGORY,
    EXPENSES,
    MEMBER_ID,
    MEMBERS,
    MONTH_KEY,
    NET_AMOUNT,
    SUPPLIER_ID,
    Month,
)
from erario.sources.bronze import BronzeTables
from erario.sources.exports import expenses, members
from erario.sources.tables import MonthlyTable

# (table, months, write mode) tuples that exercise the write modes on empty and populated tables.
STAGING_LOADS = (
    (MEMBERS.name, None, "truncate"),
    (EXPENSES.name, [Month(2026, 1)], "if_empty"),
    (EXPENSES.name, [Month(2026, 3)], "truncate"),
    (EXPENSES.name, [Month(2026, 2)], "append"),
    (EXPENSES.name, [Month(2026, 1)], "if_empty"),
)


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each load in :data:`STAGING_LOADS` and report its effect on the staging table."""
    lake = create_empty_lake(spark)
    warehouse = create_empty_warehouse(spark)
    restore_silver(lake, data_dir)
    results = [
        result
        for load_args in STAGING_LOADS
        for result in staging.load_staging(lake, warehouse, *load_args)
    ]
    rows = [(step, *result) for step, result in enumerate(results, 1)]
    return create_small_df(spark, {"step": "int", **staging.LOAD_RESULT_COLUMNS}, rows)


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema to an empty warehouse and return the size of each table."""
    warehouse = create_empty_warehouse(spark)
    gold.build_tables(warehouse, members(spark, data_dir), expenses(spark, data_dir))
    return gold.get_table_sizes(warehouse)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and return their row counts and totals, to verify that no expense is lost or duplicated."""
    warehouse = create_empty_warehouse(spark)
    gold.build_tables(warehouse, members(spark, data_dir), expenses(spark, data_dir))
    gold.create_views(warehouse)
    return gold.get_view_totals(warehouse)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per member and month after an incremental refresh of only the stale months."""
    lake = create_empty_lake(spark)
    summary.build_summary(expenses(spark, data_dir), lake)
    refreshed_months = summary.refresh_summary(BronzeTables(spark, data_dir), lake)
    return lake.member_summary.read().withColumn(
        "refreshed", in_months(refreshed_months)
    )


def dim_deputado(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members, including those without expenses."""
    return star.member_dimension(members(spark, data_dir))


def dim_partido(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct parties that members belong to."""
    return star.party_dimension(members(spark, data_dir))


def dim_fornecedor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tax id and supplier name pairs found in the expenses."""
    return star.supplier_dimension(expenses(spark, data_dir))


def dim_tipo_despesa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct expense categories."""
    return star.category_dimension(expenses(spark, data_dir))


def fato_despesas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all expenses to the fact table, partitioned by reference month, and read them back."""
    warehouse = create_empty_warehouse(spark)
    gold.write_fact(warehouse, expenses(spark, data_dir))
    return gold.read_fact(warehouse)


def join_fact_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise expenses with member labels for tools that cannot join. Unmatched members are flagged."""
    fact = expenses(spark, data_dir).select(
        *MONTH_KEY, MEMBER_ID, "cod_documento", CATEGORY, SUPPLIER_ID, NET_AMOUNT
    )
    return star.join_members(fact, members(spark, data_dir))


def vw_kpis_gerais(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with overall counts, totals and the average claim amount."""
    return views.evaluate("vw_kpis_gerais", expenses(spark, data_dir))


def vw_ranking_deputados(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and claim count per member. Unmatched members are grouped into one row."""
    return views.evaluate(
        "vw_ranking_deputados", expenses(spark, data_dir), members(spark, data_dir)
    )


def vw_ranking_partidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and the number of members with claims per party."""
    return views.evaluate(
        "vw_ranking_partidos", expenses(spark, data_dir), members(spark, data_dir)
    )


def vw_ranking_ufs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and the number of members with claims per state."""
    return views.evaluate(
        "vw_ranking_ufs", expenses(spark, data_dir), members(spark, data_dir)
    )


def vw_ranking_fornecedores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending and member count per supplier. Name variants are not merged."""
    return views.evaluate("vw_ranking_fornecedores", expenses(spark, data_dir))


def vw_ranking_tipos_despesa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending and the average claim amount per category."""
    return views.evaluate("vw_ranking_tipos_despesa", expenses(spark, data_dir))


def vw_evolucao_mensal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spending, using the month stated on the records."""
    return views.evaluate("vw_evolucao_mensal", expenses(spark, data_dir))


def report_total_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all net amounts."""
    return reports.total_net(expenses(spark, data_dir))


def report_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per member in descending order, merging members with the same name, party and state."""
    return reports.by_member_name(expenses(spark, data_dir), members(spark, data_dir))


def report_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per category in descending order."""
    return reports.by_category(expenses(spark, data_dir))


def report_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per supplier in descending order."""
    return reports.by_supplier(expenses(spark, data_dir))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per month in chronological order."""
    return reports.by_month(expenses(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a spending cube for dashboards that filter on any of year, party, state and category."""
    return reports.spend_cube(expenses(spark, data_dir), members(spark, data_dir))


def category_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot spending to one row per year and category, with one column per month."""
    return reports.category_by_month(expenses(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active members and suppliers per month, per year and overall from stored sketches."""
    sketches = MonthlyTable(
        spark, scratch_folder(spark, "sketches"), estimates.SKETCH_COLUMNS
    )
    sketches.replace(estimates.monthly_sketches(expenses(spark, data_dir)))
    return estimates.distinct_counts(sketches.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of claim amounts per year and category."""
    return estimates.amount_quantiles(expenses(spark, data_dir))
