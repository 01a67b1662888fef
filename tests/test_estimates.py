"""Tests comparing sketch estimates with exact results, on input large enough to force approximation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from erario.plans import estimates
from erario.queries import gold, suppliers
from erario.schema import (
    AMOUNT_TYPE,
    CATEGORY,
    MEMBER_ID,
    MONTH_KEY,
    NET_AMOUNT,
    SUPPLIER_ID,
)
from erario.sources import exports


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> str:
    """Write skewed synthetic expenses: one supplier with a third of the rows, three near 1%, and a long tail."""
    row_id = col("id")
    hash_bucket = pmod(xxhash64(row_id), lit(30_000))
    supplier = (
        when(hash_bucket < 10_000, "hot")
        .when(hash_bucket < 10_315, "just above")
        .when(hash_bucket < 10_570, "just below")
        .when(hash_bucket < 10_855, "in between")
        .otherwise(row_id.cast("string"))
    )
    output_dir = tmp_path_factory.mktemp("large")
    spark.range(400_000, numPartitions=5).select(
        (row_id % 70_001).alias(MEMBER_ID),
        supplier.alias(SUPPLIER_ID),
        (xxhash64(row_id) % 10**17 / 100).cast(AMOUNT_TYPE).alias(NET_AMOUNT),
        (2024 + row_id % 2).alias("ano_referencia"),
        (1 + row_id % 3).alias("mes_referencia"),
    ).write.parquet(str(output_dir / "despesas.parquet"))
    return str(output_dir)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rollup = exports.expenses(spark, data_dir).rollup(*MONTH_KEY)
    exact = rollup.agg(
        F.count("*"), count_distinct(MEMBER_ID), count_distinct(SUPPLIER_ID)
    )
    exact = {row[:2]: row[2:] for row in exact.collect()}
    estimated = {
        row[:2]: row[2:]
        for row in gold.approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == row_count
        assert estimated[period][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    quantiles_df = gold.approx_amount_quantiles(spark, data_dir)
    amounts_df = exports.expenses(spark, data_dir).filter(col(NET_AMOUNT).isNotNull())
    group_keys = ["ano_referencia", CATEGORY]
    assert quantiles_df.count() == amounts_df.select(*group_keys).distinct().count()

    joined_df = quantiles_df.join(
        amounts_df,
        [quantiles_df[key].eqNullSafe(amounts_df[key]) for key in group_keys],
    )
    for name, quantile in estimates.QUANTILES.items():
        rank_bounds = (
            count_if(col(NET_AMOUNT) < col(name)) + 1,
            count_if(col(NET_AMOUNT) <= col(name)),
        )
        ranks_df = joined_df.groupBy(
            *(quantiles_df[key] for key in group_keys), "amounts"
        ).agg(F.count("*"), *rank_bounds)
        for *_, reported_count, row_count, min_rank, max_rank in ranks_df.collect():
            tolerance = 1 + row_count / 1000
            assert reported_count == row_count and min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row_count <= max_rank + tolerance


def test_frequent_suppliers_has_no_false_negatives(spark, data_dir):
    with_supplier_df = exports.expenses(spark, data_dir).filter(col(SUPPLIER_ID) != "")
    total = with_supplier_df.count()
    candidate_counts = dict(
        with_supplier_df.groupBy(SUPPLIER_ID)
        .count()
        .filter(col("count") >= 0.009 * total)
        .collect()
    )
    actual = suppliers.frequent_suppliers(spark, data_dir).collect()
    assert (
        {
            supplier_id
            for supplier_id, count in candidate_counts.items()
            if count >= 0.01 * total
        }
        <= {row[0] for row in actual}
        <= set(candidate_counts)
    )
    for supplier_id, estimate, reported_total in actual:
        assert (
            reported_total == total
            and abs(estimate - candidate_counts[supplier_id]) <= total / 1000
        )
