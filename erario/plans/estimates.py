"""Approximate aggregates from mergeable sketches, using a single scan, fixed memory and minimal shuffle."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    transform,
    when,
    xxhash64,
)

from erario.functions.measures import EXPENSE_COUNT
from erario.functions.suppliers import has_supplier
from erario.schema import (
    AMOUNT_TYPE,
    CATEGORY,
    INTEGER,
    MEMBER_ID,
    MONTH_KEY,
    MONTH_COLUMNS,
    NET_AMOUNT,
    SUPPLIER_ID,
)

# 2**14 registers: 16 KB at most, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Gives a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_COLUMNS = {
    **MONTH_COLUMNS,
    EXPENSE_COUNT: INTEGER,
    "members": "binary",
    "suppliers": "binary",
}


def monthly_sketches(expenses: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of members and suppliers for each reference month."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    return expenses.groupBy(*MONTH_KEY).agg(
        count("*").alias(EXPENSE_COUNT),
        build_hll_sketch(MEMBER_ID).alias("members"),
        build_hll_sketch(SUPPLIER_ID).alias("suppliers"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members and suppliers per month, per year and overall from any range of monthly sketches."""
    return sketches.rollup(*MONTH_KEY).agg(
        F.sum(EXPENSE_COUNT).alias(EXPENSE_COUNT),
        hll_sketch_estimate(hll_union_agg("members")).alias("approx_deputados"),
        hll_sketch_estimate(hll_union_agg("suppliers")).alias("approx_fornecedores"),
    )


def amount_quantiles(expenses: DataFrame) -> DataFrame:
    """Estimate net amount quantiles per year and category. Each estimate is a value present in the data."""
    # Use integer cents to avoid the precision loss of doubles.
    sketch = kll_sketch_agg_bigint(
        (col(NET_AMOUNT) * 100).cast(INTEGER), QUANTILE_SKETCH_SIZE
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit(list(QUANTILES.values()))
    )
    quantile_amounts = transform(
        quantile_cents,
        lambda cents: (cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE),
    )
    return (
        expenses.filter(col(NET_AMOUNT).isNotNull())
        .groupBy("ano_referencia", CATEGORY)
        .agg(count("*").alias("amounts"), quantile_amounts.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_suppliers(expenses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all suppliers that appear in at least ``min_share`` of the expenses.

    The result may include false positives whose share is at least 90% of ``min_share``.
    """
    # Tracking 100 / min_share suppliers keeps the error below 3% of min_share, on either side of the cutoff.
    cutoff = 0.95 * min_share
    top_suppliers = call_function(
        "approx_top_k",
        col(SUPPLIER_ID),
        lit(ceil(2 / min_share)),
        lit(ceil(100 / min_share)),
    )
    return (
        expenses.filter(has_supplier())
        .agg(top_suppliers.alias("top"), count("*").alias("total_despesas"))
        .select(inline("top").alias(SUPPLIER_ID, "approx_despesas"), "total_despesas")
        .filter(col("approx_despesas") >= cutoff * col("total_despesas"))
    )
