"""Claim-level audits: amount reconciliation, duplicate receipts, refunds and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    try_divide,
    unix_date,
    when,
)

from erario.functions.measures import (
    EXPENSE_COUNT,
    MEMBER_COUNT,
    zero_if_null,
    spending_aggregates,
)
from erario.functions.suppliers import has_supplier
from erario.operators.dedup import find_duplicate_candidates
from erario.operators.joins import lookup
from erario.operators.ordered import ceiling_join, order_statistics
from erario.runtime import materialize
from erario.schema import (
    CATEGORY,
    MEMBER_ID,
    MONTH_KEY,
    NET_AMOUNT,
    SUPPLIER_ID,
    TOTAL_TYPE,
)

GROSS_AMOUNT = "valor_documento"
DISALLOWED_AMOUNT = "valor_glosa"
ISSUE_DATE = "data_documento"
ACCOUNT_KEY = (MEMBER_ID, SUPPLIER_ID)


def reconcile_amounts(expenses: DataFrame) -> DataFrame:
    """Report how often and by how much net differs from gross minus disallowed, per month and category."""
    discrepancy = col(GROSS_AMOUNT) - col(DISALLOWED_AMOUNT) - col(NET_AMOUNT)
    is_complete = (
        col(GROSS_AMOUNT).isNotNull()
        & col(DISALLOWED_AMOUNT).isNotNull()
        & col(NET_AMOUNT).isNotNull()
    )
    disallowed_total, gross_total = (
        F.sum(when(is_complete, col(column))).cast("double")
        for column in (DISALLOWED_AMOUNT, GROSS_AMOUNT)
    )
    return expenses.groupBy(*MONTH_KEY, CATEGORY).agg(
        count("*").alias(EXPENSE_COUNT),
        count_if(~is_complete).alias("incomplete"),
        count_if(discrepancy != 0).alias("mismatched"),
        zero_if_null(F.sum(discrepancy)).alias("total_gap"),
        try_divide(disallowed_total, gross_total).alias("disallowed_share"),
    )


def duplicate_receipts(expenses: DataFrame) -> DataFrame:
    """Find receipts used in multiple claims, with the excess amount claimed. Instalments count as one claim."""
    receipt_key = (SUPPLIER_ID, "num_documento", ISSUE_DATE, GROSS_AMOUNT)
    has_valid_key = (
        has_supplier()
        & (col("num_documento") != "")
        & col(ISSUE_DATE).isNotNull()
        & (col(GROSS_AMOUNT) > 0)
    )
    return (
        find_duplicate_candidates(expenses.filter(has_valid_key), receipt_key)
        .select(*receipt_key, MEMBER_ID, "cod_documento", "cod_lote")
        .distinct()
        .groupBy(*receipt_key)
        .agg(count("*").alias("claims"), count_distinct(MEMBER_ID).alias(MEMBER_COUNT))
        .filter(col("claims") > 1)
        .withColumn(
            "excess_amount", (col(GROSS_AMOUNT) * (col("claims") - 1)).cast(TOTAL_TYPE)
        )
    )


def instalment_gaps(expenses: DataFrame) -> DataFrame:
    """Find documents that are missing an instalment number below their highest stored one."""
    instalments = expenses.filter(
        (col("parcela") > 0) & col("cod_documento").isNotNull()
    )
    max_instalment = F.max("parcela")
    return (
        instalments.groupBy(MEMBER_ID, "cod_documento")
        .agg(
            max_instalment.alias("last_instalment"),
            (max_instalment - count_distinct("parcela")).alias("missing"),
            *spending_aggregates()
        )
        .filter(col("missing") > 0)
    )


def match_refunds(expenses: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Match each distinct refund to the charge it most likely reverses, if any.

    The match is the latest charge for the same member and supplier within the lookback period that is
    at least the refunded amount; ties go to the smallest charge. The date is selected from daily maxima
    and the amount by a sorted merge, avoiding a cross product of refunds and charges on hot accounts.
    """
    eligible_expenses = expenses.filter(
        has_supplier() & col(MEMBER_ID).isNotNull() & col(ISSUE_DATE).isNotNull()
    )
    eligible_expenses = eligible_expenses.select(*ACCOUNT_KEY, ISSUE_DATE, NET_AMOUNT)
    refunds = (
        eligible_expenses.filter(col(NET_AMOUNT) < 0)
        .groupBy(*eligible_expenses.columns)
        .agg(count("*").alias("refund_rows"))
    )
    refunds = materialize(refunds, "refunds")

    charges = eligible_expenses.filter(col(NET_AMOUNT) > 0).withColumnsRenamed(
        {ISSUE_DATE: "charge_date", NET_AMOUNT: "charge_amount"}
    )
    charges = lookup(
        charges, refunds.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi"
    )
    charges = materialize(charges.distinct(), "charges")

    refunds_with_charge_date = _with_charge_date(
        refunds.withColumn("refunded", -col(NET_AMOUNT)), charges, lookback_days
    )
    return ceiling_join(
        refunds_with_charge_date,
        charges,
        [*ACCOUNT_KEY, "charge_date"],
        "refunded",
        "charge_amount",
    ).drop("refunded")


def _with_charge_date(
    refunds: DataFrame, charges: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the latest date in each refund's lookback period with a charge of at least the refunded amount."""

    def to_date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / (lookback_days + 1))

    # Each date bucket spans one lookback period, so a charge can only match refunds in its own bucket or the next.
    daily_maxima = (
        charges.groupBy(*ACCOUNT_KEY, "charge_date")
        .agg(F.max("charge_amount").alias("largest"))
        .withColumn(
            "stretch",
            explode(
                array(to_date_bucket("charge_date"), to_date_bucket("charge_date") + 1)
            ),
        )
    )
    join_condition = datediff(ISSUE_DATE, "charge_date").between(0, lookback_days) & (
        col("largest") >= col("refunded")
    )
    return (
        lookup(
            refunds.withColumn("stretch", to_date_bucket(ISSUE_DATE)),
            daily_maxima,
            [*ACCOUNT_KEY, "stretch"],
            where=join_condition,
        )
        .groupBy(*refunds.columns)
        .agg(F.max("charge_date").alias("charge_date"))
    )


def find_outliers(expenses: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find charges above their category's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``."""
    charges = expenses.filter(col(NET_AMOUNT) > 0).select(
        *MONTH_KEY, MEMBER_ID, "cod_documento", CATEGORY, NET_AMOUNT
    )
    rank_fns = {
        "q1": lambda size: ceil(size / 4),
        "q3": lambda size: ceil(size * 3 / 4),
    }
    upper_fence = (
        (col("q3") + iqr_multiplier * (col("q3") - col("q1")))
        .cast(TOTAL_TYPE)
        .alias("fence")
    )
    category_fences = materialize(
        order_statistics(charges, [CATEGORY], NET_AMOUNT, rank_fns).select(
            CATEGORY, upper_fence
        ),
        "fences",
    )
    return lookup(
        charges,
        category_fences,
        [CATEGORY],
        "inner",
        nulls_match=True,
        where=col(NET_AMOUNT) > col("fence"),
    )
