"""Rank expenses by anomaly score.

Each log amount is compared with three baselines within its category: overall, per member and per supplier.
The member and supplier baselines are leave-one-out means, smoothed towards a prior to handle small samples:
the mean for the member's state and for the whole category, respectively. A fourth signal measures how rarely
the supplier bills the category. Only amounts above the baseline count as anomalous.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    sqrt,
    when,
)

from erario.functions.suppliers import has_supplier
from erario.operators.joins import hot_keys, lookup
from erario.operators.ordered import add_row_numbers
from erario.plans.star import add_member_labels
from erario.runtime import run_in_parallel, materialize
from erario.schema import CATEGORY, MEMBER_ID, MONTH_KEY, NET_AMOUNT, SUPPLIER_ID

# Weight of the prior mean, as an equivalent number of expenses.
PRIOR_EXPENSES = 5
# Lower bound on the standard deviation, so z-scores stay defined even in a category with one fixed price.
MIN_SPREAD = 0.1

RARITY = "rare_for_supplier"
_IDENTITY_COLUMNS = (
    *MONTH_KEY,
    MEMBER_ID,
    "nome_deputado",
    "cod_documento",
    SUPPLIER_ID,
    CATEGORY,
    NET_AMOUNT,
)


def rank_expenses(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Return every expense with its signals, their combined ``score``, the main ``reason`` and its ``anomaly_rank``.

    The signals and the score are in standard deviations. Rank 1 is the most anomalous.
    """
    df = expenses.withColumn("size", log(F.abs(NET_AMOUNT)))
    member_baselines, supplier_baselines = run_in_parallel(
        expenses.sparkSession,
        lambda: _compute_member_baselines(df, members),
        lambda: _compute_supplier_baselines(df),
    )
    # A row id assigned at the scan is stable across retries and lets even identical rows be ranked in different tasks.
    df = df.withColumn("row", monotonically_increasing_id())
    for baselines, join_key in (
        (member_baselines, [MEMBER_ID, CATEGORY]),
        (supplier_baselines, [SUPPLIER_ID, CATEGORY]),
    ):
        df = lookup(
            df,
            baselines,
            join_key,
            nulls_match=True,
            hot=partial(hot_keys, expenses, join_key),
        )

    log_amount = col("size")

    def z_score(baseline: Column) -> Column:
        return (log_amount - baseline) / col("spread")

    def leave_one_out_mean(entity: str, prior_column: str) -> Column:
        return _smoothed_mean(
            col(f"{entity}_sum") - log_amount,
            col(f"{entity}_amounts") - 1,
            col(prior_column),
        )

    z_scores = {
        "high_for_category": z_score(col("category_mean")),
        "high_for_member": when(
            col(MEMBER_ID).isNotNull(),
            z_score(leave_one_out_mean("member", "state_mean")),
        ),
        "high_for_supplier": z_score(leave_one_out_mean("supplier", "category_mean")),
    }
    clipped_signals = {name: greatest(name, lit(0.0)) for name in (*z_scores, RARITY)}
    # The three z-scores measure the same amount, so together they get the same weight as the rarity signal.
    score = sqrt(
        sum(clipped_signals[name] ** 2 for name in z_scores) / len(z_scores)
        + clipped_signals[RARITY] ** 2
    )
    max_signal = nullif(greatest(*clipped_signals.values()), lit(0.0))
    reason = coalesce(
        *(when(value == max_signal, name) for name, value in clipped_signals.items())
    )
    scored = df.withColumns(z_scores).withColumns({"score": score, "reason": reason})
    scored = scored.select(
        *_IDENTITY_COLUMNS, *clipped_signals, "score", "reason", "row"
    )
    return add_row_numbers(
        scored, [desc("score"), *_IDENTITY_COLUMNS, "row"], "anomaly_rank"
    ).drop("row")


def _smoothed_mean(log_sum: Column, count: Column, prior_mean: Column) -> Column:
    return (log_sum + PRIOR_EXPENSES * prior_mean) / (count + PRIOR_EXPENSES)


def _compute_member_baselines(df: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate log amounts per member and category, and join the state and category baselines."""
    member_stats = df.groupBy(MEMBER_ID, CATEGORY).agg(
        F.count("size").alias("member_amounts"),
        F.sum("size").alias("member_sum"),
        F.sum(col("size") * col("size")).alias("squares"),
    )
    member_stats = materialize(add_member_labels(member_stats, members), "member-sums")

    count = F.sum("member_amounts")
    log_sum = F.sum("member_sum")
    mean = log_sum / count
    stddev = greatest(
        sqrt(F.abs(F.sum("squares") / count - mean * mean)), lit(MIN_SPREAD)
    )
    category_stats = member_stats.groupBy(CATEGORY).agg(
        mean.alias("category_mean"), stddev.alias("spread")
    )
    state_stats = member_stats.groupBy("sigla_uf", CATEGORY).agg(
        count.alias("state_amounts"), log_sum.alias("state_sum")
    )

    baselines = lookup(member_stats, category_stats, [CATEGORY], nulls_match=True)
    baselines = lookup(baselines, state_stats, ["sigla_uf", CATEGORY], nulls_match=True)
    state_mean = _smoothed_mean(
        col("state_sum"), col("state_amounts"), col("category_mean")
    ).alias("state_mean")
    columns = (
        MEMBER_ID,
        CATEGORY,
        "nome_deputado",
        "member_amounts",
        "member_sum",
        "category_mean",
        "spread",
    )
    return materialize(baselines.select(*columns, state_mean), "member-norms")


def _compute_supplier_baselines(df: DataFrame) -> DataFrame:
    """Aggregate log amounts per supplier and category, and score how rare the category is for that supplier."""
    # Each supplier's window partition holds only one row per category.
    frequency_ratio = F.max(F.count("*")).over(
        Window.partitionBy(SUPPLIER_ID)
    ) / F.count("*")
    # Convert the ratio to the z-score at which a normal density falls below its peak by the same factor.
    rarity = sqrt(2 * log(frequency_ratio)).alias(RARITY)
    aggregates = (
        F.count("size").alias("supplier_amounts"),
        F.sum("size").alias("supplier_sum"),
    )
    return materialize(
        df.filter(has_supplier())
        .groupBy(SUPPLIER_ID, CATEGORY)
        .agg(*aggregates, rarity),
        "supplier-norms",
    )
