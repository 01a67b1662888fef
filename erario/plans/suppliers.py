"""Supplier validation, entity resolution and spending distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from erario.functions.measures import (
    EXPENSE_COUNT,
    NET_TOTAL,
    spending_rollup_aggregates,
    spending_aggregates,
    sum_amount,
)
from erario.functions.months import month_from_serial, month_serial
from erario.functions.suppliers import (
    extract_digits,
    has_supplier,
    tax_id_is_valid,
    classify_tax_id,
)
from erario.functions.text import normalise_text
from erario.operators.components import connected_components
from erario.operators.dedup import top_n_per_key
from erario.operators.edit_distance import one_edit_pairs
from erario.operators.joins import lookup
from erario.operators.ordered import running_totals
from erario.runtime import materialize
from erario.schema import CATEGORY, MEMBER_ID, NET_AMOUNT, SUPPLIER_ID

SUPPLIER_NAME = "nome_fornecedor"

# A supplier qualifies for a tier if the cumulative share of higher-ranked suppliers is below its threshold.
TIER_A_PERCENT = 80
TIER_B_PERCENT = 95


def validate_tax_ids(expenses: DataFrame) -> DataFrame:
    """Return each raw tax id with its digits, type, validity and total spending."""
    digits = col("digits")
    return (
        expenses.filter(col(SUPPLIER_ID).isNotNull())
        .groupBy(SUPPLIER_ID)
        .agg(extract_digits(SUPPLIER_ID).alias("digits"), *spending_aggregates())
        .withColumns(
            {"kind": classify_tax_id(digits), "valid": tax_id_is_valid(digits)}
        )
        .select(SUPPLIER_ID, digits, "kind", "valid", NET_TOTAL, EXPENSE_COUNT)
    )


def master(expenses: DataFrame) -> DataFrame:
    """Build the supplier master table: one row per digits-only tax id, with its most frequent name."""
    name_sort_key = when(
        col(SUPPLIER_NAME).isNotNull(), struct(-col(EXPENSE_COUNT), SUPPLIER_NAME)
    )
    return (
        _spend_by_name_variant(expenses)
        .groupBy("tax_id")
        .agg(
            F.min(name_sort_key)[SUPPLIER_NAME].alias(SUPPLIER_NAME),
            F.count(SUPPLIER_NAME).alias("name_variants"),
            *spending_rollup_aggregates(),
        )
    )


def similar_names(expenses: DataFrame) -> DataFrame:
    """Find pairs of normalised supplier names at edit distance 1, with the row count for each name."""
    raw_name_counts = expenses.groupBy(SUPPLIER_NAME).count()
    name_counts = raw_name_counts.groupBy(
        normalise_text(SUPPLIER_NAME).alias("name")
    ).agg(F.sum("count").alias("count"))
    return one_edit_pairs(name_counts, "name").select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        col("a.count").alias("rows_a"),
        col("b.count").alias("rows_b"),
    )


def resolve_entities(expenses: DataFrame) -> DataFrame:
    """Map each tax id to an entity, defined as a connected component of tax ids linked by shared names."""
    normalised_name = nullif(normalise_text(SUPPLIER_NAME), lit(""))
    name_variants = materialize(
        _spend_by_name_variant(expenses).select(
            "tax_id", normalised_name.alias("name"), NET_TOTAL
        ),
        "spellings",
    )

    # Link each tax id to the minimum tax id with the same name, which connects them without generating all pairs.
    min_ids_by_name = (
        name_variants.groupBy("name")
        .agg(F.min("tax_id").alias("a"), F.max("tax_id").alias("largest"))
        .filter(col("a") != col("largest"))
    )
    edges = lookup(
        name_variants,
        min_ids_by_name,
        ["name"],
        "inner",
        where=col("a") != col("tax_id"),
    )
    components = connected_components(
        edges.select("a", col("tax_id").alias("b")).distinct()
    )

    tax_ids = (
        name_variants.groupBy("tax_id")
        .agg(sum_amount(NET_TOTAL).alias("net"))
        .join(components.withColumnRenamed("node", "tax_id"), "tax_id", "left")
        .withColumn("component", coalesce("component", "tax_id"))
    )
    tax_ids = materialize(tax_ids, "tax-ids")
    entities = tax_ids.groupBy("component").agg(
        F.min("tax_id").alias("entity_id"),
        F.count("*").alias("entity_size"),
        sum_amount("net").alias("entity_valor_liquido"),
    )
    return lookup(tax_ids.select("tax_id", "component"), entities, ["component"]).drop(
        "component"
    )


def top_per_member(expenses: DataFrame, n: int = 3) -> DataFrame:
    """Return each member's top ``n`` suppliers by net spending."""
    valid_expenses = expenses.filter(
        has_supplier() & col(MEMBER_ID).isNotNull() & col(NET_AMOUNT).isNotNull()
    )
    totals = valid_expenses.groupBy(MEMBER_ID, SUPPLIER_ID).agg(*spending_aggregates())
    top_suppliers = top_n_per_key(
        totals, [MEMBER_ID], [desc(NET_TOTAL), SUPPLIER_ID], n, "supplier_rank"
    )
    return top_suppliers.select(
        MEMBER_ID, "supplier_rank", SUPPLIER_ID, NET_TOTAL, EXPENSE_COUNT
    )


def concentration(expenses: DataFrame) -> DataFrame:
    """Compute the top supplier's share of payments and the Herfindahl index per year and category."""
    group_cols = ("ano_referencia", CATEGORY)
    supplier_totals = (
        expenses.filter(has_supplier() & (col(NET_AMOUNT) > 0))
        .groupBy(*group_cols, SUPPLIER_ID)
        .agg(F.sum(NET_AMOUNT).alias("net"))
    )
    supplier_net = col("net").cast("double")
    group_net = F.sum("net").cast("double")
    return supplier_totals.groupBy(*group_cols).agg(
        sum_amount("net").alias(NET_TOTAL),
        F.count("*").alias("quantidade_fornecedores"),
        (F.max(supplier_net) / group_net).alias("top_share"),
        (F.sum(supplier_net * supplier_net) / (group_net * group_net)).alias(
            "concentration"
        ),
    )


def pareto(expenses: DataFrame) -> DataFrame:
    """Rank suppliers with a positive net total and compute their cumulative share and ABC tier."""
    totals = (
        expenses.filter(has_supplier())
        .groupBy(SUPPLIER_ID)
        .agg(sum_amount(NET_AMOUNT).alias(NET_TOTAL))
    )
    ranked = running_totals(
        totals.filter(col(NET_TOTAL) > 0),
        {"suppliers": lit(1), "net": col(NET_TOTAL)},
        order=[desc(NET_TOTAL), SUPPLIER_ID],
    )
    preceding_total = col("net_before")
    grand_total = col("net_total")
    tier = (
        when(preceding_total * 100 < grand_total * TIER_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * TIER_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        SUPPLIER_ID,
        NET_TOTAL,
        (col("suppliers_before") + 1).alias("supplier_rank"),
        (
            (preceding_total + col(NET_TOTAL)).cast("double")
            / grand_total.cast("double")
        ).alias("cumulative_share"),
        tier.alias("tier"),
    )


def turnover(expenses: DataFrame) -> DataFrame:
    """Count active suppliers (split into new, retained and returning) and lost suppliers per reference month."""
    month_index = col("serial")
    event = col("event")
    # Window partitions stay small: each supplier has at most one row per month.
    supplier_window = Window.partitionBy(SUPPLIER_ID).orderBy(month_index)
    prev_active_month = lag(month_index).over(supplier_window)
    next_active_month = lead(month_index).over(supplier_window)
    activity_event = (
        when(prev_active_month.isNull(), "new")
        .when(prev_active_month == month_index - 1, "retained")
        .otherwise("returning")
    )
    churn_event = when(~next_active_month.eqNullSafe(month_index + 1), "lost")
    events = array(
        struct(month_index, activity_event.alias("event")),
        struct((month_index + 1).alias("serial"), churn_event.alias("event")),
    )

    counts = {
        status: count_if(event == status)
        for status in ("new", "retained", "returning", "lost")
    }
    counts = {"active": count_if(event != "lost"), **counts}
    return (
        expenses.filter(has_supplier())
        .select(SUPPLIER_ID, month_serial().alias("serial"))
        .distinct()
        .select(events.alias("events"))
        .select(inline("events"))
        .groupBy(*month_from_serial(month_index))
        .agg(*(count.alias(f"{status}_suppliers") for status, count in counts.items()))
        .filter(col("active_suppliers") > 0)
    )


def _spend_by_name_variant(expenses: DataFrame) -> DataFrame:
    """Aggregate spending by digits-only tax id and raw supplier name."""
    with_tax_id = expenses.filter(col(SUPPLIER_ID).rlike("[0-9]"))
    return with_tax_id.groupBy(
        extract_digits(SUPPLIER_ID).alias("tax_id"), SUPPLIER_NAME
    ).agg(*spending_aggregates())
