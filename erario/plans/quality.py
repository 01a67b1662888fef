"""Data quality rules for members and expenses, and quality reports on stored tables."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    month,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from erario.functions.measures import EXPENSE_COUNT, NET_TOTAL, spending_aggregates
from erario.functions.months import month_from_serial, month_serial, to_utc_date
from erario.functions.text import tokenize
from erario.operators import checks
from erario.operators.dedup import keep_first, find_duplicate_candidates
from erario.runtime import create_small_df
from erario.schema import (
    AMOUNT_COLUMNS,
    CATEGORY,
    EXPENSES,
    MEMBER_ID,
    MEMBERS,
    MONTH_KEY,
    MONTH_COLUMNS,
    SNAPSHOT_COLUMNS,
    Entity,
    Month,
    Snapshot,
)

# Columns that may be missing from a stored table. All others are required.
OPTIONAL_COLUMNS = {
    MEMBERS: ("uri_deputado", "uri_partido", "url_foto", "email"),
    EXPENSES: (
        "tipo_documento",
        "cod_tipo_documento",
        "num_documento",
        "url_documento",
        "num_ressarcimento",
    ),
}
CRITICAL_COLUMNS = {
    MEMBERS: (MEMBER_ID, "nome_deputado"),
    EXPENSES: (MEMBER_ID, "ano", "mes", CATEGORY),
}
# Maps each of a record's period columns to the reference column it must equal.
PERIOD_COLUMN_MAP = dict(zip(("ano", "mes"), MONTH_KEY))


def member_report(spark: SparkSession, members: DataFrame | None) -> DataFrame:
    """Run quality checks on a member table. Pass ``None`` if the table does not exist."""
    rules = [
        checks.precomputed_check("exists", int(members is None)),
        *_common_checks(members, MEMBERS),
    ]
    return checks.evaluate(_add_missing_columns(spark, members, MEMBERS), rules)


def expense_report(
    spark: SparkSession, expenses: DataFrame | None, months: Iterable[Month]
) -> DataFrame:
    """Run quality checks on every reference month in ``expenses``, and on ``months`` even if they have no rows.

    Negative amounts are refunds, so they only produce warnings.
    """
    rules = [
        *_common_checks(expenses, EXPENSES),
        *(
            checks.equal_to(column, col(reference_col), "period")
            for column, reference_col in PERIOD_COLUMN_MAP.items()
        ),
        *(checks.not_null(column, "amount_null") for column in AMOUNT_COLUMNS),
        *(
            checks.not_negative(column, "amount_negative", checks.WARNING)
            for column in AMOUNT_COLUMNS
        ),
    ]
    return checks.evaluate(
        _add_missing_columns(spark, expenses, EXPENSES),
        rules,
        create_small_df(spark, MONTH_COLUMNS, months),
    )


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of ``columns`` is null."""
    return reduce(or_, (col(column).isNull() for column in columns))


def is_wrong_period() -> Column:
    """Return whether a record's year or month differs from the reference period it was loaded for."""
    return reduce(
        or_,
        (
            col(column) != col(reference_col)
            for column, reference_col in PERIOD_COLUMN_MAP.items()
        ),
    )


def violated_rules() -> Column:
    """Return the error-level rules an expense violates as a comma-separated string, empty if there are none."""
    rules = {
        "member": any_null([MEMBER_ID]),
        "period": any_null(PERIOD_COLUMN_MAP) | is_wrong_period(),
        "category": any_null([CATEGORY]),
        "amount": any_null(AMOUNT_COLUMNS),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def month_coverage(expenses: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Classify every month in the known range as ``missing``, ``not_loaded``, ``stale`` or ``current``."""
    monthly_snapshots = create_small_df(
        expenses.sparkSession,
        SNAPSHOT_COLUMNS,
        (snapshot for snapshot in snapshots if snapshot.period),
    )
    load_state = struct(
        count("data_carga").alias("rows"),
        to_utc_date(F.max("data_carga")).alias("stored_on"),
        F.max("dt_carga").alias("latest_snapshot"),
    )
    known_months = (
        expenses.select(*MONTH_KEY, "data_carga")
        .unionByName(monthly_snapshots, allowMissingColumns=True)
        .groupBy(month_serial().alias("serial"))
        .agg(load_state.alias("state"))
    )
    # The collected map is bounded to one entry per calendar month, regardless of data volume.
    calendar = known_months.agg(
        sequence(F.min("serial"), F.max("serial")).alias("serials"),
        map_from_entries(collect_list(struct("serial", "state"))).alias("states"),
    ).select(explode("serials").alias("serial"), "states")

    month_state = try_element_at("states", col("serial"))
    status = (
        when(month_state.isNull(), "missing")
        .when(month_state["rows"] == 0, "not_loaded")
        .when(month_state["latest_snapshot"] > month_state["stored_on"], "stale")
        .otherwise("current")
    )
    return calendar.select(
        *month_from_serial(col("serial")),
        coalesce(month_state["rows"], lit(0)).alias("stored_rows"),
        month_state["stored_on"].alias("stored_on"),
        month_state["latest_snapshot"].alias("latest_snapshot"),
        status.alias("status"),
    )


def find_duplicate_keys(expenses: DataFrame) -> DataFrame:
    """Find expense keys duplicated within a month. ``versions > 1`` indicates conflicting attribute values."""
    key = [*MONTH_KEY, *EXPENSES.key]
    return (
        find_duplicate_candidates(expenses, key)
        .groupBy(*key, *EXPENSES.attributes)
        .agg(count("*").alias("rows"), F.max("data_carga").alias("loaded"))
        .groupBy(*key)
        .agg(
            (F.sum("rows") - 1).alias("surplus_rows"),
            count("*").alias("versions"),
            F.max("loaded").alias("last_loaded"),
        )
        .filter(col("surplus_rows") > 0)
    )


def audit_document_dates(expenses: DataFrame, grace_months: int = 3) -> DataFrame:
    """Classify expenses by document issue date and count each class per reference month.

    No blocking check validates this date. ``after_load`` is impossible and ``after_month`` is suspicious.
    Documents from earlier months are ``recent`` within the grace period and ``old`` otherwise.
    """
    issue_date = col("data_documento")
    age_months = month_serial() - (12 * year(issue_date) + month(issue_date) - 1)
    class_conditions = {
        "undated": issue_date.isNull(),
        "after_load": issue_date > to_utc_date(col("data_carga")),
        "after_month": age_months < 0,
        "in_month": age_months == 0,
        "recent": age_months <= grace_months,
        "old": age_months > grace_months,
    }
    first_matching_class = coalesce(
        *(when(condition, name) for name, condition in class_conditions.items())
    )
    counts = [count_if(col("class") == name).alias(name) for name in class_conditions]
    return (
        expenses.withColumn("class", first_matching_class)
        .groupBy(*MONTH_KEY)
        .agg(*counts)
    )


def category_spellings(expenses: DataFrame) -> DataFrame:
    """Aggregate spending per category spelling and map each variant to its canonical (most frequent) spelling."""
    spellings = (
        expenses.filter(col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(*spending_aggregates())
    )
    spellings = spellings.withColumn("words", array_join(tokenize(CATEGORY), " "))
    canonical_spellings = keep_first(
        spellings, ["words"], [desc(EXPENSE_COUNT), CATEGORY]
    )
    canonical_spellings = canonical_spellings.select(
        "words", col(CATEGORY).alias("usual_spelling")
    )
    return spellings.join(canonical_spellings, "words").select(
        CATEGORY, "usual_spelling", NET_TOTAL, EXPENSE_COUNT
    )


def _common_checks(df: DataFrame | None, entity: Entity) -> list[checks.Check]:
    required_columns = [
        column
        for column in entity.silver_columns
        if column not in OPTIONAL_COLUMNS[entity]
    ]
    return [
        checks.not_empty(),
        checks.required_columns(required_columns, () if df is None else df.columns),
        *(checks.not_null(column) for column in CRITICAL_COLUMNS[entity]),
        checks.unique_key(entity.key),
    ]


def _add_missing_columns(
    spark: SparkSession, df: DataFrame | None, entity: Entity
) -> DataFrame:
    """Add missing Silver columns as nulls so that the remaining checks can still run."""
    if df is None:
        return create_small_df(spark, entity.silver_columns)
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in entity.silver_columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns)
