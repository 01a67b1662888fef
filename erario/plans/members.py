"""Member history, spending trends and peer rankings."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    struct,
    when,
)

from erario.functions.measures import (
    MEMBER_COUNT,
    NET_TOTAL,
    zero_if_null,
    spending_aggregates,
    sum_amount,
)
from erario.functions.months import month_from_serial, month_serial
from erario.operators.dedup import keep_first
from erario.operators.joins import lookup
from erario.operators.ordered import magnitude_bucket, running_totals
from erario.plans.cleaning import parse_records
from erario.runtime import materialize, create_small_df
from erario.schema import (
    DATE,
    MEMBER_ID,
    MEMBER_LABELS,
    MEMBERS,
    MONTH_KEY,
    NET_AMOUNT,
    TOTAL_TYPE,
)

MOVING_AVERAGE_MONTHS = 3


def get_member_snapshots(raw_members: DataFrame, *columns: str) -> DataFrame:
    """Return the typed ``columns`` of the first record for each member and load date."""
    parsed_members = parse_records(raw_members, MEMBERS, [MEMBER_ID, *columns]).filter(
        col(MEMBER_ID).isNotNull()
    )
    return keep_first(parsed_members, [MEMBER_ID, "dt_carga"], ["posicao"]).select(
        MEMBER_ID, "dt_carga", *columns
    )


def build_member_history(raw_members: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each member's name, party and state.

    Each row covers a run of consecutive snapshots with the same values. ``valid_to`` is the first
    snapshot date after the run, or null if it is current. Absence from a snapshot also ends the run.
    """
    load_dates = sorted(
        row.dt_carga for row in raw_members.select("dt_carga").distinct().collect()
    )
    snapshot_intervals = create_small_df(
        raw_members.sparkSession,
        {"dt_carga": DATE, "valid_to": DATE},
        zip_longest(load_dates, load_dates[1:]),
    )

    attributes = struct(*MEMBER_LABELS)
    is_same_version = (
        lag("valid_to").over(_member_snapshot_window()) == col("dt_carga")
    ) & (lag(attributes).over(_member_snapshot_window()) == attributes)
    return (
        get_member_snapshots(raw_members, *MEMBER_LABELS)
        # Safe to broadcast: there is only one row per load date.
        .join(broadcast(snapshot_intervals), "dt_carga")
        .withColumn("starts", ~is_same_version.eqNullSafe(True))
        .withColumn(
            "valid_from",
            F.max(when(col("starts"), col("dt_carga"))).over(_member_snapshot_window()),
        )
        .withColumn(
            "ends", lead("starts", default=True).over(_member_snapshot_window())
        )
        .filter("ends")
        .select(MEMBER_ID, "valid_from", "valid_to", *MEMBER_LABELS)
    )


def party_spend_as_of(expenses: DataFrame, raw_members: DataFrame) -> DataFrame:
    """Aggregate yearly spending by party, using the member's latest snapshot as of each expense date.

    An expense without a date falls back to the first day of its reference month.
    """
    party = col("sigla_partido")
    affiliations = (
        get_member_snapshots(raw_members, "sigla_partido")
        .withColumn(
            "changed", ~lag(party).over(_member_snapshot_window()).eqNullSafe(party)
        )
        .filter("changed")
        .select(
            MEMBER_ID,
            party,
            col("dt_carga").alias("since"),
            lead("dt_carga").over(_member_snapshot_window()).alias("until"),
        )
    )
    expense_date = coalesce("data_documento", make_date(*MONTH_KEY, lit(1)))
    as_of_condition = (col("since") <= expense_date) & (
        col("until").isNull() | (expense_date < col("until"))
    )
    return (
        lookup(expenses, affiliations, [MEMBER_ID], where=as_of_condition)
        .groupBy("ano_referencia", party)
        .agg(*spending_aggregates(), count_distinct(MEMBER_ID).alias(MEMBER_COUNT))
    )


def find_orphan_spending(
    expenses: DataFrame, members: DataFrame, raw_members: DataFrame
) -> DataFrame:
    """Aggregate spending for IDs missing from the member table, with each ID's latest snapshot date and name."""
    orphan_totals = (
        expenses.groupBy(MEMBER_ID)
        .agg(*spending_aggregates())
        .join(members.select(MEMBER_ID).distinct(), MEMBER_ID, "left_anti")
    )
    latest_records = keep_first(
        parse_records(raw_members, MEMBERS, [MEMBER_ID, "nome_deputado"]),
        [MEMBER_ID],
        [desc("dt_carga"), "posicao"],
    )
    return orphan_totals.join(
        latest_records.select(
            MEMBER_ID, col("dt_carga").alias("last_listed"), "nome_deputado"
        ),
        MEMBER_ID,
        "left",
    )


def monthly_trend(expenses: DataFrame) -> DataFrame:
    """Compute each member's monthly spending, month-over-month change, moving average and year-to-date total.

    Gaps between a member's first and last active month are filled with zero.
    """
    month_index = col("serial")
    # Each window partition is bounded to one row per calendar month.
    member_window = Window.partitionBy(MEMBER_ID).orderBy(month_index)
    monthly_totals = (
        expenses.filter(col(MEMBER_ID).isNotNull())
        .groupBy(MEMBER_ID, month_serial().alias("serial"))
        .agg(*spending_aggregates())
    )
    months_to_fill = sequence(
        month_index, coalesce(lead(month_index).over(member_window) - 1, month_index)
    )
    gap_filled_totals = (
        monthly_totals.withColumn("months", months_to_fill)
        .withColumn("month", explode("months"))
        .select(
            MEMBER_ID,
            col("month").alias("serial"),
            *month_from_serial(col("month")),
            zero_if_null(when(col("month") == month_index, col(NET_TOTAL))).alias(
                NET_TOTAL
            ),
        )
    )
    rolling_window = member_window.rowsBetween(
        1 - MOVING_AVERAGE_MONTHS, Window.currentRow
    )
    rolling_sum_cents = (100 * F.sum(NET_TOTAL).over(rolling_window)).cast("double")
    ytd_window = Window.partitionBy(MEMBER_ID, "ano_referencia").orderBy(month_index)
    return gap_filled_totals.select(
        MEMBER_ID,
        *MONTH_KEY,
        NET_TOTAL,
        (col(NET_TOTAL) - lag(NET_TOTAL).over(member_window))
        .cast(TOTAL_TYPE)
        .alias("net_change"),
        (rolling_sum_cents / (100 * count("*").over(rolling_window))).alias(
            "moving_average"
        ),
        F.sum(NET_TOTAL).over(ytd_window).alias("year_to_date"),
    )


def rank_in_state(expenses: DataFrame, members: DataFrame) -> DataFrame:
    """Rank members by yearly spending within their state and add the exact state median."""
    peer_group = ["ano_referencia", "sigla_uf"]
    member_states = (
        members.select(MEMBER_ID, "sigla_uf")
        .filter(col("sigla_uf").isNotNull())
        .distinct()
    )
    totals = (
        expenses.filter(col(NET_AMOUNT).isNotNull())
        .groupBy("ano_referencia", MEMBER_ID)
        .agg(sum_amount(NET_AMOUNT).alias(NET_TOTAL))
    )
    totals = materialize(totals.join(member_states, MEMBER_ID), "member-totals")

    # Collapse tied totals into one row before ranking, regardless of how many members share them.
    distinct_totals = running_totals(
        totals.groupBy(*peer_group, NET_TOTAL).count(),
        {"members": col("count")},
        order=[desc(NET_TOTAL)],
        group=peer_group,
        bucket=-magnitude_bucket(col(NET_TOTAL)),
    )
    distinct_totals = distinct_totals.withColumns(
        {"peers": col("members_total"), "state_rank": col("members_before") + 1}
    )

    def get_total_at_rank(rank: Column) -> Column:
        last_rank = col("members_before") + col("count")
        return F.max(when(rank.between(col("state_rank"), last_rank), col(NET_TOTAL)))

    median_rank = (col("peers") + 1) / 2
    median = (
        get_total_at_rank(floor(median_rank)) + get_total_at_rank(ceil(median_rank))
    ).cast("double") / 2
    ranked_members = lookup(
        totals,
        distinct_totals.groupBy(*peer_group).agg(median.alias("state_median")),
        peer_group,
    )
    ranked_members = lookup(ranked_members, distinct_totals, [*peer_group, NET_TOTAL])
    return ranked_members.select(
        "ano_referencia",
        MEMBER_ID,
        "sigla_uf",
        NET_TOTAL,
        "peers",
        "state_rank",
        "state_median",
    )


def _member_snapshot_window() -> WindowSpec:
    """Return a window over each member's snapshots, ordered by load date. There is at most one per date."""
    return Window.partitionBy(MEMBER_ID).orderBy("dt_carga")
