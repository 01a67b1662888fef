"""Linear trend forecasts of monthly spending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from erario.functions.months import month_from_serial, month_serial
from erario.runtime import create_small_df
from erario.schema import CATEGORY, MONTH_COLUMNS, NET_AMOUNT, TEXT
from erario.sources.tables import collect_months

FORECAST_COLUMNS = {
    CATEGORY: TEXT,
    **MONTH_COLUMNS,
    "forecast": "double",
    "monthly_trend": "double",
}


def forecast_category_trends(expenses: DataFrame, horizon: int = 3) -> DataFrame:
    """Fit a least-squares line to each category's monthly net spending and extrapolate ``horizon`` months ahead.

    The latest month may be incomplete and is excluded, as are months that were never loaded. A loaded
    month without spending counts as zero; it adds nothing to the sums, so no zero-filled rows are needed.
    """
    serials = [month.serial for month in collect_months(expenses)]
    history = serials[:-1]
    if len(history) < 2:
        return create_small_df(expenses.sparkSession, FORECAST_COLUMNS)

    # Centre the month serials on their mean, scaled by the number of months so that the sums stay exact.
    num_months = len(history)
    serial_sum = sum(history)
    offset = num_months * col("serial") - serial_sum
    sum_squared_offsets = float(
        sum((num_months * serial - serial_sum) ** 2 for serial in history)
    )

    monthly_totals = (
        expenses.filter(col(CATEGORY).isNotNull() & (month_serial() < serials[-1]))
        .groupBy(CATEGORY, month_serial().alias("serial"))
        .agg(coalesce(F.sum(NET_AMOUNT), lit(0)).alias("net"))
    )
    trends = monthly_totals.groupBy(CATEGORY).agg(
        (F.sum("net").cast("double") / num_months).alias("mean"),
        (
            F.sum(col("net") * offset).cast("double") * num_months / sum_squared_offsets
        ).alias("monthly_trend"),
    )
    future_df = trends.withColumn(
        "serial", explode(sequence(lit(serials[-1] + 1), lit(serials[-1] + horizon)))
    )
    forecast = col("mean") + col("monthly_trend") * offset / num_months
    return future_df.select(
        CATEGORY,
        *month_from_serial(col("serial")),
        forecast.alias("forecast"),
        "monthly_trend"
    )
