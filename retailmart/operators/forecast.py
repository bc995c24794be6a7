"""Monthly sales forecast per store region.

The fact is reduced by Spark to one row per region and month; each region's
series (one row per month, so bounded by the calendar, not by the data) is
then fitted in ``applyInPandas`` with a least-squares trend plus month-of-year
effects, and projected a few months ahead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import SUM_MONEY, Star, calendar, next_month_start

FORECAST_SCHEMA = (
    "region string, year int, month int, forecast_sales double, history_months int"
)


def monthly_region_sales(star: Star) -> DataFrame:
    """Sales per store region and calendar month (known stores, calendar days)."""
    per = star.fact_orders.groupBy("date_id", "store_id").agg(F.sum("total_amount").alias("s"))
    days = F.broadcast(calendar(star.dim_date).select("date_id", "year", "month"))
    return (
        per.join(days, "date_id")
        .join(star.dim_store.select("store_id", "region"), "store_id")
        .groupBy("region", "year", "month")
        .agg(F.sum("s").cast(SUM_MONEY).alias("sales"))
    )


def _fit_region(horizon: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["year", "month"])
        t = (pdf["year"].to_numpy() * 12 + pdf["month"].to_numpy() - 1).astype(float)
        y = pdf["sales"].astype(float).fillna(0.0).to_numpy()
        t0 = t.min()
        months = pdf["month"].to_numpy()

        def design(tt: np.ndarray, mm: np.ndarray) -> np.ndarray:
            cols = [np.ones_like(tt), tt - t0]
            cols += [(mm == m).astype(float) for m in range(1, 13)]
            return np.column_stack(cols)

        x = design(t, months)
        # Month effects are shrunk towards none, so a short history, which cannot
        # tell them from the trend, uses the same model as a long one.
        shrink = np.diag([0.0, 0.0] + [0.5] * 12)
        coef = np.linalg.lstsq(np.vstack([x, shrink]), np.r_[y, np.zeros(14)], rcond=None)[0]
        last = t.max()
        future_t = last + np.arange(1, horizon + 1)
        future_m = (future_t.astype(int) % 12) + 1
        pred = design(future_t, future_m) @ coef
        return pd.DataFrame({
            "region": pdf["region"].iloc[0],
            "year": (future_t.astype(int) // 12).astype("int32"),
            "month": future_m.astype("int32"),
            "forecast_sales": np.maximum(pred, 0.0),
            "history_months": np.int32(len(y)),
        })

    return fit


def monthly_sales_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Sales forecast per region for the ``horizon`` months after its last whole month.

    The month of the latest order is left out unless that order is on its last day.
    """
    end = next_month_start(star)
    if end is None:
        return star.dim_date.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    month = F.col("year") * 12 + F.col("month")
    series = monthly_region_sales(star).filter(month < end.year * 12 + end.month)
    return series.groupBy("region").applyInPandas(_fit_region(horizon), FORECAST_SCHEMA)
