"""Customer analytics: RFM quintiles, k-means segments and churn risk.

Per-customer features are one aggregation of the fact. Scores that need a
global order (quintiles) use the distributed ranking of
:func:`retailmart.functions.ids.consecutive_ids` instead of an unpartitioned
window; models use Spark ML, which trains over the partitioned features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DEFAULT_AS_OF, add_months, to_date
from ..functions.ids import consecutive_ids, scratch_path
from ..schema import SUM_MONEY, Star, calendar, next_month_start


def rfm_features(star: Star, as_of: str | dt.date = DEFAULT_AS_OF, before: dt.date | None = None) -> DataFrame:
    """Recency (days from the last order to ``as_of``), frequency and spend per customer.

    Only orders on calendar days count; with ``before`` only days before it.
    """
    days = calendar(star.dim_date).select("date_id", "date")
    if before is not None:
        days = days.filter(F.col("date") < F.lit(before))
    orders = star.fact_orders.filter(F.col("customer_id").isNotNull()).join(
        F.broadcast(days), "date_id"
    )
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(to_date(as_of)), F.max("date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("total_amount").cast(SUM_MONEY).alias("monetary"),
        F.min("date").alias("first_order_date"),
    )


def quintile_score(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Score 5..1 by position in ``order``: 5 equal-as-possible buckets, larger first."""
    ranked = consecutive_ids(df, order, 0, "_pos")
    n = ranked.count()
    q, r = divmod(n, 5)
    big = r * (q + 1)
    bucket = F.when(F.col("_pos") < F.lit(big), F.floor(F.col("_pos") / F.lit(max(q + 1, 1)))).otherwise(
        F.lit(r) + F.floor((F.col("_pos") - F.lit(big)) / F.lit(max(q, 1)))
    )
    return ranked.withColumn(name, (F.lit(5) - bucket).cast("int")).drop("_pos")


def customer_rfm_scores(star: Star, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every customer who ordered."""
    base = rfm_features(star, as_of).drop("first_order_date")
    cid = F.col("customer_id").asc()
    r = quintile_score(base, [F.col("recency_days").asc(), cid], "r_score")
    f = quintile_score(r, [F.col("frequency").desc(), cid], "f_score")
    m = quintile_score(f, [F.col("monetary").desc_nulls_last(), cid], "m_score")
    return m.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def _scaled(cols: list[str], scaler_model) -> list[Column]:
    """Standardised feature columns from a fitted scaler (0 where a feature is constant)."""
    mean = scaler_model.mean.toArray().tolist()
    std = scaler_model.std.toArray().tolist()
    return [
        ((F.col(c).cast("double") - F.lit(m)) / F.lit(sd)) if sd != 0 else F.lit(0.0)
        for c, m, sd in zip(cols, mean, std)
    ]


def _nearest(scaled: list[Column], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared distance, first index on ties)."""
    dist = [
        sum(((x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(scaled, centre)), F.lit(0.0))
        for centre in centres
    ]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    pick = F.lit(None).cast("int")
    for i in reversed(range(len(dist))):
        pick = F.when(dist[i] == best, F.lit(i)).otherwise(pick)
    return pick


def customer_segments_kmeans(
    star: Star, as_of: str | dt.date = DEFAULT_AS_OF, k: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster customers by scaled recency, frequency and spend with k-means.

    Iterates until the centres move less than the tolerance. Segments are
    numbered by their mean spend, largest first, so numbering is stable.
    Customers are assigned with the fitted scaling and centres written as
    column expressions, so scoring runs in generated JVM code.
    """
    feats = rfm_features(star, as_of).select(
        "customer_id",
        "recency_days",
        "frequency",
        F.coalesce(F.col("monetary"), F.lit(0)).cast("double").alias("spend"),
    )
    cols = ["recency_days", "frequency", "spend"]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-6, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    if model.stages[2].summary.numIter >= 1000:
        raise RuntimeError("the segments still move after 1000 rounds")
    scaled = _scaled(cols, model.stages[1])
    centres = [c.tolist() for c in model.stages[2].clusterCenters()]
    scored = feats.withColumn("cluster", _nearest(scaled, centres))
    order = (
        scored.groupBy("cluster").agg(F.avg("spend").alias("_s")).orderBy(F.col("_s").desc()).collect()
    )
    mapping = F.create_map(*[x for i, row in enumerate(order) for x in (F.lit(row["cluster"]), F.lit(i + 1))])
    return scored.select(
        "customer_id",
        mapping[F.col("cluster")].cast("int").alias("segment"),
        "recency_days",
        "frequency",
        F.col("spend").cast(SUM_MONEY).alias("monetary"),
    )


CHURN_FEATURES = ["recency_days", "frequency", "spend", "recent_orders", "tenure_days", "avg_order"]


def monthly_activity(star: Star) -> DataFrame:
    """Orders, spend and first and last order day per customer and calendar month.

    The fact is scanned once; features for any month-start cutoff are sums
    over this much smaller table.
    """
    days = F.broadcast(calendar(star.dim_date).select("date_id", "date"))
    return (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .join(days, "date_id")
        .groupBy("customer_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("total_amount").alias("s"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )


def churn_features(star: Star, cutoff: dt.date, activity: DataFrame | None = None) -> DataFrame:
    """Behaviour of every customer before the month-start ``cutoff``.

    Customers without orders get zeros and a long recency.
    """
    activity = activity if activity is not None else monthly_activity(star)
    recent_start = add_months(cutoff, -3)
    past = activity.filter(F.col("month_start") < F.lit(cutoff))
    agg = past.groupBy("customer_id").agg(
        F.datediff(F.lit(cutoff), F.max("last_day")).cast("double").alias("recency_days"),
        F.sum("n").cast("double").alias("frequency"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("double").alias("spend"),
        F.sum(F.when(F.col("month_start") >= F.lit(recent_start), F.col("n")).otherwise(0))
        .cast("double")
        .alias("recent_orders"),
        F.datediff(F.lit(cutoff), F.min("first_day")).cast("double").alias("tenure_days"),
    )
    base = star.dim_customer.select("customer_id").distinct().join(agg, "customer_id", "left")
    never = F.lit(10000.0)
    return base.select(
        "customer_id",
        F.coalesce("recency_days", never).alias("recency_days"),
        F.coalesce("frequency", F.lit(0.0)).alias("frequency"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("recent_orders", F.lit(0.0)).alias("recent_orders"),
        F.coalesce("tenure_days", F.lit(0.0)).alias("tenure_days"),
        F.when(F.col("frequency") > 0, F.col("spend") / F.col("frequency"))
        .otherwise(F.lit(0.0))
        .alias("avg_order"),
    )


def ordered_in(star: Star, start: dt.date, end: dt.date) -> DataFrame:
    """Customers with an order on a calendar day in ``[start, end)``."""
    days = F.broadcast(
        calendar(star.dim_date)
        .filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
        .select("date_id")
    )
    return (
        star.fact_orders.filter(F.col("customer_id").isNotNull())
        .join(days, "date_id")
        .select("customer_id")
        .distinct()
        .withColumn("ordered", F.lit(1.0))
    )


def churn_training_set(star: Star, cutoff: dt.date, activity: DataFrame | None = None) -> DataFrame:
    """Features before ``cutoff`` with label 1.0 when no order follows within a month."""
    activity = activity if activity is not None else monthly_activity(star)
    feats = churn_features(star, cutoff, activity)
    nxt = (
        activity.filter(F.col("month_start") == F.lit(cutoff))
        .select("customer_id")
        .distinct()
        .withColumn("ordered", F.lit(1.0))
    )
    return feats.join(nxt, "customer_id", "left").withColumn(
        "label", F.when(F.col("ordered").isNull(), 1.0).otherwise(0.0)
    ).drop("ordered")


def last_month_start(star: Star) -> dt.date:
    """First day of the first month that the orders do not cover whole."""
    start = next_month_start(star)
    if start is None:
        raise ValueError("no orders on calendar days")
    return start


def dealt_out(rows: DataFrame, per_task: int = 250_000) -> DataFrame:
    """Rows dealt to tasks by their number; stored features take so few bytes that Spark would give a task millions."""
    parts = 1 + rows.count() // per_task
    return rows.repartition(parts, "customer_id") if parts > 1 else rows


def churn_risk_scores(star: Star, cutoff: dt.date | None = None, train_months: int = 6) -> DataFrame:
    """Probability that each customer places no order in the month after ``cutoff``.

    A logistic regression is trained on the ``train_months`` months before
    ``cutoff``: for each, features up to that month's start and whether the
    customer then ordered within the month. It then scores every customer's
    behaviour up to ``cutoff``. The default cutoff is the start of the first month
    that the orders do not cover whole, so no label rests on part of a month. All
    features come from one monthly reduction of the fact, written once under
    the checkpoint folder.
    """
    cutoff = cutoff or last_month_start(star)
    cutoff = dt.date(cutoff.year, cutoff.month, 1)
    spark = star.fact_orders.sparkSession
    stored = scratch_path(spark, "monthly-activity")
    monthly_activity(star).write.parquet(stored)
    activity = spark.read.parquet(stored)
    train = None
    for i in range(1, train_months + 1):
        part = churn_training_set(star, add_months(cutoff, -i), activity)
        train = part if train is None else train.unionByName(part)
    # The optimiser passes over the training rows many times; store them once.
    train_path = scratch_path(spark, "churn-train")
    train.write.parquet(train_path)
    train = dealt_out(spark.read.parquet(train_path))
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=500, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    # Score with the fitted scaling and coefficients as column expressions.
    fitted = model.stages[2]
    if fitted.summary.totalIterations >= 500:
        raise RuntimeError("the churn model did not settle in 500 rounds")
    coef = fitted.coefficients.toArray().tolist()
    margin = F.lit(float(fitted.intercept))
    for x, w in zip(_scaled(CHURN_FEATURES, model.stages[1]), coef):
        margin = margin + x * F.lit(float(w))
    scored = churn_features(star, cutoff, activity).withColumn(
        "churn_risk", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    )
    return scored.select(
        "customer_id",
        "churn_risk",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("spend").cast(SUM_MONEY).alias("monetary"),
        F.lit(cutoff).alias("scored_as_of"),
    )
