"""Modelling on top of the sales reports: customer segments and a revenue
forecast, both fitted with Spark ML on aggregated features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions.money import revenue
from linkledger.sources.tables import read_table


# Product categories used as segment features; any other type counts as OTHER.
SEGMENT_CATEGORIES = ("MEUBLE", "DECO", "JARDIN", "LUMINAIRE", "LINGE", "CUISINE")
OTHER = "OTHER"


def category_key(categories: tuple[str, ...] = SEGMENT_CATEGORIES) -> F.Column:
    """Product type compared loosely (outer spaces and case ignored), with
    types outside ``categories`` folded into one bucket."""
    key = F.upper(F.trim(F.col("product_type")))
    return F.when(key.isin(list(categories)), key).otherwise(F.lit(OTHER))


def client_category_spend(tx: DataFrame, products: DataFrame,
                          categories: tuple[str, ...] = SEGMENT_CATEGORIES) -> DataFrame:
    """Long-format spend per (client, category), pre-aggregated per
    (client, product) before the catalogue join."""
    per_product = (tx.where(F.col("client_id").isNotNull())
                   .groupBy("client_id", "prod_id")
                   .agg(F.coalesce(revenue(), F.lit(0.0)).alias("amount")))
    cat = products.select(F.col("product_id").alias("prod_id"),
                          category_key(categories).alias("category"))
    return (per_product.join(cat, "prod_id").groupBy("client_id", "category")
            .agg(F.sum("amount").alias("amount")))


def client_spend_segments(tx: DataFrame, products: DataFrame, k: int = 5,
                          seed: int = 11,
                          categories: tuple[str, ...] = SEGMENT_CATEGORIES) -> DataFrame:
    """K-means segments of clients over their log-scaled spend per category.

    Output: client_id, segment, ventes (total spend) and main_category (the
    category holding most of the client's spend).
    """
    long = client_category_spend(tx, products, categories)
    buckets = [*categories, OTHER]
    features = [f"f{i}" for i in range(len(buckets))]
    wide = long.groupBy("client_id").agg(*[
        F.log1p(F.greatest(F.coalesce(F.sum(F.when(F.col("category") == c, F.col("amount"))),
                                      F.lit(0.0)), F.lit(0.0))).alias(f)
        for c, f in zip(buckets, features)])
    if wide.isEmpty():
        return tx.sparkSession.createDataFrame(
            [], "client_id bigint, segment int, ventes double, main_category string")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(wide)
    segments = model.transform(wide).select("client_id", "segment")
    main = (long.groupBy("client_id")
            .agg(F.sum("amount").alias("ventes"),
                 F.max(F.struct("amount", "category")).alias("top")))
    return segments.join(main, "client_id").select(
        "client_id", F.col("segment").cast("int").alias("segment"), "ventes",
        F.col("top.category").alias("main_category"))


def client_spend_segments_report(spark: SparkSession, root: str) -> DataFrame:
    return client_spend_segments(read_table(spark, root, "transactions"),
                                 read_table(spark, root, "product_nomenclature"))


def daily_revenue_forecast(tx: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` after the last recorded day.

    A linear model of daily revenue on a time trend and the day of the week,
    fitted on the whole history (one row per day, so the fit is small however
    large the transaction table is). Output: date, forecast, lower, upper,
    where the band is +/- two residual standard deviations.
    """
    daily = tx.groupBy("date").agg(F.coalesce(revenue(), F.lit(0.0)).alias("ventes"))
    d0, d1 = daily.agg(F.min("date"), F.max("date")).first()
    if d0 is None:
        return tx.sparkSession.createDataFrame(
            [], "date date, forecast double, lower double, upper double")

    def design(df: DataFrame) -> DataFrame:
        return (df.withColumn("t", F.datediff("date", F.lit(d0)).cast("double"))
                .withColumn("dow", (F.dayofweek("date") - 1).cast("double")))

    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="ventes",
                         predictionCol="forecast"),
    ])
    train = design(daily)
    model = pipeline.fit(train)
    sd = model.transform(train).agg(
        F.stddev(F.col("ventes") - F.col("forecast"))).first()[0] or 0.0
    future = tx.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(d1), F.col("id").cast("int")).alias("date"))
    out = model.transform(design(future))
    return out.select("date", "forecast", (F.col("forecast") - 2 * sd).alias("lower"),
                      (F.col("forecast") + 2 * sd).alias("upper"))


def daily_revenue_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_forecast(read_table(spark, root, "transactions"))
