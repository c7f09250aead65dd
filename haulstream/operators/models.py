"""Learned models on fleet data, fitted and applied with Spark ML.

- violation risk: logistic regression on speed, weather, congestion and the
  hour of day, fitted on training rows only and saved for reuse;
- congestion forecast: linear regression on each route's recent per-minute
  means, fitted on minutes before the test period;
- driver risk clusters: k-means on standardised driver features, refined by
  Lloyd steps until no driver changes cluster.

Every step is a distributed Spark job; only model coefficients and cluster
centres (a few numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstream.functions.flags import violation
from haulstream.functions.timecols import MS_PER_MINUTE, floor_div, utc_hour_of_day, utc_minute_start
from haulstream.settings import DEFAULT, JobSettings
from haulstream.workspace import checkpoint_root

RISK_FEATURES = ["speed", "speed_sq", "foggy", "rainy", "windy", "congestion_level", "hour_vec"]


def risk_frame(joined: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    """Label and raw features of joined rows; ids are kept only to name rows."""
    return joined.select(
        "topic_partition", "record_offset",
        violation(F.col("event_type"), settings.normal).alias("label"),
        F.col("speed").cast("double").alias("speed"),
        (F.col("speed").cast("double") * F.col("speed").cast("double") / F.lit(100.0)).alias("speed_sq"),
        F.col("foggy").cast("double").alias("foggy"),
        F.col("rainy").cast("double").alias("rainy"),
        F.col("windy").cast("double").alias("windy"),
        F.col("congestion_level").cast("double").alias("congestion_level"),
        utc_hour_of_day(F.col("event_time")).alias("hour"),
    )


def fit_violation_model(train: DataFrame) -> PipelineModel:
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["hour"], outputCols=["hour_vec"], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.001,
                           standardization=True),
    ])
    return pipeline.fit(train.withColumn("label", F.col("label").cast("double")))


def score_violations(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("label", F.col("label").cast("double")))
    return scored.select(
        "topic_partition", "record_offset", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def violation_risk(joined: DataFrame, model_path: str | None = None, settings: JobSettings = DEFAULT) -> DataFrame:
    """Fit on rows with record_offset % 5 != 0, score the held-out rest.

    The feature rows are checkpointed once, so fitting (several passes) and
    scoring do not recompute the join behind them.
    """
    checkpoint_root(joined.sparkSession)
    frame = risk_frame(joined, settings).checkpoint(eager=True)
    held_out = F.pmod(F.col("record_offset"), F.lit(5)) == 0
    model = fit_violation_model(frame.filter(~held_out))
    if model_path:
        model.write().overwrite().save(model_path)
    return score_violations(model, frame.filter(held_out))


def minute_means(traffic: DataFrame) -> DataFrame:
    """Mean congestion per route and event-time minute."""
    return traffic.groupBy("route_id", floor_div(F.col("event_time"), MS_PER_MINUTE).alias("minute")).agg(
        F.avg("congestion_level").alias("actual"), F.count(F.lit(1)).alias("readings")
    )


FORECAST_LAGS = 6


def congestion_forecast(traffic: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Forecast each route's next-minute mean congestion from earlier minutes only.

    Features of a cell are the route's previous ``FORECAST_LAGS`` minute means
    that had readings (and their minute distances), so nothing at or after the
    forecast minute is used. Per route, minutes are few (bounded by the time
    span, not the data volume), so the lag window per route is small.
    The regression is fitted on cells before the test period. The per-minute
    cells are checkpointed, as they are read several times. Without cells to learn from,
    the forecast is the route's latest earlier minute. Minutes beyond the calendar have a
    null start.
    """
    checkpoint_root(traffic.sparkSession)
    cells = minute_means(traffic).checkpoint(eager=True)
    span = cells.agg(F.min("minute").alias("lo"), F.max("minute").alias("hi")).first()
    if span is None or span["lo"] is None:
        return cells.select(
            "route_id", utc_minute_start(F.col("minute")).alias("minute_start"), "actual",
            F.lit(None).cast("double").alias("baseline"), F.lit(None).cast("double").alias("forecast"),
        )
    lo, hi = int(span["lo"]), int(span["hi"])
    test_from = lo + int(round((hi - lo + 1) * (1 - test_share)))

    w = Window.partitionBy("route_id").orderBy("minute")
    feats = cells
    lag_cols, gap_cols = [], []
    for k in range(1, FORECAST_LAGS + 1):
        feats = feats.withColumn(f"lag{k}", F.lag("actual", k).over(w)).withColumn(
            f"gap{k}", (F.col("minute") - F.lag("minute", k).over(w)).cast("double")
        )
        lag_cols.append(f"lag{k}")
        gap_cols.append(f"gap{k}")
    feats = feats.withColumn("baseline", F.col("lag1"))
    # Missing history falls back to the nearest known lag, then to the route's first value.
    for k in range(2, FORECAST_LAGS + 1):
        feats = feats.withColumn(f"lag{k}", F.coalesce(F.col(f"lag{k}"), F.col(f"lag{k - 1}")))
        feats = feats.withColumn(f"gap{k}", F.coalesce(F.col(f"gap{k}"), F.col(f"gap{k - 1}")))
    feats = feats.withColumn("mean_lags", sum(F.col(c) for c in lag_cols) / F.lit(float(FORECAST_LAGS)))
    usable = feats.filter(F.col("lag1").isNotNull())
    assembler = VectorAssembler(inputCols=[*lag_cols, "mean_lags", *gap_cols], outputCol="features")
    test = feats.filter(F.col("minute") >= F.lit(test_from))
    start = utc_minute_start(F.col("minute")).alias("minute_start")
    train = assembler.transform(usable.filter(F.col("minute") < F.lit(test_from)))
    if train.isEmpty():
        return test.select("route_id", start, "actual", "baseline", F.col("baseline").alias("forecast"))
    model = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01, elasticNetParam=0.0,
                             loss="huber").fit(train)
    predicted = model.transform(assembler.setHandleInvalid("keep").transform(test.na.fill(0.0, subset=[
        *lag_cols, *gap_cols, "mean_lags"])))
    forecast = F.when(F.col("lag1").isNull(), F.lit(None).cast("double")).otherwise(F.col("prediction"))
    return predicted.select(
        "route_id", start, "actual", "baseline",
        forecast.alias("forecast"),
    )


CLUSTER_FEATURES = ["mean_speed", "violation_rate", "fog_share"]


def driver_features(trucks: DataFrame, settings: JobSettings = DEFAULT) -> DataFrame:
    return trucks.groupBy("driver_id").agg(
        F.avg("speed").alias("mean_speed"),
        F.avg(violation(F.col("event_type"), settings.normal)).alias("violation_rate"),
        F.avg("foggy").alias("fog_share"),
    )


def _standardise(features: DataFrame, cols: list[str]) -> DataFrame:
    moments = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                           *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = features
    for c in cols:
        mean, sd = moments[f"m_{c}"], moments[f"s_{c}"]
        z = F.lit(0.0) if not sd else (F.col(c) - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"z_{c}", z)
    return out


def driver_clusters(trucks: DataFrame, k: int = 4, seed: int = 7, max_steps: int = 100,
                    settings: JobSettings = DEFAULT) -> DataFrame:
    """Assign every driver to one of ``k`` clusters of standardised behaviour.

    Spark's k-means gives the start; Lloyd steps (assign to the nearest mean,
    recompute means) then run until no assignment changes, so the result is a
    fixed point: every driver is nearest to its own cluster's mean.
    """
    feats = _standardise(driver_features(trucks, settings), CLUSTER_FEATURES)
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    points = VectorAssembler(inputCols=zcols, outputCol="features").transform(feats).cache()
    distinct_points = points.select(*zcols).distinct().count()
    k = max(1, min(k, distinct_points))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(points)
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    def assign(df: DataFrame, centres: list[list[float]]) -> DataFrame:
        dists = [
            F.struct(sum((F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(zcols)).alias("d"),
                     F.lit(j).alias("j"))
            for j, c in enumerate(centres)
        ]
        return df.withColumn("cluster", F.least(*dists)["j"].cast("int"))

    assigned = assign(points, centres)
    for _ in range(max_steps):
        means = assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in zcols]).collect()
        new_centres = [list(c) for c in centres]
        for row in means:
            new_centres[row["cluster"]] = [float(row[z]) for z in zcols]
        # Both assignments derive from the same cached row and literal centres, so
        # a step needs no join and the plan does not grow.
        before = assign(points, centres).withColumnRenamed("cluster", "before")
        changed = assign(before, new_centres).filter(F.col("before") != F.col("cluster")).count()
        centres = new_centres
        assigned = assign(points, centres)
        if changed == 0:
            break
    else:
        raise RuntimeError(f"driver clusters still change after {max_steps} steps")
    return assigned.select("driver_id", *CLUSTER_FEATURES, "cluster")
