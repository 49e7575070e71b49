"""Chance that an incident is severe (severity 3 or 4), learned with Spark ML.

Trained on incidents of the earlier years only and scored on the latest year, so no
label of the scored year reaches the fit. Features come from every kept delivery
column except the id, the label and the free-text fields: numbers are imputed with
their training medians plus a missing flag, flags are used as 0/1, and short text
categories are one-hot encoded (unseen values fold into one bucket).

The model is an L1-regularised logistic regression, which keeps its mean prediction at
the training share of severe incidents. Its strength is chosen by fitting on all but
the last training year and validating on that year, then the chosen model is refit on
every training year. Features are encoded once for all strengths and written, as encoding
takes longer than many steps of a fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.plans.prepare import prepare_from
from wreckon.schemas import ROAD_FEATURE_FLAGS
from wreckon.session import compiled_methods, fresh_folder, written
from wreckon.sources.tables import Tables

NUMERIC_FEATURES = [
    "tmc", "start_lat", "start_lng", "end_lat", "end_lng", "distance_mi", "number", "temperature_f",
    "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in",
]
CATEGORY_FEATURES = [
    "source", "state", "side", "timezone", "weather_type", "weather_condition_key", "wind_direction_key",
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight", "day", "day_type",
    "hour_key", "month_key", "tmc_key",
]
FLAG_FEATURES = [*ROAD_FEATURE_FLAGS, "is_weekend", "is_holiday"]
RAW_CARRY = [
    "source", "end_lat", "end_lng", "distance_mi", "number", "side", "timezone", "temperature_f",
    "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_direction", "wind_speed_mph",
    "precipitation_in", "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
    "amenity", "crossing", "junction", "no_exit", "railway", "roundabout", "station", "turning_loop",
]


def model_frame(incidents: DataFrame) -> DataFrame:
    """Label and raw features of prepared incidents that carry the raw delivery columns."""

    def text(c: str) -> F.Column:
        return F.upper(F.trim(F.col(c)))

    return incidents.select(
        "id", "year",
        F.col("severity").isin(3, 4).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).cast("double").alias(f"{c}_f") for c in FLAG_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES],
        "source", "state", "side", "timezone", "weather_type", "sunrise_sunset", "civil_twilight",
        "nautical_twilight", "astronomical_twilight", "day", "day_type",
        text("weather_condition").alias("weather_condition_key"),
        text("wind_direction").alias("wind_direction_key"),
        F.col("hour").cast("string").alias("hour_key"),
        F.col("month").cast("string").alias("month_key"),
        F.col("tmc").cast("string").alias("tmc_key"),
    )


L1_STRENGTHS = (0.003, 0.01, 0.03)


def feature_pipeline() -> Pipeline:
    """From the raw features to one vector."""
    indexed = [f"{c}_idx" for c in CATEGORY_FEATURES]
    onehot = [f"{c}_vec" for c in CATEGORY_FEATURES]
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    stages = [
        StringIndexer(inputCols=CATEGORY_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(
            inputCols=[*imputed, *[f"{c}_missing" for c in NUMERIC_FEATURES], *[f"{c}_f" for c in FLAG_FEATURES], *onehot],
            outputCol="raw_features",
            handleInvalid="keep",
        ),
    ]
    return Pipeline(stages=stages)


def severity_regression(reg_param: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param, elasticNetParam=1.0)


def encoded(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    """Feature vectors and labels, written so that each pass of a fit only reads them."""
    return written(encoder.transform(rows).select("raw_features", "label"), "model-features")


def fit_features(rows: DataFrame) -> tuple[PipelineModel, StandardScalerModel, DataFrame]:
    """The encoder and the scaler fitted to ``rows``, and the rows' encoded features."""
    encoder = feature_pipeline().fit(rows)
    features = encoded(encoder, rows)
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    return encoder, scaler.fit(features), features


def choose_strength(frame: DataFrame, train_years: list[int]) -> float:
    """The L1 strength with the best ROC area on the last training year when fit on
    the years before it (training years only)."""
    if len(train_years) < 2:
        return L1_STRENGTHS[1]
    fit_years, check_year = sorted(train_years)[:-1], sorted(train_years)[-1]
    fit, check = frame.where(F.col("year").isin(fit_years)), frame.where(F.col("year") == check_year)
    encoder, scaler, features = fit_features(fit)
    fit, check = scaler.transform(features), scaler.transform(encoded(encoder, check))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    scores = {r: auc.evaluate(severity_regression(r).fit(fit).transform(check)) for r in L1_STRENGTHS}
    return max(scores, key=scores.get)


def train_severity_model(frame: DataFrame, train_years: list[int]) -> PipelineModel:
    strength = choose_strength(frame, train_years)
    rows = frame.where(F.col("year").isin(train_years))
    encoder, scaler, features = fit_features(rows)
    regression = severity_regression(strength).fit(scaler.transform(features))
    return PipelineModel([*encoder.stages, scaler, regression])


def score_severity(model: PipelineModel, frame: DataFrame, score_year: int) -> DataFrame:
    scored = model.transform(frame.where(F.col("year") == score_year))
    return scored.select("id", vector_to_array("probability")[1].alias("p_severe"))


def severity_risk_model_job(
    spark: SparkSession, root: str, train_years: tuple[int, ...] = (2016, 2017, 2018), score_year: int = 2019
) -> DataFrame:
    """Fit on the earlier years of every state, save the fitted model, score the latest year."""
    incidents = prepare_from(Tables(spark, root), None, RAW_CARRY)
    frame = written(model_frame(incidents), "model-rows")
    with compiled_methods(spark):
        model = train_severity_model(frame, list(train_years))
    model.write().save(fresh_folder(spark, "severity-model"))
    return score_severity(model, frame, score_year)
