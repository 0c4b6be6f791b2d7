"""Models for trip duration and late departure risk.

Trips with identical features are aggregated into one weighted example before fitting, so the training
data is read once and the fitting cost does not depend on the number of trips.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import ColumnLike
from ridelake.functions.geo import VALID_COORDINATES_SQL, great_circle_km
from ridelake.operators.additive import LOG_ODDS, fit_additive
from ridelake.operators.joins import join_dimension
from ridelake.plans.core.loading import load_trips
from ridelake.plans.forecasts import FIRST_HELD_OUT_DAY
from ridelake.plans.trips.punctuality import IS_ON_TIME, load_trip_delays
from ridelake.plans.weather.effects import MAX_TRIP_MINUTES, PLAUSIBLE_DURATION
from ridelake.plans.weather.hours import load_weather, with_weather
from ridelake.sources.schemas import read_input
from ridelake.workspace import materialize, materialize_with_metrics, store

logger = logging.getLogger(__name__)

# Model terms in fitting order, with their regularization strength (the trip count at which an effect is halved).
# When the distance is unknown the stop pair is its proxy, so that term is regularized much less.
DURATION_TERMS = {
    "hour": 10,
    "rain": 10,
    "line": 5,
    "located_pair": 3,
    "unlocated_pair": 0.3,
}
LATENESS_TERMS = {"line": 10, "hour": 30, "rain": 30}


def predict_durations(
    trips: DataFrame, stops: DataFrame, weather: DataFrame, first_held_out_day: date
) -> DataFrame:
    """Return valid holdout trips with ``predicted_min`` and their transport mode's mean as ``baseline_min``.

    The initial estimate is a per-mode power law of great-circle distance. Effects are additive in log space,
    since rain and rush hour scale durations proportionally. Returns no rows if the training set is empty.
    """
    train_df, test_df = _train_test_split(
        _with_duration_features(trips, stops, weather), first_held_out_day
    )
    aggregated = train_df.groupBy("modal", "log_km", *DURATION_TERMS).agg(
        F.expr("avg(ln(duration_min)) AS label"),
        F.expr("count(*) AS weight"),
        F.expr("sum(duration_min) AS minutes"),
    )
    examples, (overall_mean,) = materialize_with_metrics(
        aggregated, F.expr("sum(minutes) / sum(weight)")
    )
    if overall_mean is None:
        return test_df.limit(0).withColumns(
            {"baseline_min": F.lit(0.0), "predicted_min": F.lit(0.0)}
        )
    coefficients = store(_fit_distance_regressions(examples), "distance-laws")

    def with_initial_estimate(df: DataFrame) -> DataFrame:
        estimate = f"coalesce(level + slope * (log_km - usual_log_km), mean_label, ln({overall_mean}))"
        return join_dimension(
            df, coefficients, ["modal"], salt_by=list(DURATION_TERMS)
        ).withColumn("guess", F.expr(estimate))

    predicted = fit_additive(with_initial_estimate(examples), DURATION_TERMS).predict(
        with_initial_estimate(test_df), ["trip_id"]
    )
    return predicted.withColumns(
        {
            "baseline_min": F.coalesce("mean_minutes", F.lit(overall_mean)),
            "predicted_min": F.expr(
                f"least(greatest(exp(prediction), 1), {MAX_TRIP_MINUTES})"
            ),
        }
    )


def compute_duration_mae(predictions: DataFrame) -> Row:
    """Compute the mean absolute error, in minutes, of the ``model`` and the ``baseline``."""
    return predictions.selectExpr(
        "avg(abs(predicted_min - duration_min)) AS model",
        "avg(abs(baseline_min - duration_min)) AS baseline",
    ).first()


def score_lateness(
    delays: DataFrame, weather: DataFrame, first_held_out_day: date
) -> DataFrame:
    """Return scheduled holdout trips with the ``is_late`` label and its predicted probability as ``risk``.

    Uses only features known before departure: the line, the scheduled hour and the weather at that hour.
    """
    scheduled = delays.filter("delay_minutes IS NOT NULL").withColumn(
        "is_late", F.expr(f"NOT ({IS_ON_TIME})")
    )
    features = with_weather(
        scheduled, weather, at="scheduled_ts", how="left"
    ).withColumns(
        {
            "line": F.col("line_id"),
            "hour": F.hour("scheduled_ts"),
            "rain": F.col("is_rain"),
        }
    )
    train_df, test_df = _train_test_split(features, first_held_out_day)
    aggregated = train_df.groupBy(*LATENESS_TERMS).agg(
        F.expr("avg(int(is_late)) AS label"), F.expr("count(*) AS weight")
    )
    # Laplace smoothing keeps the rate strictly between 0 and 1.
    base_rate_expr = F.expr(
        "coalesce((sum(weight * label) + 1) / (sum(weight) + 2), 0.5)"
    )
    examples, (base_rate,) = materialize_with_metrics(aggregated, base_rate_expr)
    model = fit_additive(
        examples.withColumn("guess", F.lit(base_rate)), LATENESS_TERMS, LOG_ODDS
    )
    return model.predict(
        test_df.withColumn("guess", F.lit(base_rate)), ["trip_id"]
    ).withColumnRenamed("prediction", "risk")


def compute_roc_auc(scores: DataFrame) -> float | None:
    """Compute the ROC AUC of ``risk`` against ``is_late``, or return None if either class is missing."""
    if not scores.selectExpr("bool_or(is_late) AND bool_or(NOT is_late)").first()[0]:
        return None
    outcomes = scores.groupBy("risk", F.expr("double(is_late) AS label")).count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    ).evaluate(outcomes)


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_held_out_day: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict holdout trip durations from mode, line, stops, time and weather, and log the MAE."""
    trips = load_trips(spark, data_dir)
    stops = read_input(spark, data_dir, "stops")
    predicted = predict_durations(
        trips, stops, load_weather(spark, data_dir), first_held_out_day
    )
    predictions = materialize(
        predicted.select(
            "trip_id", "modal", "duration_min", "baseline_min", "predicted_min"
        )
    )
    logger.info(
        "Trip duration MAE in minutes: model %s, baseline %s",
        *compute_duration_mae(predictions),
    )
    return predictions


def late_departure_risk(
    spark: SparkSession, data_dir: str, first_held_out_day: date = FIRST_HELD_OUT_DAY
) -> DataFrame:
    """Predict the probability that each holdout trip departs over five minutes late, and log the ROC AUC."""
    scored = score_lateness(
        load_trip_delays(spark, data_dir),
        load_weather(spark, data_dir),
        first_held_out_day,
    )
    scores = materialize(
        scored.select("trip_id", "line_id", "scheduled_ts", "is_late", "risk")
    )
    logger.info(
        "Late departure risk: area under the ROC curve %s", compute_roc_auc(scores)
    )
    return scores


def _with_duration_features(
    trips: DataFrame, stops: DataFrame, weather: DataFrame
) -> DataFrame:
    enriched = with_weather(
        trips.filter(f"departure_ts IS NOT NULL AND {PLAUSIBLE_DURATION}"),
        weather,
        how="left",
    )
    for endpoint in ("origin", "dest"):
        coords = stops.filter(VALID_COORDINATES_SQL).selectExpr(
            f"stop_id AS {endpoint}_stop_id", f"struct(lat, lon) AS {endpoint}"
        )
        enriched = join_dimension(
            enriched, coords, [f"{endpoint}_stop_id"], salt_by=["trip_id"]
        )
    # Add 0.5 km to account for boarding and alighting time, which applies even at zero distance.
    log_km = F.log(
        great_circle_km("origin.lat", "origin.lon", "dest.lat", "dest.lon") + 0.5
    )
    stop_pair = _cross_features(
        "modal", F.sort_array(F.array("origin_stop_id", "dest_stop_id"))
    )
    return enriched.withColumn("log_km", log_km).withColumns(
        {
            "hour": _cross_features("modal", F.hour("departure_ts")),
            "rain": _cross_features("modal", "is_rain"),
            "line": F.col("line_id"),
            "located_pair": F.when(F.expr("log_km IS NOT NULL"), stop_pair),
            "unlocated_pair": F.when(
                F.expr("log_km IS NULL AND origin_stop_id || dest_stop_id IS NOT NULL"),
                stop_pair,
            ),
        }
    )


def _fit_distance_regressions(examples: DataFrame) -> DataFrame:
    """Compute per-mode means and a least-squares fit of log duration on log distance, where distance is known."""

    def weighted_mean_sql(expr: str) -> str:
        return f"sum(weight * {expr}) FILTER (WHERE located) / sum(weight) FILTER (WHERE located)"

    # A small ridge penalty stabilizes the slope when the distance variance is near zero.
    regularized_variance = f"{weighted_mean_sql('log_km * log_km')} - usual_log_km * usual_log_km + 1 / sum(weight)"
    return (
        examples.withColumn("located", F.expr("log_km IS NOT NULL"))
        .groupBy("modal")
        .agg(
            F.expr("sum(minutes) / sum(weight) AS mean_minutes"),
            F.expr("sum(weight * label) / sum(weight) AS mean_label"),
            F.expr(f"{weighted_mean_sql('log_km')} AS usual_log_km"),
            F.expr(f"{weighted_mean_sql('label')} AS level"),
            F.expr(
                f"({weighted_mean_sql('log_km * label')} - usual_log_km * level) / ({regularized_variance}) AS slope"
            ),
        )
    )


def _cross_features(*cols: ColumnLike) -> Column:
    """Build a feature cross: one non-null string per combination of values."""
    return F.struct(*cols).cast("string")


def _train_test_split(
    trips: DataFrame, first_held_out_day: date
) -> tuple[DataFrame, DataFrame]:
    is_training = F.expr(f"trip_date < DATE '{first_held_out_day}'")
    return trips.filter(is_training), trips.filter(~is_training)
