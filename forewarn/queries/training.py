"""Queries that train, publish, explain and retrain models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from forewarn.features import get_model_input_columns
from forewarn.functions.checks import is_valid_reading
from forewarn.functions.numeric import present
from forewarn.models.logistic import fit_logistic
from forewarn.models.reasons import alert_reasons
from forewarn.models.store import load_pipeline, save_model
from forewarn.operators.cooldown import AlertPolicy
from forewarn.operators.joins import semi_join
from forewarn.operators.splits import filter_splits
from forewarn.plans import (
    backtest,
    feed,
    ingest,
    retraining,
    selection,
    training,
    workflow,
)
from forewarn.queries.shared import SETTINGS, create_lake_with_silver, build_temp_silver
from forewarn.schemas import LABEL, conform_to_schema
from forewarn.sources import inputs
from forewarn.sources.changes import SLICE_KEYS
from forewarn.sources.lake import Lake
from forewarn.sources.tables import Table

_HELD_OUT_COLUMNS = ("record_id", "service_id", "ts", "split", LABEL)


def _join_gold_scores(lake: Lake, df: DataFrame) -> DataFrame:
    gold = lake.gold.read().selectExpr(
        "prediction_id as record_id", "score as gold_score"
    )
    return df.join(gold, "record_id", "left").select(*df.columns, "gold_score")


def _read_stored_scores(table: Table) -> DataFrame:
    record_id = col("prediction_id").alias("record_id")
    return table.read().select(
        record_id, "ts", "service_id", "env", "split", LABEL, "score"
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the class-balanced logistic baseline and return the validation and test scores written to gold."""
    lake = create_lake_with_silver(spark, data_dir)
    training.train_baseline(lake)
    return _read_stored_scores(lake.gold)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees with early stopping and return the validation and test scores written to gold."""
    lake = create_lake_with_silver(spark, data_dir)
    training.train_boosted(lake)
    return _read_stored_scores(lake.gold)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on all training rows and return its scaling parameters and coefficients."""
    train_df = filter_splits(build_temp_silver(spark, data_dir), "train")
    return fit_logistic(
        train_df, get_model_input_columns(SETTINGS.features), SETTINGS.logistic
    ).parameters(spark)


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation metric after each tree, along with the early stopping point."""
    return training.fit_primary(build_temp_silver(spark, data_dir), SETTINGS).curve


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the baseline, then score the full feature history with the reloaded model."""
    lake = create_lake_with_silver(spark, data_dir)
    save_model(
        spark,
        training.fit_baseline(lake.silver.read(), lake.settings),
        lake.model_path(training.BASELINE),
    )
    training.score_history(lake, training.BASELINE)
    return _read_stored_scores(lake.score_history).drop("env")


def score_with_ml_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the baseline, score the held-out days with its saved Spark ML pipeline, and join the gold scores."""
    lake = create_lake_with_silver(spark, data_dir)
    training.train_baseline(lake)
    pipeline = load_pipeline(spark, lake.model_path(training.BASELINE))
    scored_df = pipeline.transform(filter_splits(lake.silver.read(), "val", "test"))
    return _join_gold_scores(
        lake, scored_df.select(*_HELD_OUT_COLUMNS, "score", "threshold", "is_hit")
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three models on the validation days and return their scores joined to the best model's gold scores."""
    lake = create_lake_with_silver(spark, data_dir)
    scores = selection.select_model(lake).withColumnRenamed(
        "prediction_id", "record_id"
    )
    result_columns = "score", "val_average_precision", "threshold", "chosen"
    return _join_gold_scores(
        lake, scores.select("candidate", *_HELD_OUT_COLUMNS, *result_columns)
    )


def overwrite_gold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite gold with a later model run and report which run each service-day contains afterwards."""
    lake = Lake.scratch(spark)
    earlier, later = (
        inputs.predictions(spark, data_dir, name)
        for name in ("predictions", "challenger_predictions")
    )
    training.publish_scores(lake, earlier, "earlier")
    training.publish_scores(lake, later, "challenger")
    grouped = lake.gold.read().groupBy("utc_date", "service_id", "model_run")
    return grouped.agg(
        count("*").alias("row_count"),
        count(present("score")).alias("scored_rows"),
        avg(present("score")).alias("mean_score"),
    )


def linear_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each of the baseline's test alerts with the three features that increased its score the most."""
    silver = build_temp_silver(spark, data_dir)
    alert_settings = SETTINGS.alerts
    model = training.fit_baseline(silver, SETTINGS)
    reasons = alert_reasons(
        model,
        filter_splits(silver, "test"),
        AlertPolicy(alert_settings.threshold, alert_settings.cooldown_min),
    )
    return reasons.join(model.parameters(spark), "feature").select(
        *reasons.drop("contribution").columns,
        "center",
        "spread",
        "coefficient",
        "contribution",
    )


def tree_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each of the boosted model's test alerts, at its calibrated threshold, with the top Shapley values."""
    lake = create_lake_with_silver(spark, data_dir)
    model = training.train_boosted(lake)
    policy = AlertPolicy(model.threshold, lake.settings.alerts.cooldown_min)
    return alert_reasons(model, filter_splits(lake.silver.read(), "test"), policy)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the baseline; on a drift alert, retrain it on recent days and keep the better model."""
    lake = create_lake_with_silver(spark, data_dir)
    training.train_baseline(lake)
    return retraining.retrain_on_drift(lake, training.BASELINE)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw telemetry to evaluated scores, and summarize the stored layers."""
    lake = Lake.scratch(spark)
    ingest.land(lake, inputs.telemetry(spark, data_dir))
    workflow.run(lake, "first")
    return workflow.describe_layers(lake)


def refresh_corrected_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and repair a lake, apply the resends and refresh it, then count each layer's rows per service-day."""
    lake = Lake.scratch(spark)
    ingest.land(lake, inputs.telemetry(spark, data_dir))
    workflow.run(lake, "first", ("validate", "features", "baseline"))
    workflow.run(lake, "repair", ("repair",))
    ingest.apply_resends(lake, inputs.telemetry_resends(spark, data_dir))
    workflow.run(lake, "refresh", workflow.REFRESH)

    layers = {
        f"{name}_rows": getattr(lake, name).read()
        for name in ("raw", "bronze", "quarantine", "silver", "gold")
    }
    invalid_raw_df = lake.raw.read().filter(~is_valid_reading().eqNullSafe(True))
    layers["recovered"] = semi_join(
        lake.bronze.read(), invalid_raw_df, ["batch_no", "record_id"]
    )
    schema = {
        "utc_date": "date",
        "service_id": "string",
        "latency_p95_ms_mean_60m": "double",
    }
    layer_dfs = (
        conform_to_schema(df, schema).withColumn("layer", lit(name))
        for name, df in layers.items()
    )
    grouped = reduce(DataFrame.union, layer_dfs).groupBy(*SLICE_KEYS)
    return grouped.agg(
        *(count_if(col("layer") == name).alias(name) for name in layers),
        coalesce(F.sum("latency_p95_ms_mean_60m"), lit(0.0)).alias(
            "latency_feature_sum"
        ),
    )


def publish_explained_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted trees, publish their alert feed, and return the gold rows left-joined to the feed entries."""
    lake = create_lake_with_silver(spark, data_dir)
    threshold = lake.settings.alerts.threshold_for(
        training.train_boosted(lake).threshold
    )
    feed.publish_feed(lake)
    scores = _read_stored_scores(lake.gold).withColumn("threshold", lit(threshold))
    feed_entries = (
        lake.alert_feed.read_so_far()
        .drop(*scores.columns[1:])
        .select(lit(True).alias("fired"), "*")
    )
    return scores.join(feed_entries, "record_id", "left").fillna(
        {"fired": False, "delivered": False}
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and recalibrate the baseline every four days of history, and return each fold's held-out scores."""
    scores = backtest.backtest(Lake.scratch(spark), build_temp_silver(spark, data_dir))
    record_id = col("prediction_id").alias("record_id")
    return scores.select(
        "fold_no", record_id, "service_id", "ts", "split", LABEL, "score", "threshold"
    )
