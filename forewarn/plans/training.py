"""Silver-to-gold jobs: train and evaluate models, and publish their scores."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forewarn.features import get_model_input_columns
from forewarn.models.boosting import BoostingResult, fit_boosted
from forewarn.models.logistic import LogisticModel, fit_logistic
from forewarn.models.store import Model, load_model, save_model
from forewarn.operators import ranking, thresholds
from forewarn.operators.joins import semi_join
from forewarn.operators.sampling import downsample_negatives
from forewarn.operators.splits import filter_splits
from forewarn.plans.silver import read_held_out_silver, newest_day
from forewarn.schemas import (
    GOLD_REQUIRED,
    SCORE,
    conform_to_schema,
    require_columns,
    create_small_df,
)
from forewarn.scratch import checkpoint_df, get_checkpoint_dir
from forewarn.session import run_concurrently
from forewarn.settings import BASELINE, BOOSTED, CandidateModel, Settings, SplitDays
from forewarn.sources import files
from forewarn.sources.changes import SLICE_KEYS
from forewarn.sources.lake import Lake
from forewarn.sources.tables import written


class EvaluatedModel(NamedTuple):
    """A calibrated model with its held-out scores and ranking metrics per split."""

    model: Model
    scores: DataFrame
    ranking: DataFrame
    val_average_precision: float | None


def fit_baseline(
    silver_df: DataFrame, settings: Settings, readings_df: DataFrame | None = None
) -> LogisticModel:
    """Fit the logistic baseline on all positive training rows and a sample of the negative ones.

    If silver is not materialized, pass its source readings, including their split, as `readings_df`. The sample is
    then drawn from those, and only the sampled rows' features are staged for the duration of the fit.
    """
    spark = silver_df.sparkSession
    input_cols = get_model_input_columns(settings.features)
    logistic_settings = settings.logistic
    keys_df = None if readings_df is None else filter_splits(readings_df, "train")
    sample_df = downsample_negatives(
        filter_splits(silver_df, "train"),
        logistic_settings.negative_share,
        logistic_settings.seed,
        keys_df,
    )
    if readings_df is None:
        return fit_logistic(sample_df, input_cols, logistic_settings)
    with files.staging_folder(spark, get_checkpoint_dir(spark)) as staging_dir:
        return fit_logistic(
            written(sample_df, staging_dir), input_cols, logistic_settings
        )


def fit_primary(silver_df: DataFrame, settings: Settings) -> BoostingResult:
    """Fit the boosted trees on all training rows. Validation rows are used only for early stopping."""
    train_df = filter_splits(silver_df, "train")
    val_df = filter_splits(silver_df, "val")
    return fit_boosted(
        train_df, val_df, get_model_input_columns(settings.features), settings.boosting
    )


def fit_model_by_name(name: str, silver_df: DataFrame, settings: Settings) -> Model:
    """Fit the baseline, the boosted trees, or another candidate model defined in the settings."""
    candidate = next(
        (c for c in settings.candidates if c.name == name), None
    ) or CandidateModel(name, name)
    candidate_settings = candidate.applied_to(settings)
    return (
        fit_baseline(silver_df, candidate_settings)
        if candidate.kind == BASELINE
        else fit_primary(silver_df, candidate_settings).model
    )


def train_baseline(lake: Lake) -> Model:
    """Fit the baseline on the silver table and publish it."""
    return publish_model(
        lake, BASELINE, fit_baseline(lake.silver.recovered().read(), lake.settings)
    )


def train_boosted(lake: Lake) -> Model:
    """Fit the boosted trees on the silver table and publish the model with its validation curve."""
    model, curve_df = fit_primary(lake.silver.recovered().read(), lake.settings)
    return publish_model(lake, BOOSTED, model, validation_curve=curve_df)


def get_held_out_days(model: Model, settings: Settings) -> SplitDays:
    """Return the days on which a model was calibrated and tested."""
    return (
        settings.retrain.periods(model.newest_day)
        if model.retrained
        else settings.splits
    )


def gold_rows(model: Model, silver_df: DataFrame) -> DataFrame:
    """Score silver rows with a model and conform the result to the gold schema."""
    return conform_to_schema(
        model.score(silver_df).withColumnRenamed("record_id", "prediction_id"), SCORE
    )


def publish_scores(lake: Lake, scores: DataFrame, model_run: str) -> None:
    """Write a run's scores to gold, overwriting every slice they appear in so that a slice never mixes runs."""
    require_columns(scores, GOLD_REQUIRED, f"model run '{model_run}'")
    lake.gold.replace(scores.withColumn("model_run", lit(model_run)))


def held_out_scores(lake: Lake, model: Model) -> DataFrame:
    """Score a model's validation and test days, and checkpoint the result to avoid recomputation."""
    return checkpoint_df(
        gold_rows(
            model, read_held_out_silver(lake, get_held_out_days(model, lake.settings))
        )
    )


def evaluate_model(lake: Lake, model: Model) -> EvaluatedModel:
    """Score and rank the held-out days once, and calibrate the threshold on validation. Nothing is published."""
    scores = held_out_scores(lake, model)
    summary_df = ranking.summary(
        scores, ["split"], lake.settings.alerts.precision_target
    )
    summary_rows, latest_day = run_concurrently(
        lake.spark, summary_df.collect, lambda: newest_day(lake)
    )
    val_metrics = (
        (row.threshold, row.average_precision)
        for row in summary_rows
        if row.split == "val"
    )
    threshold, average_precision = next(val_metrics, (None, None))
    threshold = thresholds.FALLBACK_THRESHOLD if threshold is None else threshold
    metadata_cols = {"threshold": lit(threshold), "input_count": lit(len(model.inputs))}
    ranking_df = create_small_df(
        lake.spark, summary_rows, dict(summary_df.dtypes)
    ).withColumns(metadata_cols)
    return EvaluatedModel(
        replace(model, threshold=threshold, newest_day=latest_day),
        scores,
        ranking_df,
        average_precision,
    )


def write_gold(lake: Lake, name: str, scores: DataFrame) -> None:
    """Write the held-out scores of a model trained in this lake to gold, overwriting the slices they cover.

    Slices written by this lake's earlier models are deleted too, as they are no longer held out. External scores
    in other slices are preserved.
    """
    previous_scores_df = (
        lake.gold.recovered()
        .read_so_far()
        .filter(col("model_run").isin([name, *_list_saved_models(lake)]))
    )
    scope_df = scores.select("ts", "service_id").union(
        previous_scores_df.select("ts", "service_id")
    )
    lake.gold.fed_by(scores).replace(
        scores.withColumn("model_run", lit(name)), scope=scope_df
    )


def publish_model(
    lake: Lake, name: str, model: Model, **extra_tables: DataFrame
) -> Model:
    """Evaluate a model, save it with its threshold and report, and write its scores to gold."""
    with lake.silver.changes("gold"):
        model, scores, ranking_df, _ = evaluate_model(lake, model)
        class_report_df = thresholds.classification_report(scores, model.threshold)
        run_concurrently(
            lake.spark,
            lambda: write_gold(lake, name, scores),
            lambda: save_model(lake.spark, model, lake.model_path(name)),
            lambda: lake.write_report(
                name, ranking=ranking_df, classes=class_report_df, **extra_tables
            ),
        )
    return model


def get_gold_split_days(lake: Lake) -> SplitDays:
    """Return gold's validation and test days, which advance when a retrained model is deployed."""
    return (
        get_held_out_days(load_gold_model(lake)[1], lake.settings)
        if _list_saved_models(lake)
        else lake.settings.splits
    )


def load_gold_model(lake: Lake) -> tuple[str, Model]:
    """Load the saved model that produced the scores in gold, and return its name and the model."""
    names = _list_saved_models(lake) or [BOOSTED]
    (name,) = (
        lake.gold.read_so_far()
        .select("model_run")
        .filter(col("model_run").isin(names))
        .first()
        or names[:1]
    )
    return name, load_model(lake.spark, lake.model_path(name))


def rescore_changes(lake: Lake) -> None:
    """Update gold by rescoring the changed silver slices with the saved model, without retraining."""
    with lake.silver.changes("gold") as changes:
        if changes.slices is not None:
            name, model = load_gold_model(lake)
            changed_df = semi_join(
                read_held_out_silver(lake, get_held_out_days(model, lake.settings)),
                changes.slices,
                SLICE_KEYS,
            )
            lake.gold.replace(
                gold_rows(model, changed_df).withColumn("model_run", lit(name)),
                scope=changes.slices,
            )


def import_gold(lake: Lake, scores: DataFrame) -> None:
    """Import scores from an externally trained model into gold, overwriting the slices they cover."""
    publish_scores(lake, scores, "outside")


def score_history(lake: Lake, name: str | None = None) -> None:
    """Score all of silver with a saved model, by default the one that produced gold, without retraining."""
    silver_df = lake.silver.read()
    name = name or load_gold_model(lake)[0]
    scores = gold_rows(load_model(lake.spark, lake.model_path(name)), silver_df)
    lake.score_history.fed_by(silver_df).replace(
        scores.withColumn("model_run", lit(name)), scope=silver_df
    )


def _list_saved_models(lake: Lake) -> list[str]:
    """Return the names of the saved models, with the primary model first."""
    return sorted(
        files.list_dir(lake.spark, lake.model_path("")),
        key=lambda name: name != BOOSTED,
    )
