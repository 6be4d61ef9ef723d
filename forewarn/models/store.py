"""Save and load versioned models. Each version is stored in two formats.

* `parameters` is a single Parquet row with the model type, feature names, parameters and threshold. The jobs load
  this format because it scores fastest and supports explanations.
* `pipeline` is a Spark ML `PipelineModel` of built-in stages, which any Spark application can load and apply without
  this library, in any language. It produces identical scores.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import SparkSession

from forewarn.models.boosted import BoostedModel
from forewarn.models.logistic import LogisticModel
from forewarn.models.training_data import input_sql
from forewarn.session import run_concurrently
from forewarn.sources import files

Model = LogisticModel | BoostedModel

_MODEL_CLASSES = {
    model_cls.__name__: model_cls for model_cls in (LogisticModel, BoostedModel)
}


def to_pipeline_model(model: Model) -> PipelineModel:
    """Build a pipeline that assembles features by name and adds `score`, `threshold` and `is_hit` columns."""
    threshold = f"{model.threshold:.17e}D"
    projections = (
        f"*, array({', '.join(map(input_sql, model.inputs))}) as input_values",
        f"* except (input_values), 1 / (1 + exp(-({model.log_odds_sql('input_values')}))) as score",
        f"*, {threshold} as threshold, score >= {threshold} as is_hit",
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"select {columns} from __THIS__")
            for columns in projections
        ]
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model as the next version under `path`. Earlier versions are kept, so an interrupted save is safe."""
    fields = {"kind": type(model).__name__, **asdict(model)}
    params_table = pa.table(
        {name: [np.asarray(value).tolist()] for name, value in fields.items()}
    )
    version_path = f"{path}/version={max(_list_versions(spark, path), default=0) + 1}"
    run_concurrently(
        spark,
        lambda: spark.createDataFrame(params_table).write.parquet(
            f"{version_path}/parameters"
        ),
        lambda: to_pipeline_model(model).save(f"{version_path}/pipeline"),
    )
    files.write_marker(spark, f"{version_path}/_complete")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest complete version of a model."""
    fields = (
        spark.read.parquet(f"{get_latest_version_path(spark, path)}/parameters")
        .first()
        .asDict()
    )
    model_cls = _MODEL_CLASSES[fields.pop("kind")]
    inputs = fields.pop("inputs")
    return model_cls(
        inputs,
        **{
            name: np.array(v) if isinstance(v, list) else v
            for name, v in fields.items()
        },
    )


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest complete version of a model as a Spark ML pipeline."""
    return PipelineModel.load(f"{get_latest_version_path(spark, path)}/pipeline")


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest model version that has a `_complete` marker."""
    for version in sorted(_list_versions(spark, path), reverse=True):
        if files.exists(spark, f"{path}/version={version}/_complete"):
            return f"{path}/version={version}"
    raise FileNotFoundError(f"no saved model at {path}; train one first")


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return list(map(int, files.list_partition_values(spark, path, "version")))
