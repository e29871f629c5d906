"""Base classes that let plain dataclasses be used as `pyspark.ml.Pipeline` stages and persisted with the pipeline."""

from __future__ import annotations

import dataclasses
import importlib
import json
import warnings
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardiomill.functions.arrow import apply_matrix_udf
from cardiomill.operators.splits import NO_FOLD
from cardiomill.runtime import run_concurrently
from cardiomill.sources import files
from cardiomill.sources.store import SUCCESS_MARKER, latest_run_dir, next_run_dir


class EmptyTrainingSetError(ValueError):
    def __init__(self):
        super().__init__("there are no training rows to fit on")


class ConvergenceWarning(UserWarning):
    """An iterative fit hit its iteration limit. The last state is returned unless warnings are raised as errors."""


def warn_not_converged(algorithm: str, max_iter: int) -> None:
    warnings.warn(
        f"{algorithm} did not converge in {max_iter} steps",
        ConvergenceWarning,
        stacklevel=2,
    )


class BaseEstimator(Estimator):
    """An estimator whose hyperparameters are dataclass fields."""

    def __post_init__(self):
        Estimator.__init__(self)

    def fit_each(self, dfs: Sequence[DataFrame]) -> list[Model]:
        """Fit one model per DataFrame, either concurrently or in shared passes if the estimator supports it."""
        return run_concurrently(dfs[0].sparkSession, self.fit, dfs)


class BaseModel(Model, MLWritable, MLReadable):
    """A model whose state is dataclass fields: numbers, arrays, DataFrames, other dataclasses and lists of these."""

    def __post_init__(self):
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader()


class BaseRegressionModel(BaseModel):
    """A model that adds a `prediction` column by calling `predict` on batches of vectors with no missing values."""

    def predict(self, x: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prediction", apply_matrix_udf(self.predict, "double", "features")
        )


def predict_per_model(
    models: Sequence[BaseRegressionModel], x: np.ndarray
) -> np.ndarray:
    """Return a matrix with one column of predictions per model."""
    return np.column_stack([model.predict(x) for model in models])


class MultiFoldEstimator(BaseEstimator):
    """A regression estimator that can fit several models in shared passes, each with one `fold` held out."""

    def fit_folds(
        self, df: DataFrame, held_out_folds: Sequence[int]
    ) -> list[BaseRegressionModel]:
        raise NotImplementedError

    def fit_folds_of_each(
        self, dfs: Sequence[DataFrame], held_out_folds: Sequence[int]
    ) -> list[list[BaseRegressionModel]]:
        return run_concurrently(
            dfs[0].sparkSession, lambda df: self.fit_folds(df, held_out_folds), dfs
        )

    def fit_each(self, dfs: Sequence[DataFrame]) -> list[BaseRegressionModel]:
        single_fold_dfs = [df.withColumn("fold", lit(0)) for df in dfs]
        return [
            model for (model,) in self.fit_folds_of_each(single_fold_dfs, [NO_FOLD])
        ]

    def _fit(self, df: DataFrame) -> BaseRegressionModel:
        return self.fit_folds(df.withColumn("fold", lit(0)), [NO_FOLD])[0]


class _StateWriter(MLWriter):
    """Serializes model state as JSON and DataFrames as Parquet, so loading a model never executes code from a file."""

    def __init__(self, model: BaseModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        state = self._encode(self.model, path)
        metadata = {"class": state["class"], "uid": self.model.uid}
        files.write_bytes(
            self.sparkSession, f"{path}/state.json", json.dumps(state).encode()
        )
        files.write_bytes(
            self.sparkSession,
            f"{path}/metadata/part-00000",
            json.dumps(metadata).encode(),
        )

    def _encode(self, value: Any, path: str) -> Any:
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return {"table": "parquet"}
        if isinstance(value, np.ndarray):
            return {
                "dtype": value.dtype.name,
                "shape": value.shape,
                "values": value.ravel().tolist(),
            }
        if dataclasses.is_dataclass(value):
            names = [field.name for field in dataclasses.fields(value)]
            return {
                "class": f"{type(value).__module__}.{type(value).__name__}",
                "fields": {
                    name: self._encode(getattr(value, name), f"{path}/{name}")
                    for name in names
                },
            }
        if isinstance(value, (list, tuple)):
            return [
                self._encode(item, f"{path}/{index}")
                for index, item in enumerate(value)
            ]
        return value.item() if isinstance(value, np.generic) else value


class _StateReader(MLReader):
    def load(self, path: str) -> BaseModel:
        return self._decode(
            json.loads(files.read_bytes(self.sparkSession, f"{path}/state.json")), path
        )

    def _decode(self, state: Any, path: str) -> Any:
        match state:
            case {"table": _}:
                return self.sparkSession.read.parquet(path)
            case {"dtype": dtype, "shape": shape, "values": values}:
                return np.array(values, dtype).reshape(shape)
            case {"class": name, "fields": fields}:
                module, _, class_name = name.rpartition(".")
                if not module.startswith("cardiomill."):
                    raise ValueError(f"{name} is not a model of this library")
                values = {
                    field: self._decode(value, f"{path}/{field}")
                    for field, value in fields.items()
                }
                return getattr(importlib.import_module(module), class_name)(**values)
            case list():
                return [
                    self._decode(item, f"{path}/{index}")
                    for index, item in enumerate(state)
                ]
        return state


def save_pipeline(spark: SparkSession, model: PipelineModel, base_dir: str) -> None:
    """Save the fitted pipeline as a new run under `base_dir`. The run is committed only after all stages are written."""
    path = next_run_dir(spark, base_dir)
    model.write().session(spark).save(path)
    files.write_bytes(spark, f"{path}/{SUCCESS_MARKER}", b"")


def load_pipeline(spark: SparkSession, base_dir: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(latest_run_dir(spark, base_dir))
