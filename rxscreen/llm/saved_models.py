"""Persistence for trained corpus models, so that later crawls are scored exactly like the first.

A folder holds at most one current model of each type. A save only becomes visible once complete.
Models are stored as JSON, NumPy and Parquet files, so loading one never executes code from it.
"""

from __future__ import annotations

from collections.abc import Callable
from io import BytesIO
from typing import Any, TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxscreen.sources.files import read_bytes, read_json, write_bytes, write_json
from rxscreen.sources.store import Store, Table

Model = TypeVar("Model", bound=tuple)


def save_model(spark: SparkSession, folder: str, model: tuple) -> None:
    """Save a model returned by a ``fit_`` function, replacing any model of the same type."""
    with _get_model_table(spark, folder, type(model)).new_folder() as version_path:
        _write(spark, f"{version_path}/model", type(model), model)


def load_model(spark: SparkSession, folder: str, model_type: type[Model]) -> Model:
    """Load the latest saved model of this type. Raise ``FileNotFoundError`` if there is none."""
    return _read_value(
        spark,
        f"{_get_model_table(spark, folder, model_type).latest_folder()}/model",
        model_type,
    )


def load_or_fit_model(
    spark: SparkSession,
    folder: str | None,
    model_type: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model, fitting and saving it first if missing. If ``folder`` is None, only fit it."""
    if folder is None:
        return fit()
    if not _get_model_table(spark, folder, model_type).exists():
        save_model(spark, folder, fit())
    return load_model(spark, folder, model_type)


def _get_model_table(spark: SparkSession, folder: str, model_type: type) -> Table:
    return Store(spark, folder).table(model_type.__name__)


def _write(spark: SparkSession, path: str, value_type: type, value: Any) -> None:
    if hasattr(value_type, "_fields"):
        for name, field_type in get_type_hints(value_type).items():
            _write(spark, f"{path}.{name}", field_type, getattr(value, name))
    elif value_type is DataFrame:
        value.write.parquet(path)
    elif value_type is np.ndarray:
        np.save(buffer := BytesIO(), value, allow_pickle=False)
        write_bytes(spark, f"{path}.npy", buffer.getvalue())
    elif value_type is pa.Array:
        pq.write_table(pa.table({"value": value}), buffer := BytesIO())
        write_bytes(spark, f"{path}.parquet", buffer.getvalue())
    else:
        write_json(
            spark,
            f"{path}.json",
            value.item() if isinstance(value, np.generic) else value,
        )


def _read_value(spark: SparkSession, path: str, value_type: type) -> Any:
    if hasattr(value_type, "_fields"):
        fields = get_type_hints(value_type).items()
        return value_type(
            *(
                _read_value(spark, f"{path}.{name}", field_type)
                for name, field_type in fields
            )
        )
    if value_type is DataFrame:
        return spark.read.parquet(path)
    if value_type is np.ndarray:
        return np.load(BytesIO(read_bytes(spark, f"{path}.npy")), allow_pickle=False)
    if value_type is pa.Array:
        column = pq.read_table(BytesIO(read_bytes(spark, f"{path}.parquet")))["value"]
        return column.combine_chunks()
    return read_json(spark, f"{path}.json")
