"""Fit a model on a bounded sample inside one task, so that the driver only holds the result."""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Model = TypeVar("Model")


def _return_freed_memory() -> None:
    """Hand freed memory back to the system: the worker lives on and runs other tasks beside the executor."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """What ``fit`` makes of all rows of ``sample``, whose number the caller bounds. An empty sample is an empty table."""
    schema = sample.limit(0).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(fit(pa.Table.from_batches(list(batches), schema)))
        _return_freed_memory()
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    row = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row.model) if row else fit(schema.empty_table())  # without rows there may be no task
