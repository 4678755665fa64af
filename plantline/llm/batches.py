"""Helpers for functions that Spark calls with the batches of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, text_col: str, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """Rows of docs for whose texts keep() is true; no shuffle, all columns unchanged."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(text_col).to_pylist()), pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of a partition that is sorted by key, cut anew so that each holds all rows of its keys."""
    held: list[pd.DataFrame] = []  # rows of the last key, which may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iat[-1]
        if not held or held[0][key].iat[0] != last:
            same = batch[key] == last
            yield pd.concat([*held, batch[~same]], ignore_index=True)
            held = [batch[same]]
        else:
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def group_cuts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the number of rows at the end."""
    n = len(keys[0])
    change = np.zeros(n + 1, bool)
    change[[0, n]] = True
    for key in keys:
        change[1:n] |= key[1:] != key[:-1]
    return np.flatnonzero(change) if n else np.zeros(1, int)
