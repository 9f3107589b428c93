"""Side tables of any size that every task goes through in slices.

A table that each document must be compared with, such as queries or benchmark
items, may outgrow a broadcast.  It is written once to the shared work folder,
and tasks read it there, a bounded slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from revlens.session import new_work_dir, open_folder


def write_slices(table: DataFrame, purpose: str) -> str:
    """Write a table to a new shared folder and return the folder."""
    folder = new_work_dir(table.sparkSession, purpose)
    table.write.parquet(folder)
    return folder


def read_slices(folder: str, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The table's rows in record batches of ``rows`` at most, in the same order for every task."""
    store, root = open_folder(folder)
    files = ds.dataset(root, filesystem=store, format="parquet")
    for batch in files.to_batches(batch_size=rows, batch_readahead=1, fragment_readahead=1, use_threads=False):
        if batch.num_rows:
            yield batch
