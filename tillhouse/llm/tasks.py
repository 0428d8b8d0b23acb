"""Arrow UDF helpers that process text in size-bounded chunks on Spark executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.session import shared_folder
from tillhouse.sources.folders import Folder

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
_ARCHIVE_NAME = "tillhouse-tasks.zip"
_ship_lock = threading.Lock()

TextFunction = Callable[[Column | str], Column]


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            # Avoid job-scoped scratch space: executors added later also fetch the archive.
            folder = Folder(spark, f"{shared_folder(spark)}/library-{uuid.uuid4().hex}")
            folder.write_bytes(_ARCHIVE_NAME, _zip_package(package_dir))
            sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slice_by_bytes(
    texts: pa.Array, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split `texts` into chunks of rows that start in the same `most_bytes` byte range.

    Individual texts are never split. Always yields at least one chunk, which may be empty.
    """
    # Add a per-row overhead, since even an empty text uses memory.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    chunk_ids = (np.cumsum(sizes) - sizes) // most_bytes
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(offsets, offsets[1:]))


def make_batch_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], Any],
    return_type: str,
    most_bytes: int = SLICE_BYTES,
) -> TextFunction:
    """Create a UDF from `compute`, which maps an Arrow array of texts to one value per text.

    `compute` is broadcast along with any model bound to it, so the model size must be bounded.
    If the session has no Arrow batch size configured, a small one is set, because executors hold
    several off-heap copies of each batch.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    broadcast_fn = spark.sparkContext.broadcast(compute)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, most_bytes):
                yield pa.array(broadcast_fn.value(chunk), arrow_type)
            # Arrow's pool would otherwise retain freed memory, even while the worker is idle.
            pa.default_memory_pool().release_unused()

    udf = F.arrow_udf(apply, return_type)
    return lambda text: udf(sanitize_text(text))


def _map_texts(compute: Callable[[str], Any], texts: pa.Array) -> list:
    return [compute(text) for text in texts.to_pylist()]


def make_text_udf(
    spark: SparkSession, compute: Callable[[str], Any], return_type: str
) -> TextFunction:
    """Create a UDF like `make_batch_udf`, but call `compute` on one full text at a time."""
    return make_batch_udf(spark, partial(_map_texts, compute), return_type)
