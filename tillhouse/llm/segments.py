"""Text segmentation and caching, so each distinct word is tokenized only once per worker.

A segment is a run of whitespace plus the word after it. The supported tokenizers never emit a
token spanning a word and its trailing whitespace, so segments can be tokenized independently.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENTED_BYTES = 4 << 20


def read_tokenizer(path: str | os.PathLike) -> str:
    """Read a tokenizer's JSON file, resolving relative paths against TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat, ordered array of segments and the offsets delimiting each text's segments."""
    _, offsets, content = (texts := texts.cast(pa.large_string())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Non-ASCII whitespace has UTF-8 lead byte C2, E1, E2 or E3. Skipping a split is always safe.
    after_two_bytes = data.take(splits - 2, mode="clip") == 0xC2
    after_three_bytes = data.take(splits - 3, mode="clip") - np.uint8(0xE1) <= 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits[~(after_two_bytes | after_three_bytes)]] = True
    is_boundary[bounds - bounds[0]] = True
    starts = np.flatnonzero(is_boundary) + bounds[0]
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), content
    )
    return segments, np.searchsorted(starts, bounds)


def batch_joinable_segments(
    segments: Sequence[str], max_size: int = 128
) -> Iterator[list[str]]:
    """Yield ordered batches of up to `max_size` segments that tokenize the same when joined."""
    batch: list[str] = []
    for segment in segments:
        if batch and (
            len(batch) == max_size
            or segment[0] not in whitespace
            or batch[-1][-1].isspace()
        ):
            yield batch
            batch = []
        batch.append(segment)
    if batch:
        yield batch


class SegmentCache:
    """A cache of one value per segment, cleared when its size exceeds `most_bytes`."""

    def __init__(self, value_type: pa.DataType, most_bytes: int = 48 << 20) -> None:
        self._empty = pa.schema(
            {"segment": pa.large_string(), "value": value_type}
        ).empty_table()
        self._known = self._empty
        self._most_bytes = most_bytes

    def values(
        self, segments: pa.Array, compute: Callable[[list[str]], Sequence]
    ) -> pa.Array:
        """Return the value for each segment, calling `compute` on cache misses."""
        if self._known.nbytes > self._most_bytes:
            self._known = self._empty
        distinct = (encoded := segments.dictionary_encode()).dictionary
        tables = [self._known.filter(pc.is_in(self._known["segment"], distinct))]
        misses = distinct.filter(pc.invert(pc.is_in(distinct, tables[0]["segment"])))
        for start in range(0, len(misses), 8192):
            batch = misses[start : start + 8192]
            tables.append(
                pa.table([batch, compute(batch.to_pylist())], self._empty.schema)
            )
        self._known = pa.concat_tables([self._known, *tables[1:]])
        lookup = pa.concat_tables(tables)
        dictionary_values = lookup["value"].take(
            pc.index_in(distinct, lookup["segment"])
        )
        return dictionary_values.combine_chunks().take(encoded.indices)
