"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; one longer text is handled by itself.
PIECE_BYTES = 16_000_000


@dataclass
class Words:
    """``distinct`` words, the texts' words as ``codes`` into them, and where each text's words start."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split at runs of ASCII white space."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    found = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    return Words(found.dictionary, found.indices.to_numpy(), starts - starts[0])


def slices(batch: pa.RecordBatch, column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``piece_bytes`` of ``column``, so memory follows no batch size."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + piece_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
