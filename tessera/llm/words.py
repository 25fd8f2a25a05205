"""Cutting columns of texts into words with Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)) // size
    edges = np.r_[0, np.flatnonzero(np.diff(ends)) + 1, batch.num_rows]
    for since, until in zip(edges[:-1], edges[1:]):
        if until > since:
            yield batch.slice(since, until - since)


def cut_words(texts: pa.Array, separators: str) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All words of ``texts`` in order, A to Z in lower case: the text that each is in, and the word itself.

    ``separators`` is the expression that parts words.  A null text has none.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=separators)
    words, owners = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    return owners.filter(real).to_numpy(), words.filter(real).dictionary_encode()
