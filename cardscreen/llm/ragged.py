"""Texts as ragged arrays, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 8_000_000


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes or of one longer text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    group = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def flattened(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and for each list where it starts, with the end of the last."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten(), offsets - offsets[0]
