"""Pre-tokenise texts at boundaries that byte-level BPE never merges across, so each distinct piece is encoded once."""

import numpy as np
import pyarrow as pa

from visitsift.llm.words import (
    SYMBOL,
    UNCASED,
    Spans,
    character_classes,
    from_bytes,
    is_blank,
    to_utf8_buffer,
)

# Standard pre-tokenisation regex for byte-level BPE vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_independent_pieces(texts: pa.Array) -> Spans:
    """Split texts into contiguous pieces in which ``SPLIT_PATTERN`` finds the same matches as in the full text.

    A match always ends between a visible character and whitespace, and between a letter and non-letter ASCII. The
    pattern has no lookbehind, and its only lookahead follows whitespace, where texts are never split.
    """
    data, offsets = to_utf8_buffer(texts)
    classes = character_classes(data)
    is_letter = classes <= UNCASED
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] <= SYMBOL) & is_blank(data[1:]) | (
        is_letter[:-1] > is_letter[1:]
    ) & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def concatenate_by_group(
    lists: pa.ListArray, indices: np.ndarray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into one list per group."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(group_offsets), gathered.values
    )


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialise each id list as little-endian unsigned 32-bit integers."""
    return from_bytes(
        ids.values.to_numpy().astype("<i4", copy=False), 4 * ids.offsets.to_numpy()
    )


def flatten(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and row offsets of a list or packed binary column. Null rows are treated as empty."""
    if pa.types.is_list(ids.type):
        ids = ids.fill_null([])
        offsets = ids.offsets.to_numpy()
        return ids.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
    data, byte_offsets = to_utf8_buffer(ids)
    return data.view("<i4"), byte_offsets // 4


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"
