"""Vectorised character classification and tokenisation over UTF-8 buffers, without a Python loop over rows."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_CLASSES = 10
LOWER, UPPER, UNCASED, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE, LINE_END, OTHER = range(
    N_CLASSES
)

# Keyed by Unicode general category or its first letter.
_CATEGORIES = {
    "Ll": LOWER,
    "Lu": UPPER,
    "L": UNCASED,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "Z": SPACE,
}
# Characters whose typical usage differs from their Unicode category.
_CLASS_OVERRIDES = (
    {"\n": LINE_END}
    | dict.fromkeys("\t\v\f\r", SPACE)
    | dict.fromkeys("#%&*@\\_", SYMBOL)
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges ``data[starts[i]:ends[i]]`` in a batch of texts. Text ``t``'s spans start at index ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return from_bytes(self.data, offsets, pa.string()).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct strings and each span's index into them."""
        return distinct(self.strings())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed over 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_chunks)
        offset = 8 * indices_within_groups(n_extra_chunks) + 8
        chunks = windows[self.starts[span_ids] + offset] & _LOW_BYTE_MASKS.take(
            lengths[span_ids] - offset, mode="clip"
        )
        np.add.at(
            hashes,
            span_ids,
            splitmix64_mix(chunks + offset.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return splitmix64_mix(hashes)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their ``len(texts) + 1`` offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array of the values between consecutive byte offsets, without copying the data."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=vocabulary.cast(values.type))
        .fill_null(-1)
        .to_numpy()
    )


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. All bytes of a multibyte character share its class."""
    ascii_classes = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
        256
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        codes = code_points(data[non_ascii])
        lookup = np.bincount(codes)
        distinct_codes = np.flatnonzero(lookup)
        lookup[distinct_codes] = [
            _classify_character(chr(code)) for code in distinct_codes
        ]
        classes[non_ascii] = np.repeat(
            lookup[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
    return classes


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        bytearray(data).translate(bytes(code in characters for code in range(256))),
        bool,
    )


def find_byte_runs(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return Spans(
        data,
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_on_whitespace(texts: pa.Array) -> Spans:
    """Tokenise on ASCII whitespace, preserving case and punctuation."""
    data, offsets = to_utf8_buffer(texts)
    return find_byte_runs(data, offsets, ~is_blank(data))


def extract_normalised_words(texts: pa.Array) -> Spans:
    """Return lowercase alphanumeric tokens."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return find_byte_runs(data, offsets, character_classes(data) <= DIGIT)


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive, position-independent rolling hash of each ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def count_per_group(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    return _CLASS_OVERRIDES.get(
        character, _CATEGORIES.get(category, _CATEGORIES.get(category[0], OTHER))
    )
