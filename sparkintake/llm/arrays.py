"""NumPy and Arrow helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All the ranges ``start, ..., start + length - 1``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that covers it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_border)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in total size. A larger item gets a slice to itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of whole texts that bound a task's working memory."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values without nulls, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``, without a copy."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of lists within their flattened values."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of marked bytes. No run crosses from one text into the next."""
    continues = np.zeros(len(in_word) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    return starts, np.flatnonzero(in_word & ~continues[1:]) + 1 - starts


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, which are what lies between ASCII white space."""
    data, offsets = to_byte_buffer(texts)
    in_word = _is_not_space(data)
    starts, lengths = word_spans(in_word, offsets)
    return to_list_array(
        from_byte_buffer(data[in_word], lengths_to_offsets(lengths)),
        np.searchsorted(starts, offsets),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of what ``split_words`` gives once A-Z are lower-cased, and each text's offset among them."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    starts, lengths = word_spans(_is_not_space(data), offsets)
    eight_bytes_at = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = eight_bytes_at[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(blocks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_further = (lengths[long] - 1) // 8
    word = np.repeat(long, n_further)
    skipped = 8 * concat_ranges(1, n_further)
    np.add.at(
        hashes, word, hash_blocks(starts[word] + skipped, lengths[word] - skipped)
    )
    return hashes, np.searchsorted(starts, offsets)
