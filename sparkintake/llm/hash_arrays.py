"""Read-only hash tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

The leading bits of a hash select the shard file, the next bits select a bucket of about a dozen entries, and only the
following ``key_bits`` are stored. With 32 key bits, the false positive rate is about one in 300 million lookups,
regardless of table size. Rows are highly repetitive, so they are dictionary-encoded: an entry stores only a row index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs

from sparkintake.llm import arrays
from sparkintake.storage import open_in_task, publish_in_task

ENTRIES_PER_BUCKET = 16
MAX_MAPPED_SHARDS = 4096
MAX_COPIED_BYTES = 64 << 20

_ARRAY_NAMES = ["bucket_starts", "keys", "row_numbers", "rows"]


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class HashTable:
    """The location and layout of a table's ``2 ** shard_bits`` shard files."""

    folder: str
    name: str
    shard_bits: int
    n_columns: int
    key_bits: int = 32

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self.shard_bits).astype(np.int64)

    def split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket index within the shard and its stored key."""
        remaining_bits = hashes << self.shard_bits
        keys = remaining_bits << bucket_bits >> 64 - self.key_bits
        return (remaining_bits >> 64 - bucket_bits).astype(np.int64), keys.astype(
            f"u{self.key_bits // 8}"
        )

    def file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}.arrow"

    def write_shard(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        """Write one shard's hashes, sorted ascending, with their rows. A retried task rewrites the same file."""
        bucket_bits = (len(hashes) // ENTRIES_PER_BUCKET).bit_length()
        buckets, keys = self.split(hashes, bucket_bits)
        row_numbers = np.zeros(len(hashes), np.int64)
        for column in columns:
            row_numbers = pd.factorize(row_numbers << 32 | pd.factorize(column)[0])[0]
        rows = np.empty((row_numbers.max() + 1, len(columns)), np.int64)
        for column_index, column in enumerate(columns):
            rows[row_numbers, column_index] = column
        bucket_starts = arrays.lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits)
        )
        shard_arrays = (
            narrowed(bucket_starts),
            keys,
            narrowed(row_numbers),
            narrowed(rows.ravel()),
        )
        batch = pa.record_batch(
            [arrays.to_list_array(values, [0, len(values)]) for values in shard_arrays],
            _ARRAY_NAMES,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        publish_in_task(
            open_in_task(self.folder),
            self.file_name(self.shard_of(hashes[0])),
            [sink.getvalue()],
        )


class MappedTable:
    """Executor-side table reader. Shards are memory-mapped lazily, and all workers on a machine share their pages.

    Memory mapping needs a mounted filesystem. Shards in any other store are read into a bounded cache, which is slower.
    """

    def __init__(self, table: HashTable):
        self._table = table
        self._files = open_in_task(table.folder)
        self._shards = {}
        self._is_mounted = isinstance(self._files.base_fs, pyarrow.fs.LocalFileSystem)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is not found."""
        sort_order = np.argsort(hashes)
        run_offsets = arrays.run_offsets(hashes[sort_order])
        unique_hashes = hashes[sort_order[run_offsets[:-1]]]
        rows = np.zeros((len(unique_hashes), self._table.n_columns), np.int64)
        shard_ids = self._table.shard_of(unique_hashes)
        for start, stop in pairwise(arrays.run_offsets(shard_ids)):
            if shard_arrays := self._shard(shard_ids[start]):
                rows[start:stop] = self._search(
                    unique_hashes[start:stop], *shard_arrays
                )
        inverse_indices = np.empty(len(hashes), np.int64)
        inverse_indices[sort_order] = arrays.offsets_to_parent_indices(run_offsets)
        return rows.take(inverse_indices, axis=0)

    def first_column(self, shard: int) -> np.ndarray:
        """Return the first column's value for every entry in a shard."""
        if not (shard_arrays := self._shard(shard)):
            return np.zeros(0, np.int64)
        _, _, row_numbers, rows = shard_arrays
        return rows[:: self._table.n_columns].astype(np.int64)[row_numbers]

    def _search(self, hashes: np.ndarray, *shard_arrays: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search for each hash within its bucket."""
        bucket_starts, keys, row_numbers, rows = shard_arrays
        buckets, query_keys = self._table.split(
            hashes, (len(bucket_starts) - 2).bit_length()
        )
        first = bucket_starts.take(buckets).astype(np.int64)
        last = bucket_starts.take(buckets + 1).astype(np.int64) - 1
        position = np.minimum(first, last)
        for power in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(position + (1 << power), last)
            position += (probe - position) * (keys.take(probe) <= query_keys)
        is_found = (first <= last) & (keys.take(position) == query_keys)
        return (
            rows.reshape(-1, self._table.n_columns).take(
                row_numbers.take(position), axis=0
            )
            * is_found[:, None]
        )

    def _shard(self, shard: int) -> list[np.ndarray]:
        """Return a shard's arrays, loading them on a cache miss. The list is empty if the shard has no entries."""
        if shard not in self._shards:
            while self._shards and (
                len(self._shards) >= MAX_MAPPED_SHARDS
                or self._copied_bytes() > MAX_COPIED_BYTES
            ):
                self._shards.popitem()
            self._shards[shard] = self._load(self._table.file_name(shard))
        return self._shards[shard]

    def _load(self, name: str) -> list[np.ndarray]:
        if not self._files.get_file_info(name).is_file:
            return []
        file = (
            pa.memory_map(self._files.base_path + name)
            if self._is_mounted
            else self._files.open_input_file(name)
        )
        with file:
            batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
        return [column.flatten().to_numpy() for column in batch.columns]

    def _copied_bytes(self) -> int:
        return (
            0
            if self._is_mounted
            else sum(
                array.nbytes
                for shard_arrays in self._shards.values()
                for array in shard_arrays
            )
        )
