"""Counting the n-grams of a corpus into the sorted hash arrays of a Kneser-Ney model.

Words are counted first, and numbered so that frequent ones have small ids. Then each order is one aggregation, from the
highest down: tasks add up what they hold and shuffle it by the hash of the *whole* n-gram, so no frequent word or
context gathers in one task. Each shard is summed, saved, and passes on what the next lower order needs to know.
Records travel in compressed blocks, at a few bytes each, because most n-grams occur once and cannot be added up early.

An n-gram's row holds its count. Below the highest order that is the number of different words seen before it, and four
more columns describe it as a context: the sum of its extensions' counts, and how many of them have count 1, 2 and more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import COMPRESSOBJ_FLUSH_BLOCK, ZstdCompressor, ZstdDecompressor

from sparkintake.llm import arrays
from sparkintake.llm.frames import MEGABYTE
from sparkintake.llm.hash_arrays import HashTable, MappedTable, narrowed

UNKNOWN_ID, BEGIN_ID, FIRST_WORD_ID = range(3)
END_HASH = arrays.GOLDEN
TEXT_BYTES_AT_ONCE = 6 * MEGABYTE

Columns = Sequence[np.ndarray]

_BLOCKS = pa.schema({"shard": pa.int64(), "block": pa.binary()})
_BLOCK_COLUMNS = "shard long, block binary"


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words followed by one for its end, and each text's offset among them."""
    hashes, offsets = arrays.hash_words(texts)
    return np.insert(hashes, offsets[1:], END_HASH), offsets + np.arange(len(offsets))


def with_beginnings(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Put a full context of begin marks before each text."""
    return np.insert(ids, np.repeat(offsets[:-1], order - 1), BEGIN_ID)


def extend_hash(hashes: np.ndarray | int, ids: np.ndarray) -> np.ndarray:
    """From the hashes of contexts, starting with 0 for the empty one, to those of the n-grams with one more word."""
    return arrays.mix(hashes + (ids.astype(np.uint64) + 1) * arrays.GOLDEN)


def count_words(texts: DataFrame, words: HashTable) -> tuple[int, int]:
    """Save the id and the count of every token. Returns how many tokens there are, and how many different ones."""

    def count(batch: pa.Array) -> pa.Table:
        hashes = np.sort(token_hashes(batch)[0])
        runs = arrays.run_offsets(hashes)
        return _pack(
            words.shard_of(hashes[runs[:-1]]), [hashes[runs[:-1]], np.diff(runs)]
        )

    def save(blocks: pa.Table) -> pa.Table:
        hashes, counts = _unpack(blocks)
        hashes, _, (counts,) = _add_up(hashes, [], [counts])
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        words.write_shard(
            hashes,
            [
                FIRST_WORD_ID + (ranks << words.shard_bits | words.shard_of(hashes)),
                counts,
            ],
        )
        return pa.table({"n_tokens": [int(counts.sum())], "n_words": [len(counts)]})

    shards = (
        _blocks_of(texts, count)
        .groupBy("shard")
        .applyInArrow(save, "n_tokens long, n_words long")
    )
    n_tokens, n_words = shards.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return n_tokens or 0, n_words or 0


def count_ngrams(
    texts: DataFrame, words: HashTable, tables: Sequence[HashTable]
) -> None:
    """Fill the tables of the orders 1 to n, in one job that reads the texts once."""

    def count(batch: pa.Array) -> pa.Table:
        hashes, offsets = token_hashes(batch)
        ids = narrowed(
            with_beginnings(
                MappedTable(words).lookup(hashes)[:, 0], offsets, len(tables)
            )
        )
        ends = np.flatnonzero(ids != BEGIN_ID)
        ngrams = [ids[ends - back] for back in reversed(range(len(tables)))]
        return _deal(tables[-1], ngrams, [np.ones(len(ends), bool)])

    def save(order: int, blocks: pa.Table) -> pa.Table:
        columns = _unpack(blocks)
        hashes, ids, rows = _add_up(
            reduce(extend_hash, columns[:order], 0), columns[:order], columns[order:]
        )
        del columns
        tables[order - 1].write_shard(hashes, rows)
        if order == 1:
            return _BLOCKS.empty_table()
        counts, zeros = rows[0], np.zeros(len(hashes), bool)
        ids, counts, zeros = (
            [column[counts > 0] for column in ids],
            counts[counts > 0],
            zeros[counts > 0],
        )
        suffixes = _deal(
            tables[order - 2], ids[1:], [~zeros, zeros, zeros, zeros, zeros]
        )
        contexts = _deal(
            tables[order - 2],
            ids[:-1],
            [zeros, counts, counts == 1, counts == 2, counts > 2],
        )
        return pa.concat_tables([suffixes, contexts])

    def saved(blocks: DataFrame, order: int) -> DataFrame:
        return blocks.groupBy("shard").applyInArrow(
            lambda shard: save(order, shard), _BLOCK_COLUMNS
        )

    reduce(saved, range(len(tables), 0, -1), _blocks_of(texts, count)).write.format(
        "noop"
    ).mode("append").save()


def _blocks_of(texts: DataFrame, count: Callable[[pa.Array], pa.Table]) -> DataFrame:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch["text"], TEXT_BYTES_AT_ONCE):
                yield from count(batch["text"][part]).to_batches()

    return texts.mapInArrow(blocks, _BLOCK_COLUMNS)


def _add_up(
    hashes: np.ndarray, keys: Columns, values: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    """One record for each hash, in ascending order, with the sums of the values."""
    order = np.argsort(hashes)
    starts = arrays.run_offsets(hashes[order])[:-1]
    firsts = order[starts]
    sums = [
        narrowed(np.add.reduceat(column[order], starts, dtype=np.int64))
        for column in values
    ]
    return hashes[firsts], [column[firsts] for column in keys], sums


def _deal(table: HashTable, ids: Columns, values: Columns) -> pa.Table:
    """Add up the records of equal n-grams, and make one block for each shard of their table."""
    hashes, ids, values = _add_up(reduce(extend_hash, ids, 0), ids, values)
    shards = table.shard_of(hashes)
    order = np.argsort(shards << 63 - table.shard_bits | ids[0].astype(np.int64))
    return _pack(shards[order], [column[order] for column in (*ids, *values)])


def _pack(shards: np.ndarray, columns: Columns) -> pa.Table:
    """Compress records that are ordered by shard and first column, which is stored as differences, byte by byte."""
    runs = arrays.run_offsets(shards)
    compressor = ZstdCompressor(1)
    blocks = []
    steps = np.diff(columns[0], prepend=columns[0][:1])
    steps[runs[:-1]] = columns[0][runs[:-1]]
    columns = list(map(narrowed, (steps, *columns[1:])))
    heading = bytes([len(columns), *(column.itemsize for column in columns)])
    planes = np.array(
        [
            plane
            for column in columns
            for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
        ]
    )
    for start, stop in pairwise(runs):
        stream = compressor.compressobj(len(planes) * int(stop - start))
        flushed = (
            stream.compress(plane) + stream.flush(COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes[:, start:stop]
        )
        blocks.append(b"".join([heading, *flushed, stream.flush()]))
    return pa.table([shards[runs[:-1]], blocks], _BLOCKS)


def _unpack(blocks: pa.Table) -> list[np.ndarray]:
    decompress = ZstdDecompressor().decompress

    def columns_of(block: bytes) -> list[np.ndarray]:
        widths = list(block[1 : 1 + block[0]])
        planes = np.frombuffer(decompress(block[1 + block[0] :]), np.uint8).reshape(
            sum(widths), -1
        )
        parts = np.split(planes, np.cumsum(widths[:-1]))
        steps, *others = (
            np.stack(part, axis=1).view(f"<u{len(part)}").ravel() for part in parts
        )
        return [narrowed(steps.cumsum(dtype=np.uint64)), *others]

    return [
        np.concatenate(parts)
        for parts in zip(*map(columns_of, blocks["block"].to_pylist()))
    ]
