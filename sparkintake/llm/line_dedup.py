"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, notices and signatures.

Most lines are unique. A pair of Bloom filters (seen once, seen twice) rules these out without shuffling any lines: each
task builds a local pair, and the pairs are merged bitwise. Only candidates that match the seen-twice filter are
shuffled, as SHA-256 digests, to compute their exact document frequency and first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import arrays, frames
from sparkintake.llm.frames import MEGABYTE
from sparkintake.operators.skew import can_broadcast
from sparkintake.storage import materialize

FILTER_BITS_PER_LINE = 12
NUM_PROBES = 4
SEGMENT_WORDS = 1 << 15
MAX_FILTER_BYTES = 128 * MEGABYTE
LINES_PER_LOCAL_FILTER = 1 << 21
BATCH_BYTES = MEGABYTE

_DIGEST_LIST_TYPE = pa.list_(pa.binary())
_FILTER_SCHEMA = "segment long, pair binary"
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents from ``text``, and add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are compared by a normalized key, with leading and trailing ASCII whitespace
    stripped and A-Z lowercased. Lines whose key has fewer than ``min_chars`` code points are always kept. With
    ``keep_first``, the first occurrence of each repeated key in the document with the lowest id is also kept.

    A null or empty text counts as one empty line and is returned as an empty string. Rows that share a ``doc_id`` count
    as one document and rows with a null id are not counted, but all rows are cleaned and returned. ``max_filter_bytes``
    caps the size of the broadcast Bloom filter; a saturated filter shuffles more lines but does not change the result.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    texts = frames.select_id_and_text(docs).selectExpr(
        "doc_id", "xxhash64(text) AS version", "binary(text) AS text"
    )
    lines = texts.mapInArrow(
        partial(_digest_lines, min_chars), "doc_id long, version long, digest binary"
    )
    candidates = _find_candidate_duplicates(
        materialize(lines, "lines"), max_filter_bytes
    )
    doc_counts = candidates.groupBy("digest").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first")
    )
    keeper_id = F.when(F.lit(keep_first), F.col("first")).alias("keeper")
    repeated = materialize(
        doc_counts.where(F.col("n_docs") >= min_docs).select("digest", keeper_id),
        "repeated-lines",
    )
    return _clean_documents(docs, candidates, repeated)


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def _digest_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct line key in each text, replacing ``text`` with the key's ``digest``."""

    def is_long_enough(key: bytes) -> bool:
        return len(key) >= 4 * min_chars or len(key.decode()) >= min_chars

    for chunk in (
        batch[rows]
        for batch in batches
        for rows in arrays.text_slices(batch["text"], BATCH_BYTES)
    ):
        keys_per_doc = (
            dict.fromkeys(map(_key, text.split(b"\n")))
            for text in chunk["text"].to_pylist()
        )
        digests = pa.array(
            (
                [sha256(key).digest() for key in filter(is_long_enough, keys)]
                for keys in keys_per_doc
            ),
            _DIGEST_LIST_TYPE,
        )
        yield chunk.drop_columns("text").take(
            digests.value_parent_indices()
        ).append_column("digest", digests.flatten())


def _find_candidate_duplicates(lines: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return all lines whose digest occurs more than once, plus some Bloom filter false positives."""
    target_bytes = min(lines.count() * FILTER_BITS_PER_LINE / 8, max_filter_bytes)
    n_words = SEGMENT_WORDS * max(1, math.ceil(target_bytes / 8 / SEGMENT_WORDS))
    local_filters = lines.select("digest").mapInArrow(
        lambda batches: _build_local_filters(batches, n_words), _FILTER_SCHEMA
    )
    partial_filters = local_filters.groupBy(
        "segment", F.expr("xxhash64(pair) & 15")
    ).applyInArrow(_merge_filters, _FILTER_SCHEMA)
    seen_twice = np.zeros((n_words // SEGMENT_WORDS, SEGMENT_WORDS), np.uint64)
    for segment, pair in (
        partial_filters.groupBy("segment")
        .applyInArrow(_merge_filters, _FILTER_SCHEMA)
        .collect()
    ):
        seen_twice[segment] = _deserialize_filters(pair)[1]
    broadcast_filter = lines.sparkSession.sparkContext.broadcast(seen_twice.reshape(-1))

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _bloom_probe(batch["digest"], n_words)
            yield batch.filter(broadcast_filter.value[word_indices] & masks == masks)

    return lines.mapInArrow(filter_candidates, lines.schema)


def _bloom_probe(digests: pa.Array, n_words: int) -> np.ndarray:
    """Return the Bloom filter word index and bit mask for each digest."""
    hashes = arrays.to_byte_buffer(digests)[0].view("<u8").reshape(-1, 4)
    probe_bits = [1 << (hashes[:, 1] >> 6 * probe & 63) for probe in range(NUM_PROBES)]
    return np.stack([hashes[:, 0] % n_words, np.bitwise_or.reduce(probe_bits)])


def _build_local_filters(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Build a task's local filter pair, one segment at a time. The filters are sparse and compress well."""
    probes = (_bloom_probe(batch["digest"], n_words) for batch in batches)
    for buffered in probes:
        while (
            buffered.shape[1] < LINES_PER_LOCAL_FILTER
            and (next_probes := next(probes, None)) is not None
        ):
            buffered = np.hstack([buffered, next_probes])
        word_indices, masks = buffered[:, np.argsort(buffered[0])]
        for start, stop in pairwise(arrays.run_offsets(word_indices // SEGMENT_WORDS)):
            yield _serialize_filters(
                word_indices[start] // SEGMENT_WORDS,
                _bloom_insert(
                    word_indices[start:stop] % SEGMENT_WORDS, masks[start:stop]
                ),
            )


def _bloom_insert(word_indices: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Set bits in the seen-once filter, and repeated bits in the seen-twice filter. ``word_indices`` must be sorted."""
    seen_once = masks.copy()
    seen_twice = np.zeros_like(masks)
    stride = 1
    while len(
        targets := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ):
        seen_twice[targets] |= (
            seen_twice[targets - stride]
            | seen_once[targets] & seen_once[targets - stride]
        )
        seen_once[targets] |= seen_once[targets - stride]
        stride *= 2
    run_ends = arrays.run_offsets(word_indices)[1:] - 1
    pair = np.zeros((2, SEGMENT_WORDS), np.uint64)
    pair[:, word_indices[run_ends]] = seen_once[run_ends], seen_twice[run_ends]
    return pair


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filter pairs of one segment. A bit set in two seen-once filters is also set in the seen-twice filter."""
    first_batch = next(batches)
    seen_once, seen_twice = merged = np.zeros((2, SEGMENT_WORDS), np.uint64)
    for batch in chain([first_batch], batches):
        for other_once, other_twice in map(
            _deserialize_filters, batch["pair"].to_pylist()
        ):
            seen_twice |= other_twice | seen_once & other_once
            seen_once |= other_once
    yield _serialize_filters(first_batch["segment"][0].as_py(), merged)


def _serialize_filters(segment: int, pair: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"segment": [int(segment)], "pair": [zstandard.compress(pair.tobytes(), 1)]}
    )


def _deserialize_filters(pair: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(pair), np.uint64).reshape(
        2, SEGMENT_WORDS
    )


def _clean_documents(
    docs: DataFrame, candidates: DataFrame, repeated: DataFrame
) -> DataFrame:
    """Remove repeated lines. Broadcast their digests if possible to avoid a shuffle; otherwise join them per document."""
    doc_id = F.col("doc_id").cast("long")
    text = frames.text_or_empty()
    keepers_col = frames.temp_column_name()
    if can_broadcast(repeated):
        global_keepers = {
            bytes(digest): keeper_id for digest, keeper_id in repeated.collect()
        }
        docs = docs.withColumn(keepers_col, F.lit(None).cast("map<binary, long>"))
    else:
        global_keepers = {}
        matches_by_doc = frames.join_salted(
            candidates, repeated, "digest", salt="version"
        ).groupBy("doc_id", "version")
        doc_keepers = matches_by_doc.agg(
            F.expr(
                "map_from_entries(collect_list(DISTINCT struct(digest, keeper))) AS keepers"
            )
        )
        join_condition = doc_id.eqNullSafe(F.col(keepers_col).doc_id) & (
            F.xxhash64(text) == F.col(keepers_col).version
        )
        docs = docs.join(
            doc_keepers.select(F.struct("*").alias(keepers_col)).hint("shuffle_hash"),
            join_condition,
            "left",
        )
        docs = docs.withColumn(keepers_col, F.col(keepers_col).keepers)
    broadcast_keepers = docs.sparkSession.sparkContext.broadcast(global_keepers)

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def clean_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ids, texts, keepers in batches:
            for rows in arrays.text_slices(texts, BATCH_BYTES):
                keeper_maps = (
                    dict(entries) if entries else broadcast_keepers.value
                    for entries in keepers[rows].to_pylist()
                )
                yield pa.array(
                    map(
                        _clean_text,
                        ids[rows].to_pylist(),
                        texts[rows].to_pylist(),
                        keeper_maps,
                    ),
                    _CLEANED_TYPE,
                )

    results = clean_texts.asNondeterministic()(doc_id, text.cast("binary"), keepers_col)
    return frames.with_struct_fields(docs, results, _CLEANED_TYPE.names).drop(
        keepers_col
    )


def _clean_text(
    doc_id: int | None, text: bytes, keepers: Mapping[bytes, int | None]
) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    kept_lines = []
    seen_digests = set()
    for line in lines:
        digest = sha256(_key(line)).digest()
        if digest not in keepers:
            kept_lines.append(line)
        elif (
            doc_id is not None
            and keepers[digest] == doc_id
            and digest not in seen_digests
        ):
            seen_digests.add(digest)
            kept_lines.append(line)
    return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
