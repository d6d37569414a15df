"""Word-level text encoding with a per-worker cache, so a previously seen word costs only a lookup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkintake.llm.arrays import list_offsets, to_list_array, text_slices

MAX_CACHE_BYTES = 32 << 20
NEW_BYTES_PER_BATCH = 1 << 17


class WordCache:
    """Caches the token ids that ``encode_words`` returns for each word. Evicts the newer half when full."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode each text, given as a list of words, into a list of token ids."""
        words = texts.flatten().dictionary_encode()
        positions = pc.index_in(self._known["word"], words.dictionary)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        is_new = np.ones(len(words.dictionary), bool)
        is_new[hit_indices] = False
        new_ids = self._learn(words.dictionary.filter(is_new))

        word_to_row = np.empty(len(is_new), np.int32)
        word_to_row[np.append(hit_indices, np.flatnonzero(is_new))] = np.arange(
            len(word_to_row)
        )
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            word_to_row[words.indices.to_numpy()]
        )
        return to_list_array(ids.flatten(), list_offsets(ids)[list_offsets(texts)])

    def _learn(self, words: pa.Array) -> pa.ListArray:
        encoded = [
            self._encode_words(words[chunk])
            for chunk in text_slices(words, NEW_BYTES_PER_BATCH)
        ]
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        batches = [
            *self._known.to_batches(),
            pa.record_batch([words, ids], self._known.schema),
        ]
        if sum(batch.nbytes for batch in batches) > self._max_bytes:
            batches = batches[: len(batches) // 2]
        self._known = pa.Table.from_batches(
            [batch for batch in batches if len(batch)], self._known.schema
        )
        return ids
