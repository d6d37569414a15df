"""Compute exact SentencePiece token counts with a finite-state transducer, without materializing the tokens.

A sequence of pieces is the BPE encoding of its text if and only if no merge applies across the boundary between two
adjacent pieces (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Determinizing that
automaton gives a transducer whose transitions output the number of tokens each character completes. Texts are split
into chunks that are processed in parallel, and the chunks' state maps are composed with a prefix scan (Mytkowicz,
Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import cache, lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkintake.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges
from sparkintake.llm.frames import MEGABYTE, cache_per_worker, with_text_results
from sparkintake.llm.piece_model import (
    END,
    FIRST_KNOWN_SYMBOL,
    PieceModel,
    code_points,
    load_piece_model,
    normalize,
)

CHUNK_SYMBOLS = 128
CHUNKS_PER_SCAN = 8192
LOOKBACK_SYMBOLS = 16
MAX_STATES = 250_000
TABLE_BITS = 22

START_STATE = 0
_NONE = -1


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the full text's token count under the BPE model at ``model_path``, excluding special tokens.

    Null or empty text has zero tokens, and special token names are treated as ordinary text. Each row is counted
    independently, regardless of its id or any duplicates. Runs in a single scan with no shuffle.
    """
    model = vars(load_piece_model(model_path))
    get_transducer = cache_per_worker(
        docs.sparkSession,
        lambda fields: CountingTransducer(PieceModel(**fields)),
        model,
    )
    return with_text_results(
        docs,
        "n_tokens long",
        lambda texts: [get_transducer().count(texts)],
        MEGABYTE * 7 // 8,
    )


class CountingTransducer:
    """Token-counting transducer that compiles transitions lazily and caches them in a fixed-size hash table.

    A state is ``(last_piece, pending, partials)``. If the text ended here, ``last_piece`` would be its final piece and
    ``pending`` more tokens would be emitted. Each partial ``(prefix, blocked_mask, prior_count)`` is a partial match of
    a longer piece: the text matched so far, a bitmask of the pieces with that prefix that cannot follow the preceding
    piece, and the number of pending tokens before the match.
    """

    def __init__(self, model: PieceModel, max_states: int = MAX_STATES):
        self._model, self._max_states = model, max_states
        self._alphabet = model.alphabet
        self._symbols = model.symbol_table()
        self._extensions = defaultdict(list)
        self._merges = defaultdict(list)
        for piece, parts in enumerate(model.parts):
            if parts:
                self._extensions[parts[0]].append(piece)
                self._merges[parts[0], model.pieces[parts[1]][0]].append(piece)
        self._span = lru_cache(1 << 17)(self._span)
        self._open = lru_cache(1 << 17)(self._open)
        self._starting_as = cache(self._starting_as)
        self._keys = np.empty(1 << TABLE_BITS, np.int64)
        self._transitions = np.empty(1 << TABLE_BITS, np.int32)
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        codepoints, lengths = code_points(normalize(texts))
        chunk_offsets = lengths_to_offsets(lengths // CHUNK_SYMBOLS + 1)
        chunks = np.full((chunk_offsets[-1], CHUNK_SYMBOLS), END, np.uint16)
        chunks.reshape(-1)[
            concat_ranges(chunk_offsets[:-1] * CHUNK_SYMBOLS, lengths)
        ] = self._symbols[codepoints]

        totals = np.zeros(len(chunks) + 1, np.int64)
        state = START_STATE
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if len(self._states) > self._max_states:
                saved_state = self._states[state]
                self._forget()
                state = self._number(saved_state)
            emitted, state = self._scan(chunks[start : start + CHUNKS_PER_SCAN], state)
            totals[start + 1 : start + 1 + len(emitted)] = totals[start] + emitted
        return np.diff(totals[chunk_offsets])

    def _scan(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Compose the state maps in log n steps. Return the cumulative token count per chunk and the final state."""
        next_columns, emitted, final_states = self._state_maps(chunks, state)
        stride = 1
        while stride < len(chunks):
            entry_columns = next_columns[:-stride]
            emitted[stride:] = emitted[:-stride] + np.take_along_axis(
                emitted[stride:], entry_columns, 1
            )
            next_columns[stride:] = np.take_along_axis(
                next_columns[stride:], entry_columns, 1
            )
            stride *= 2
        return emitted[:, 0], int(final_states[next_columns[-1, 0]])

    def _state_maps(
        self, chunks: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build each chunk's state map, with one column per entry state: the next chunk's column and the token count.

        The first column holds the entry state predicted from a short lookback, which is almost always correct. Columns
        are added until every exit state is an entry state of the next chunk. This is needed for long repetitive runs,
        so each new entry state is also tried on an exponentially growing number of subsequent chunks.
        """
        chunk_indices = np.arange(len(chunks))
        predicted_states, _ = self._run(
            chunks[:-1, -LOOKBACK_SYMBOLS:], np.full(len(chunks) - 1, START_STATE)
        )
        active = chunk_indices
        states = np.append(state, predicted_states)
        maps = np.empty((3, len(chunks), 0), np.int64)
        while True:
            column = np.full((3, len(chunks), 1), _NONE)
            column[:, active, 0] = states, *self._run(chunks[active], states)
            entry_states, exit_states, emitted = maps = np.concatenate(
                [maps, column], axis=2
            )
            matches = exit_states[:-1, :, None] == entry_states[1:, None, :]
            missing_states = np.append(
                _NONE, np.where(matches.any(2), _NONE, exit_states[:-1]).max(1)
            )
            if (missing_states == _NONE).all():
                return (
                    np.vstack([matches.argmax(2), np.arange(exit_states.shape[1])]),
                    emitted,
                    exit_states[-1],
                )
            last_missing = np.maximum.accumulate(
                np.where(missing_states == _NONE, 0, chunk_indices)
            )
            active = np.flatnonzero(
                (last_missing > 0)
                & (chunk_indices - last_missing < 2.0 ** exit_states.shape[1])
            )
            states = missing_states[last_missing[active]]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over all chunks in lockstep. Return each chunk's exit state and token count."""
        emitted = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states.astype(np.int64) << 16 | symbols
            slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - TABLE_BITS)).view(
                np.int64
            )
            transitions = self._transitions[slots]
            if len(cache_misses := np.flatnonzero(self._keys[slots] != keys)):
                missing_keys = keys[cache_misses].tolist()
                compiled = {
                    key: self._compile(*divmod(key, 1 << 16))
                    for key in set(missing_keys)
                }
                transitions[cache_misses] = [compiled[key] for key in missing_keys]
                for slot, key in zip(slots[cache_misses].tolist(), missing_keys):
                    self._keys[slot], self._transitions[slot] = key, compiled[key]
            states = transitions >> 8
            emitted += transitions & 0xFF
        return states, emitted

    def _compile(self, state: int, symbol: int) -> int:
        """Compile one transition, packed as the next state with the number of emitted tokens in the low byte."""
        last_piece, pending, partials = self._states[state]
        if symbol < FIRST_KNOWN_SYMBOL:
            return START_STATE << 8 | pending + symbol
        character = self._alphabet[symbol - FIRST_KNOWN_SYMBOL]
        candidates = [(character, self._barred_after(last_piece, character), pending)]
        for prefix, blocked_mask, prior_count in partials:
            if extended_span := self._span(prefix + character):
                shifted_mask = (
                    blocked_mask >> extended_span.start - self._span(prefix).start
                )
                candidates.append(
                    (
                        prefix + character,
                        shifted_mask & (1 << len(extended_span)) - 1,
                        prior_count,
                    )
                )

        active_partials = []
        for prefix, blocked_mask, prior_count in candidates:
            span = self._span(prefix)
            if self._model.pieces[span.start] == prefix and not blocked_mask & 1:
                last_piece = span.start
                pending = prior_count + 1
                blocked_mask = blocked_mask | 1
            if blocked_mask.bit_count() < len(span):
                active_partials.append((prefix, blocked_mask, prior_count))
        emitted = min([pending, *map(itemgetter(2), active_partials)])
        partials = tuple(
            self._open(prefix, mask, count - emitted)
            for prefix, mask, count in active_partials
        )
        return self._number((last_piece, pending - emitted, partials)) << 8 | emitted

    @staticmethod
    def _open(*partial: str | int) -> tuple:
        """Intern a partial match so that all states containing it share one copy."""
        return partial

    def _span(self, prefix: str) -> range:
        """Return the index range of the pieces that start with ``prefix``."""
        start = bisect_left(self._model.pieces, prefix)
        return range(
            start, bisect_right(self._model.pieces, prefix + chr(0x10FFFF), start)
        )

    def _barred_after(self, piece: int | None, character: str) -> int:
        """Return a bitmask of the pieces starting with ``character`` that would merge with the end of ``piece``."""
        ranks = self._model.ranks
        parts = self._model.parts
        blocked_mask, parent_rank = 0, math.inf
        while piece is not None:
            for merged in self._merges.get((piece, character), ()):
                if ranks[merged] < parent_rank:
                    blocked_mask |= self._starting_as(parts[merged][1], ranks[merged])
            piece, parent_rank = parts[piece] and parts[piece][1], ranks[piece]
        return blocked_mask

    def _starting_as(self, piece: int, rank: float) -> int:
        """Return a bitmask of the pieces whose leftmost part is still ``piece`` when merges of ``rank`` are applied."""
        mask = 1 << piece - self._span(self._model.pieces[piece][0]).start
        for extension in self._extensions.get(piece, ()):
            if self._model.ranks[extension] >= rank:
                mask |= self._starting_as(extension, -math.inf)
        return mask

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self) -> None:
        self._states, self._numbers = [], {}
        self._number((None, 0, ()))
        self._keys.fill(_NONE)
