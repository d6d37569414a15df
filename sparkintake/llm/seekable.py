"""Read and write token id files in the Zstandard seekable format, with one independent frame per document.

    frame of document 1 ... frame of document n    little-endian token ids of 2 or 4 bytes
    skippable frame: index                         token id width, then the document ids as signed 64-bit integers
    skippable frame: seek table                    per frame: compressed size, uncompressed size, low 32 bits of XXH64

A reader loads the seek table from the end of the file and then reads only the frames it needs. Any Zstandard tool can
decompress the whole file to the raw token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from sparkintake.llm.arrays import lengths_to_offsets

# Magic numbers and fields of the seekable format. The index uses the first magic number for skippable frames.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """A token file is cut off, or a frame does not match its checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


def iter_file_chunks(
    documents: Iterable[tuple[int, np.ndarray]], id_bytes: int, level: int
) -> Iterator[bytes]:
    """Stream a token file's bytes as documents arrive. Only 20 bytes per document are buffered until the end."""
    compressor = zstandard.ZstdCompressor(level)
    index = bytearray([id_bytes])
    entries = bytearray()
    for doc_id, token_ids in documents:
        raw_bytes = token_ids.astype(f"<u{id_bytes}").tobytes()
        yield (frame := compressor.compress(raw_bytes))
        index += doc_id.to_bytes(8, "little", signed=True)
        entries += pack(_ENTRY_FORMAT, len(frame), len(raw_bytes), _checksum(raw_bytes))
    yield (frame := _build_skippable_frame(_INDEX_MAGIC, index))
    entries += pack(_ENTRY_FORMAT, len(frame), 0, _checksum(b""))
    footer = pack(
        _FOOTER_FORMAT,
        len(entries) // calcsize(_ENTRY_FORMAT),
        _HAS_CHECKSUMS,
        _SEEKABLE_MAGIC,
    )
    yield _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)


class TokenFile:
    """Random-access token file reader. ``doc_ids`` lists the documents in order, and ``starts`` their token offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = max(0, file.size() - calcsize(_FOOTER_FORMAT))
        n_frames, flags, magic = unpack(
            _FOOTER_FORMAT,
            file.read_at(calcsize(_FOOTER_FORMAT), table_end).rjust(
                calcsize(_FOOTER_FORMAT)
            ),
        )
        table_size = n_frames * calcsize(_ENTRY_FORMAT)
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _HAS_CHECKSUMS
            or not 0 < table_size <= table_end
        ):
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(table_size, table_end - table_size), "<u4"
        ).reshape(-1, 3)
        compressed_sizes, uncompressed_sizes, self._checksums = seek_table.T
        self._offsets = lengths_to_offsets(compressed_sizes)
        index = self._frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        self._id_type = f"<u{index[0]}"
        self.doc_ids = np.frombuffer(index[1:], "<i8")
        self.starts = lengths_to_offsets(uncompressed_sizes[:-1] // index[0])

    def read(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at position ``doc_index`` in the file."""
        try:
            raw_bytes = self._decompressor.decompress(self._frame(doc_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"document {self.doc_ids[doc_index]} cannot be decompressed"
            ) from error
        if _checksum(raw_bytes) != self._checksums[doc_index]:
            raise CorruptFileError(
                f"document {self.doc_ids[doc_index]} does not match its checksum"
            )
        return np.frombuffer(raw_bytes, self._id_type)

    def _frame(self, index: int) -> bytes:
        return self._file.read_at(
            self._offsets[index + 1] - self._offsets[index], self._offsets[index]
        )
