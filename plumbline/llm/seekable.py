"""Token files in Zstandard's seekable format, with one independent frame per document.

    frame, frame, ...   each document's token ids, little-endian, 2 or 4 bytes wide
    directory           a skippable frame: the token id width, then each frame's document id
    seek table          a skippable frame: each frame's compressed size, decompressed size and
                        checksum, then a footer

Any Zstandard tool can decompress these files to a raw stream of token ids.
"""

from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, the checksum flag and record layouts of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# Directory layout: its own skippable magic number, a header (token id width, checksum) and the
# records. The checksum covers these records and the documents' entries in the seek table.
_DIRECTORY_MAGIC = 0x184D2A50
_DIRECTORY_HEADER = "<BI"
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptFileError(ValueError):
    """Raised when a token file is malformed or does not match its seek table."""


class SeekableWriter:
    """Appends documents to an open file. Call `finish` to finalise it."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int):
        self._file = file
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Write one document as the next frame."""
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self._documents.append((doc_id or 0, doc_id is None))

    def finish(self) -> None:
        """Write the directory and the seek table."""
        records = np.array(self._documents, _DIRECTORY_ENTRY).tobytes()
        checksum = _checksum(records + np.array(self._entries, _ENTRY).tobytes())
        directory = pack(_DIRECTORY_HEADER, self._id_bytes, checksum) + records
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, directory), b"")
        seek_table = np.array(self._entries, _ENTRY).tobytes()
        footer = pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class SeekableReader:
    """Loads the seek table and directory from an open file, then reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - calcsize(_FOOTER)
        n_frames, flags, magic = unpack(
            _FOOTER, self._read(table_end, calcsize(_FOOTER))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("The file does not end in a seek table")
        table_size = n_frames * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), _ENTRY
        )
        self._ends = np.cumsum(self._entries["compressed"], dtype=np.int64)
        if self._ends[-1] != table_end - table_size - calcsize(_SKIPPABLE_HEADER):
            raise CorruptFileError("The frames do not add up to the size of the file")

        directory = self._frame(n_frames - 1)[calcsize(_SKIPPABLE_HEADER) :]
        self._id_bytes, checksum = unpack_from(_DIRECTORY_HEADER, directory)
        records = directory[calcsize(_DIRECTORY_HEADER) :]
        checksum_matches = _checksum(records + self._entries[:-1].tobytes()) == checksum
        if not checksum_matches or self._id_bytes not in (2, 4):
            raise CorruptFileError("The directory or the seek table fails its checksum")
        documents = np.frombuffer(records, _DIRECTORY_ENTRY)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.lengths = self._entries["plain"][:-1].astype(np.int64) // self._id_bytes

    def ids(self, frame_index: int) -> np.ndarray:
        """Read one document's token ids and verify their checksum against the seek table."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
            raise CorruptFileError(f"Frame {frame_index} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        size = int(self._entries["compressed"][frame_index])
        return self._read(int(self._ends[frame_index]) - size, size)

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short")
        self._file.seek(offset)
        return self._file.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
