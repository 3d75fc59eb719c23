"""Read and write the Zstandard seekable format: independent frames, then a seek table of their sizes and checksums."""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and struct layouts defined by the format specification.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(OSError):
    """Raised when a file is malformed or fails checksum validation."""


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Append ``metadata`` with its own checksum, then the seek table. Standard decompressors skip both."""
        self._write(
            _build_skippable_frame(
                _NOTE_MAGIC, metadata + _checksum(metadata).to_bytes(4, "little")
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._file.write(
            _build_skippable_frame(_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class SeekableReader:
    """Random-access reader that loads only the seek table up front. ``sizes`` holds each frame's decompressed size."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER_BYTES
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, table_end + _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_start = table_end - n_frames * _ENTRY_BYTES
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(self._read(table_start, table_end), "<u4").reshape(-1, 3).T
        )
        self._offsets = np.append(0, np.cumsum(compressed_sizes, dtype=np.int64))
        if self._offsets[-1] != table_start - _HEADER_BYTES:
            raise CorruptFileError("the seek table does not match the file's length")
        self.sizes = sizes[:-1].astype(np.int64)

    def frame(self, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(
                self._read(*self._offsets[index : index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (
            self.sizes[index],
            self._checksums[index],
        ):
            raise CorruptFileError(f"frame {index} fails its checksum")
        return content

    def note(self) -> bytes:
        content = self._read(self._offsets[-2] + _HEADER_BYTES, self._offsets[-1])
        if _checksum(content[:-4]) != int.from_bytes(content[-4:], "little"):
            raise CorruptFileError("the note fails its checksum")
        return content[:-4]

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(int(start))
        return self._file.read(int(end - start))


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
