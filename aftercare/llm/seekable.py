"""Token files in the Zstandard seekable format, with one independent frame per document.

File layout, in order:

- one frame per document, containing its token ids as little-endian unsigned integers;
- a skippable metadata frame with the token id width in bytes and the document ids;
- the seek table: each frame's compressed size, uncompressed size and checksum, followed by a footer.

Any Zstandard decoder can decompress the file to the raw stream of token ids.
"""

import struct
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

import numpy as np
import xxhash
import zstandard

# Magic numbers and binary layouts of the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)

_DOCUMENTS_MAGIC = 0x184D2A50
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])


class CorruptFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class Frame(NamedTuple):
    """A compressed document, with the size and checksum of its uncompressed bytes."""

    doc_id: int | None
    data: bytes
    size: int
    checksum: int


def checksum(plain: bytes) -> int:
    """Return the low 32 bits of the XXH64 hash."""
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def write_frames(stream: BinaryIO, frames: Iterable[Frame], id_bytes: int) -> None:
    """Write a complete token file, buffering only the metadata and seek table (21 bytes per document)."""
    seek_entries = bytearray()
    metadata = bytearray([id_bytes])
    for frame in frames:
        stream.write(frame.data)
        seek_entries += np.array(
            (len(frame.data), frame.size, frame.checksum), _SEEK_ENTRY_DTYPE
        ).tobytes()
        metadata += np.array(
            (frame.doc_id or 0, frame.doc_id is None), _DOCUMENT_DTYPE
        ).tobytes()
    metadata_frame = _build_skippable_frame(_DOCUMENTS_MAGIC, metadata)
    seek_entries += np.array(
        (len(metadata_frame), 0, checksum(b"")), _SEEK_ENTRY_DTYPE
    ).tobytes()
    footer = _FOOTER.pack(
        len(seek_entries) // _SEEK_ENTRY_DTYPE.itemsize, _HAS_CHECKSUMS, _FOOTER_MAGIC
    )
    stream.write(
        metadata_frame
        + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_entries + footer)
    )


class TokenFile:
    """Random-access reader for an open token file. Initialization reads only the metadata and seek table.

    Attributes:
        doc_ids: Document ids, with nulls masked.
        starts: Token offset of each document in this file, followed by the total token count.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFile("The file does not end with a seek table")
        table_offset = footer_offset - num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_offset, footer_offset - table_offset), _SEEK_ENTRY_DTYPE
        )
        self._offsets = np.append(
            0, np.cumsum(self._entries["compressed"], dtype=np.int64)
        )
        if self._offsets[-1] != table_offset - _SKIPPABLE_HEADER.size:
            raise CorruptFile("The seek table does not fit the length of the file")
        metadata = self._frame(num_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._id_type = np.dtype(f"<u{metadata[0]}")
        doc_entries = np.frombuffer(metadata[1:], _DOCUMENT_DTYPE)
        self.doc_ids = np.ma.array(
            doc_entries["id"].copy(), mask=doc_entries["is_null"].copy()
        )
        self.starts = (
            np.append(0, np.cumsum(self._entries["plain"][:-1], dtype=np.int64))
            // metadata[0]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("The file is too short")
        self._stream.seek(offset)
        return self._stream.read(size)

    def _frame(self, position: int) -> bytes:
        return self._read(
            int(self._offsets[position]), int(self._entries["compressed"][position])
        )

    def read(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``, reading and verifying only its frame."""
        try:
            decompressed = self._decompressor.decompress(self._frame(position))
        except zstandard.ZstdError as error:
            raise CorruptFile(f"Frame {position} cannot be decompressed") from error
        if checksum(decompressed) != self._entries["checksum"][position]:
            raise CorruptFile(f"Frame {position} fails its checksum")
        return np.frombuffer(decompressed, self._id_type)
