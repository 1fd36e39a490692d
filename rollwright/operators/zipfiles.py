"""Read ZIP archives inside Spark tasks. This is the only step with no built-in Spark function."""

from __future__ import annotations

import hashlib
import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

MEMBER_TYPE = pa.struct(
    [
        ("member_no", pa.int32()),
        ("name", pa.string()),
        ("size_bytes", pa.int64()),
        ("sha256", pa.string()),
    ]
)
UNPACKED_SCHEMA = pa.schema(
    [
        ("artifact_id", pa.int64()),
        *MEMBER_TYPE,
        ("content", pa.binary()),
        ("problem", pa.string()),
    ]
)

# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to roughly 16 MiB at most.
_COMPRESSED_CHUNK_BYTES = 2**14
_BATCH_BYTES = 32 * 2**20
_BATCH_ROWS = 10_000
# ZIP format constants: the UTF-8 filename flag, the local file header and the end of central directory record.
_UTF8_FLAG = 0x800
_LOCAL_SIGNATURE = b"PK\x03\x04"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_END_SIGNATURE = b"PK\x05\x06"
_END_RECORD, _END_FIELDS_BYTES = "<20xH", 18
# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_members(contents: pa.Array, hashed: bool = True) -> pa.Array:
    """Return each archive's file members, or null if it is unreadable. Hashes are empty unless ``hashed`` is set."""
    listings = []
    for content in contents:
        try:
            listings.append(_read(content.as_py(), keep_bytes=False, hashed=hashed))
        except _CORRUPT_ARCHIVE_ERRORS:
            listings.append(None)
    return pa.array(listings, pa.list_(MEMBER_TYPE))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per file member and its content, or one ``problem`` row per unreadable archive."""
    rows, n_bytes = [], 0
    for batch in batches:
        for artifact_id, content in zip(
            batch["artifact_id"].to_pylist(), batch["content"]
        ):
            try:
                members = _read(content.as_py(), keep_bytes=True)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                members = [{"problem": str(error) or type(error).__name__}]
            for member in members:
                rows.append({"artifact_id": artifact_id, **member})
                n_bytes += member.get("size_bytes", 0)
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, UNPACKED_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, UNPACKED_SCHEMA)


def _read(content: bytes | None, keep_bytes: bool, hashed: bool = True) -> list[dict]:
    """Decompress every entry and verify its CRC. Without ``keep_bytes``, only one chunk is buffered at a time."""
    if not content:
        raise zipfile.BadZipFile("no content")
    archive = zipfile.ZipFile(io.BytesIO(content))
    (comment_length,) = struct.unpack_from(
        _END_RECORD, content, content.rfind(_END_SIGNATURE, 0, -_END_FIELDS_BYTES)
    )
    if len(archive.comment) < comment_length:
        raise zipfile.BadZipFile("cut off within its comment")
    entries = archive.infolist()
    if sum(entry.compress_size for entry in entries) > len(content):
        raise zipfile.BadZipFile("entries overlap")
    members = []
    for member_no, entry in enumerate(entries, start=1):
        raw_name = entry.orig_filename.encode(
            "utf-8" if entry.flag_bits & _UTF8_FLAG else "cp437"
        )
        name = raw_name.decode(errors="replace")
        digest = hashlib.sha256()
        crc = 0
        size = 0
        chunks = []
        for chunk in _decompress_chunks(
            _read_compressed_bytes(content, entry, raw_name), entry.compress_type
        ):
            if hashed:
                digest.update(chunk)
            crc = zlib.crc32(chunk, crc)
            size += len(chunk)
            if keep_bytes:
                chunks.append(chunk)
        if crc != entry.CRC:
            raise zipfile.BadZipFile(f"wrong CRC-32 for {name}")
        if not name.endswith("/"):
            sha256 = digest.hexdigest() if hashed else ""
            member = {
                "member_no": member_no,
                "name": name,
                "size_bytes": size,
                "sha256": sha256,
            }
            members.append(
                {**member, "content": b"".join(chunks)} if keep_bytes else member
            )
    return members


def _read_compressed_bytes(
    content: bytes, entry: zipfile.ZipInfo, raw_name: bytes
) -> memoryview:
    """Return the entry's compressed bytes. For small members, slicing is several times faster than ``ZipFile.open``."""
    signature, name_length, extra_length = struct.unpack_from(
        _LOCAL_HEADER_FORMAT, content, entry.header_offset
    )
    name_start = entry.header_offset + struct.calcsize(_LOCAL_HEADER_FORMAT)
    if (
        signature != _LOCAL_SIGNATURE
        or content[name_start : name_start + name_length] != raw_name
    ):
        raise zipfile.BadZipFile("an entry's header does not match the directory")
    start = name_start + name_length + extra_length
    return memoryview(content)[start : start + entry.compress_size]


def _decompress_chunks(
    compressed: memoryview, method: int
) -> Iterator[bytes | memoryview]:
    if method == zipfile.ZIP_STORED:
        yield compressed
    elif method == zipfile.ZIP_DEFLATED:
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for start in range(0, len(compressed), _COMPRESSED_CHUNK_BYTES):
            yield decompressor.decompress(
                compressed[start : start + _COMPRESSED_CHUNK_BYTES]
            )
        if not decompressor.eof:
            raise zipfile.BadZipFile("a deflate stream has no final block")
    else:
        raise zipfile.BadZipFile(f"compression method {method}")
