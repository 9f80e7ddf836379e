"""Read and write Zstandard-compressed web archives (WARC 1.1, IIPC ``.warc.zst`` format).

A file may start with a skippable frame containing a compression dictionary. Each remaining frame
contains one record.
"""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 2**28

_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_SKIPPABLE_FRAME_PATTERN = re.compile(rb"[\x50-\x5F]\x2A\x4D\x18")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_TRAINING_BYTES = 2**20


class WarcRecord(NamedTuple):
    """A parsed record with lowercase field names, or the error encountered at ``offset``."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    error: str | None = None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def write_archive(file: BinaryIO, records: Iterator[bytes]) -> int:
    """Write compressed records and return the number written.

    A compression dictionary is trained on the first records if they provide enough data.
    """
    samples, sample_bytes = [], 0
    while sample_bytes < _DICTIONARY_TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += min(len(record), _DICTIONARY_TRAINING_BYTES // 16)
    try:
        dictionary = zstandard.train_dictionary(
            sample_bytes // 16, samples, k=1024, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        file.write(
            _DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(samples, records), start=1):
        file.write(compressor.compress(record))
    return count


def read_archive(
    file: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[WarcRecord]:
    """Stream validated records. On failure, yield an error record and resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := file.read(4):
        offset = file.tell() - len(magic)
        try:
            if not _SKIPPABLE_FRAME_PATTERN.fullmatch(magic):
                content = _decompress(
                    decompressor, _read_frame(file, magic, max_bytes), max_bytes
                )
            else:
                frame_data = _read(
                    file, int.from_bytes(_read(file, 4), "little"), max_bytes
                )
                if offset == 0 and magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _make_dictionary_decompressor(frame_data)
                continue
        except (ValueError, zstandard.ZstdError) as exc:
            yield WarcRecord(offset, {}, None, f"bad frame: {exc}")
            _seek_frame(file, offset + 1)
            continue
        try:
            yield WarcRecord(offset, *_parse_record(content))
        except ValueError as exc:
            yield WarcRecord(offset, {}, None, f"bad record: {exc}")


def _read(file: BinaryIO, size: int, max_bytes: int = MAX_RECORD_BYTES) -> bytes:
    if size > max_bytes:
        raise ValueError("it is larger than allowed")
    if len(content := file.read(size)) < size:
        raise ValueError("the file ends within it")
    return content


def _read_frame(file: BinaryIO, magic: bytes, max_bytes: int) -> bytes:
    """Read a complete frame using its block headers (RFC 8878), without decompressing it."""
    if magic != zstandard.FRAME_HEADER:
        raise ValueError("unknown magic number")
    frame = bytearray(magic + _read(file, 1))
    frame += _read(file, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        header = int.from_bytes(header_bytes := _read(file, 3), "little")
        is_last = header & 1
        is_rle = header >> 1 & 3 == 1
        size = header >> 3
        frame += header_bytes + _read(
            file, 1 if is_rle else size, max_bytes - len(frame)
        )
    return bytes(frame + _read(file, 4 if has_checksum else 0))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise ValueError("it is larger than allowed")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _make_dictionary_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, MAX_RECORD_BYTES)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _seek_frame(file: BinaryIO, start: int) -> None:
    """Seek to the first frame at or after ``start``, or to EOF if there is none."""
    file.seek(start)
    buffer = b""
    while chunk := file.read(2**16):
        buffer = buffer[-3:] + chunk
        if (index := buffer.find(zstandard.FRAME_HEADER)) >= 0:
            file.seek(file.tell() - len(buffer) + index)
            return


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its fields and payload (the raw body for HTTP messages)."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("unknown version")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip()
        if not (name and colon) or name in fields and name in _MANDATORY_FIELDS:
            raise ValueError(f"malformed or repeated field {name[:40]!r}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value

    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise ValueError(f"no {missing[0]}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ValueError("malformed warc-date")
    block = rest[: -len(_BLANK_LINE)]
    length = fields["content-length"]
    if not (
        rest.endswith(_BLANK_LINE) and length.isdecimal() and int(length) == len(block)
    ):
        raise ValueError("wrong content-length")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(fields, "warc-block-digest", block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _verify_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ValueError(f"wrong {name}")
