"""Minimal parser for TFRecord framing and `Example` messages, used to read tiles without TensorFlow."""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np

# CRC-32C constants: the reflected polynomial, a four-byte prefix that advances a zeroed register to the
# all-ones initial value, and the delta that TFRecord adds to the rotated checksum.
CRC32C_POLYNOMIAL = 0x82F63B78
CRC_INIT_PREFIX = bytes.fromhex("54641f64")
MASK_DELTA = 0xA282EAD8
# Exponents of a sparse, six-term multiple of the CRC polynomial.
SPARSE_MULTIPLE_EXPONENTS = (209, 144, 54, 39, 14, 0)

BLOCK_BYTES = 256
BLOCKS_PER_STEP = 256
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
BYTES_LIST, FLOAT_LIST, INT_LIST = 1, 2, 3


def _reduce_blocks(blocks: np.ndarray) -> np.ndarray:
    """Reduce the input to at most 209 blocks with the same CRC, using block-wise polynomial long division.

    Dividing blocks instead of bits is valid because the block size is a power of two, and squaring a
    polynomial over GF(2) only doubles its exponents.
    """
    degree, *lower_exponents = SPARSE_MULTIPLE_EXPONENTS
    while (n := min(degree - lower_exponents[0], len(blocks) - degree)) > 0:
        for exponent in lower_exponents:
            blocks[degree - exponent :][:n] ^= blocks[:n]
        blocks = blocks[n:]
    return blocks


def _align_to_blocks(data: bytes, shorten: bool) -> bytes | bytearray:
    """Left-pad with zeros to whole blocks and, if `shorten` is set, reduce long inputs. Both preserve the CRC."""
    padded = bytearray(-len(data) % BLOCK_BYTES) + data
    if shorten and len(padded) > SPARSE_MULTIPLE_EXPONENTS[0] * BLOCK_BYTES:
        return _reduce_blocks(
            np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES)
        ).tobytes()
    return padded


class MaskedCrc32c:
    """Vectorised masked CRC-32C that avoids a per-byte Python loop.

    A CRC is linear, so each block can be folded into a 32-bit word with a table lookup and XOR per byte.
    The resulting words are folded the same way until one remains.
    """

    def __init__(self) -> None:
        self._identity = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        self._advance = self._identity
        for _ in range(32):
            self._advance = (self._advance >> 1) ^ (
                (self._advance & 1) * CRC32C_POLYNOMIAL
            )
        self._places = 256 * np.arange(BLOCK_BYTES, dtype=np.uint16)
        self._tables: list[np.ndarray] = []

    def _table(self, level: int) -> np.ndarray:
        """Return the level's lookup table of CRC contributions, indexed by position in the block and byte value."""
        if level == len(self._tables):
            powers = [self._identity]
            for _ in range(BLOCK_BYTES // 4):
                a, b, c, d = (
                    self._advance[byte][(powers[-1] >> 8 * byte) & 255]
                    for byte in range(4)
                )
                powers.append(a ^ b ^ c ^ d)
            self._advance = powers.pop()
            self._tables.append(np.concatenate(powers[::-1]).reshape(-1))
        return self._tables[level]

    def _fold(self, data: bytes, level: int) -> bytes:
        """Fold each block into a 32-bit word."""
        blocks = np.frombuffer(data, np.uint8).reshape(-1, BLOCK_BYTES)
        table = self._table(level)
        chunks = (
            blocks[start : start + BLOCKS_PER_STEP]
            for start in range(0, len(blocks), BLOCKS_PER_STEP)
        )
        return b"".join(
            np.bitwise_xor.reduce(table.take(c + self._places), axis=1).astype("<u4")
            for c in chunks
        )

    def of_each(self, messages: Iterable[bytes | memoryview]) -> list[int]:
        """Compute the checksum of each message in a single batch, which is much faster for short messages."""
        buffers, level = [
            b"".join((CRC_INIT_PREFIX, message, bytes(4))) for message in messages
        ], 0
        while pending := [
            index for index, buffer in enumerate(buffers) if len(buffer) > 4
        ]:
            padded = [
                _align_to_blocks(buffers[index], shorten=level == 0)
                for index in pending
            ]
            folded = self._fold(b"".join(padded), level)
            end = 0
            for index, buffer in zip(pending, padded):
                start = end
                end = end + 4 * len(buffer) // BLOCK_BYTES
                buffers[index] = folded[start:end]
            level += 1
        crcs = (int.from_bytes(word, "little") ^ 0xFFFFFFFF for word in buffers)
        return [((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF for crc in crcs]

    def __call__(self, data: bytes | memoryview) -> int:
        return self.of_each([data])[0]


def payloads(
    content: memoryview, checksum: MaskedCrc32c
) -> Iterator[memoryview | None]:
    """Yield each record's payload. At the first truncated or corrupt record, yield None and stop."""
    while len(content) >= 16:
        length, length_crc = struct.unpack_from("<QI", content)
        if length > len(content) - 16 or checksum(content[:8]) != length_crc:
            break
        payload = content[12 : 12 + length]
        if (checksum(payload),) != struct.unpack_from("<I", content, 12 + length):
            break
        yield payload
        content = content[16 + length :]
    if len(content):
        yield None


def iter_record_splits(
    read_at: Callable[[int, int], bytes],
    file_size: int,
    split_bytes: int,
    checksum: MaskedCrc32c,
) -> Iterator[tuple[int, int, int]]:
    """Yield (offset, length, first record index) for record-aligned file splits of about `split_bytes`.

    Only headers are read, via `read_at(length, offset)`. Each header locates the next, so payload bytes are never
    mistaken for a header. The last split ends with the first header that is corrupt or whose record extends past EOF.
    """
    start = record_index = 0
    while start < file_size:
        offsets, headers = [start], []
        while offsets[-1] - start < split_bytes and offsets[-1] < file_size:
            headers.append(read_at(min(12, file_size - offsets[-1]), offsets[-1]))
            offsets.append(offsets[-1] + 16 + int.from_bytes(headers[-1][:8], "little"))
        for offset, end, header, crc in zip(
            offsets, offsets[1:], headers, checksum.of_each(h[:8] for h in headers)
        ):
            if end > file_size or header[8:] != struct.pack("<I", crc):
                yield start, offset + len(header) - start, record_index
                return
        yield start, offsets[-1] - start, record_index
        start = offsets[-1]
        record_index = record_index + len(headers)


def _decode_varint(message: memoryview, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, start + index + 1
    raise ValueError("unfinished number")


def _iter_fields(message: memoryview) -> Iterator[tuple[int, int, memoryview]]:
    """Yield (field number, wire type, bytes) for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, start = _decode_varint(message, position)
        wire_type = tag & 7
        if wire_type == DELIMITED:
            length, start = _decode_varint(message, start)
            position = start + length
        elif wire_type == VARINT:
            position = _decode_varint(message, start)[1]
        elif wire_type in (FIXED32, FIXED64):
            position = start + (4 if wire_type == FIXED32 else 8)
        else:
            raise ValueError("unknown wire type")
        if position > len(message) or tag < 8:
            raise ValueError("malformed field")
        yield tag >> 3, wire_type, message[start:position]


def _get_repeated_field(
    message: memoryview, wire_types: tuple[int, ...] = (DELIMITED,)
) -> list[memoryview]:
    return [
        body
        for number, wire_type, body in _iter_fields(message)
        if number == 1 and wire_type in wire_types
    ]


def parse_example(payload: memoryview) -> dict[str, list[bytes] | np.ndarray | None]:
    """Parse an `Example`'s features into byte strings, floats, or None for other types.

    Raises ValueError if the message is malformed.
    """
    features = {}
    for entry in (
        entry
        for feature_map in _get_repeated_field(payload)
        for entry in _get_repeated_field(feature_map)
    ):
        entry_fields = {
            number: body
            for number, wire_type, body in _iter_fields(entry)
            if wire_type == DELIMITED
        }
        values = None
        for kind, wire_type, body in _iter_fields(entry_fields.get(2, b"")):
            if (kind, wire_type) == (BYTES_LIST, DELIMITED):
                values = [bytes(value) for value in _get_repeated_field(body)]
            elif (kind, wire_type) == (FLOAT_LIST, DELIMITED):
                values = np.frombuffer(
                    b"".join(_get_repeated_field(body, (DELIMITED, FIXED32))), "<f4"
                )
            elif (kind, wire_type) == (INT_LIST, DELIMITED):
                values = None
        features[str(entry_fields.get(1, b""), "utf-8")] = values
    return features
