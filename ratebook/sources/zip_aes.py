"""ZIP entries protected with AES: the WinZip format, AE-1 and AE-2.

An entry holds a salt, two bytes to recognise a wrong password, the encrypted data and a
checksum over them. Keys come from the password by PBKDF2. The cipher runs in counter
mode, so encrypting and decrypting are the same step; numpy does all blocks at once.
"""

from __future__ import annotations

import bz2
import hashlib
import hmac
import io
import os
import struct
import zipfile
import zlib

import numpy as np

METHOD = 99
FIELD = 0x9901
KEY_BYTES = {1: 16, 2: 24, 3: 32}
CHECKSUM_BYTES = 10
BLOCKS = 1 << 16


def _doubled(x):
    """Twice a number in the cipher's field of 256 elements."""
    return (x << 1 ^ (x >> 7) * 0x11B) & 0xFF


def _substitutes() -> np.ndarray:
    """The cipher's substitute for each byte: the inverse in the field, then a sum of its rotations."""
    powers = [1]  # of 3, which reaches every element but 0
    for _ in range(254):
        powers.append(powers[-1] ^ _doubled(powers[-1]))
    box = np.full(256, 0x63, dtype=np.uint8)
    for i, x in enumerate(powers):
        y = powers[-i % 255]
        for n in range(5):
            box[x] ^= (y << n | y >> (8 - n)) & 0xFF
    return box


SUBSTITUTES = _substitutes()
DOUBLES = np.array([_doubled(x) for x in range(256)], dtype=np.uint8)
#: Where each of the 16 bytes comes from when rows are shifted.
SHIFTED = np.array([(4 * (column + row) + row) % 16 for column in range(4) for row in range(4)])


def round_keys(key: bytes) -> np.ndarray:
    """The key of each round, 16 bytes a row."""
    size = len(key) // 4
    words = [np.frombuffer(key, dtype=np.uint8)[4 * i : 4 * i + 4] for i in range(size)]
    constant = 1
    for i in range(size, 4 * (size + 7)):
        word = words[-1]
        if i % size == 0:
            word = SUBSTITUTES[np.roll(word, -1)]
            word[0] ^= constant
            constant = _doubled(constant)
        elif size > 6 and i % size == 4:
            word = SUBSTITUTES[word]
        words.append(words[i - size] ^ word)
    return np.concatenate(words).reshape(-1, 16)


def encrypt_blocks(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Encrypt blocks of 16 bytes, one a row, each for itself."""
    state = blocks ^ keys[0]
    for key in keys[1:-1]:
        columns = SUBSTITUTES[state[:, SHIFTED]].reshape(-1, 4, 4)
        following = np.roll(columns, -1, axis=2)
        mixed = DOUBLES[columns ^ following] ^ columns ^ np.bitwise_xor.reduce(columns, axis=2, keepdims=True)
        state = mixed.reshape(-1, 16) ^ key
    return SUBSTITUTES[state[:, SHIFTED]] ^ keys[-1]


def apply_cipher(data: bytes, key: bytes) -> bytes:
    """Encrypt or decrypt data in counter mode; the counter starts at 1, lowest byte first."""
    keys, out = round_keys(key), np.frombuffer(data, dtype=np.uint8).copy()
    for start in range(0, len(out), 16 * BLOCKS):
        part = out[start : start + 16 * BLOCKS]
        counters = np.zeros((-(-len(part) // 16), 2), dtype="<u8")
        counters[:, 0] = np.arange(start // 16 + 1, start // 16 + 1 + len(counters))
        part ^= encrypt_blocks(counters.view(np.uint8), keys).ravel()[: len(part)]
    return out.tobytes()


def _keys(password: bytes, salt: bytes, size: int) -> tuple[bytes, bytes, bytes]:
    """Keys of the cipher and the checksum, and the bytes that recognise a wrong password."""
    made = hashlib.pbkdf2_hmac("sha1", password, salt, 1000, 2 * size + 2)
    return made[:size], made[size : 2 * size], made[2 * size :]


def _field(extra: bytes) -> tuple[int, int, int]:
    """Format version, strength and compression method from an entry's extra fields."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == FIELD and size >= 7:
            version, _, strength, method = struct.unpack_from("<H2sBH", extra, at + 4)
            return version, strength, method
        at += 4 + size
    raise zipfile.BadZipFile("protected entry without its AES field")


def read_entry(archive: bytes, info: zipfile.ZipInfo, password: bytes | None) -> bytes:
    """The plain bytes of a protected entry; a wrong password or altered data raises an error."""
    if password is None:
        raise RuntimeError("password required")
    version, strength, method = _field(info.extra)
    if strength not in KEY_BYTES:
        raise zipfile.BadZipFile("unknown AES strength")
    name_bytes, extra_bytes = struct.unpack_from("<HH", archive, info.header_offset + 26)
    start = info.header_offset + 30 + name_bytes + extra_bytes
    data = archive[start : start + info.compress_size]
    size = KEY_BYTES[strength]
    salt, seen, body, checksum = data[: size // 2], data[size // 2 : size // 2 + 2], data[size // 2 + 2 : -CHECKSUM_BYTES], data[-CHECKSUM_BYTES:]
    key, checksum_key, expected = _keys(password, salt, size)
    if seen != expected:
        raise RuntimeError("wrong password")
    if not hmac.compare_digest(hmac.digest(checksum_key, body, "sha1")[:CHECKSUM_BYTES], checksum):
        raise zipfile.BadZipFile("wrong password or altered data")
    plain = _decompressed(apply_cipher(body, key), method)
    if len(plain) != info.file_size or (version == 1 and zlib.crc32(plain) != info.CRC):
        raise zipfile.BadZipFile("size or CRC of the plain data differs")
    return plain


def _decompressed(data: bytes, method: int) -> bytes:
    if method == zipfile.ZIP_STORED:
        return data
    if method == zipfile.ZIP_DEFLATED:
        return zlib.decompress(data, -zlib.MAX_WBITS)
    if method == zipfile.ZIP_BZIP2:
        return bz2.decompress(data)
    raise NotImplementedError(f"compression method {method}")


def protect(archive: bytes, password: bytes) -> bytes:
    """Pack an archive's entries again in their order, each file encrypted with AES-256 (AE-2)."""
    out, directory = io.BytesIO(), []
    with zipfile.ZipFile(io.BytesIO(archive)) as source:
        for info in source.infolist():
            name, plain = info.filename.encode(), b"" if info.is_dir() else source.read(info)
            data, method, extra, flags = b"", zipfile.ZIP_STORED, b"", 0x800
            if not info.is_dir():
                salt = os.urandom(16)
                key, checksum_key, check = _keys(password, salt, 32)
                body = apply_cipher(zlib.compress(plain, wbits=-zlib.MAX_WBITS), key)
                data = salt + check + body + hmac.digest(checksum_key, body, "sha1")[:CHECKSUM_BYTES]
                method, extra, flags = METHOD, struct.pack("<HHH2sBH", FIELD, 7, 2, b"AE", 3, zipfile.ZIP_DEFLATED), 0x801
            common = struct.pack("<HHHHHLLLHH", 51, flags, method, 0, 0x21, 0, len(data), len(plain), len(name), len(extra))
            directory.append(b"PK\1\2" + struct.pack("<H", 51) + common + struct.pack("<HHHLL", 0, 0, 0, info.external_attr, out.tell()) + name + extra)
            out.write(b"PK\3\4" + common + name + extra + data)
    start, listing = out.tell(), b"".join(directory)
    out.write(listing + b"PK\5\6" + struct.pack("<HHHHLLH", 0, 0, len(directory), len(directory), len(listing), start, 0))
    return out.getvalue()
