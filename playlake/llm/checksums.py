"""Checksum and structure validation for known credential formats, to reject false positives."""

import base64
import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def passes_crc32(token: str) -> bool:
    """Check whether the last six characters are the base62-encoded CRC-32 of the rest."""
    return _decode_base_n(token[-6:], BASE62) == zlib.crc32(token[:-6].encode())


def passes_base58check(token: str) -> bool:
    """Check whether the last four bytes match the first four of the payload's double SHA-256."""
    number = _decode_base_n(token, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def passes_bech32(token: str) -> bool:
    """Check whether a token of the form `<prefix>1<data>` has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    checksum = 1
    for value in values + [BECH32.index(digit) for digit in data]:
        overflow, checksum = divmod(checksum << 5 | value, 1 << 30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            checksum ^= coefficient * (overflow >> bit & 1)
    return checksum == 1


def is_jwt_header(header: str) -> bool:
    """Check whether a decoded JWT header looks like a JSON object with an `alg` field."""
    if len(header) % 4 == 1:
        return False
    decoded = base64.urlsafe_b64decode(header + "==")
    return b'"alg"' in decoded and decoded.rstrip().endswith(b"}")


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
