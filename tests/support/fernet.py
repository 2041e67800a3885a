"""Slow pure-Python Fernet implementation (AES-128 per FIPS 197), used to cross-check tokens."""

import base64
import hmac
import re
from functools import cache, reduce
from operator import xor


def _gf_multiply(a: int, b: int) -> int:
    product = 0
    while b:
        product ^= a * (b & 1)
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b = b >> 1
    return product


def _compute_sbox_entry(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    return reduce(xor, ((inverse * 0x101 >> (8 - n)) & 0xFF for n in range(5)), 0x63)


_SBOX = bytes(map(_compute_sbox_entry, range(256)))
_INVERSE_SBOX = bytes(map(_SBOX.index, range(256)))
_GF_MULTIPLY_TABLES = {
    n: bytes(_gf_multiply(byte, n) for byte in range(256))
    for n in (1, 2, 3, 9, 11, 13, 14)
}


def _xor(a: bytes, b: bytes) -> bytes:
    return (int.from_bytes(a) ^ int.from_bytes(b)).to_bytes(len(a))


def _shift_rows(state: bytes, stride: int) -> bytes:
    return bytes(state[index * stride % 16] for index in range(16))


def _mix_columns(state: bytes, coefficients: tuple[int, ...]) -> bytes:
    columns = [state[start : start + 4] for start in range(0, 16, 4)]
    rotations = (
        b"".join(column[n:] + column[:n] for column in columns) for n in range(4)
    )
    return reduce(
        _xor,
        (
            rotated.translate(_GF_MULTIPLY_TABLES[n])
            for rotated, n in zip(rotations, coefficients)
        ),
    )


@cache
def _expand_key(key: bytes) -> list[bytes]:
    words = [key[start : start + 4] for start in range(0, 16, 4)]
    round_constant = 1
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX), bytes([round_constant, 0, 0, 0])
            )
            round_constant = _gf_multiply(round_constant, 2)
        words.append(_xor(words[-4], word))
    return [b"".join(words[start : start + 4]) for start in range(0, 44, 4)]


def _encrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _xor(block, first_key)
    for round_key in middle_keys:
        state = _xor(
            _mix_columns(_shift_rows(state.translate(_SBOX), 5), (2, 3, 1, 1)),
            round_key,
        )
    return _xor(_shift_rows(state.translate(_SBOX), 5), last_key)


def _decrypt_block(block: bytes, key: bytes) -> bytes:
    first_key, *middle_keys, last_key = _expand_key(key)
    state = _shift_rows(_xor(block, last_key), 13).translate(_INVERSE_SBOX)
    for round_key in reversed(middle_keys):
        state = _mix_columns(_xor(state, round_key), (14, 11, 13, 9))
        state = _shift_rows(state, 13).translate(_INVERSE_SBOX)
    return _xor(state, first_key)


def encrypt(plaintext: bytes, key: bytes, iv: bytes, issued_at: int = 0) -> str:
    """Encrypt the plaintext and return a Fernet token."""
    pad_length = 16 - len(plaintext) % 16
    padded = plaintext + bytes([pad_length]) * pad_length
    encrypted = iv
    for start in range(0, len(padded), 16):
        encrypted += _encrypt_block(
            _xor(padded[start : start + 16], encrypted[-16:]), key[16:]
        )
    body = b"\x80" + issued_at.to_bytes(8) + encrypted
    return base64.urlsafe_b64encode(
        body + hmac.digest(key[:16], body, "sha256")
    ).decode()


def is_well_formed(token: str | None) -> bool:
    """Return whether the string is a structurally valid Fernet token."""
    if not token or len(token) % 4 or not re.fullmatch(r"[A-Za-z0-9_-]+={0,2}", token):
        return False
    raw = base64.urlsafe_b64decode(token)
    return raw[0] == 0x80 and len(raw) >= 73 and (len(raw) - 57) % 16 == 0


def decrypt(token: str | None, *keys: bytes) -> str | None:
    """Return the plaintext, or None if the token is malformed or no key authenticates it."""
    if not is_well_formed(token):
        return None
    raw = base64.urlsafe_b64decode(token)
    for key in keys:
        if hmac.digest(key[:16], raw[:-32], "sha256") == raw[-32:]:
            blocks = (raw[start : start + 16] for start in range(25, len(raw) - 32, 16))
            padded = _xor(
                b"".join(_decrypt_block(b, key[16:]) for b in blocks), raw[9:-48]
            )
            return padded[: -padded[-1]].decode()
    return None
