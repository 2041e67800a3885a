"""Keyed permutations of any finite domain using a Feistel network (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

_ROUNDS = 10
_MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class Feistel:
    """A cipher with an independent permutation per domain and tweak. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.key, bytes) or len(self.key) < _MIN_KEY_BYTES:
            raise ValueError(f"The key must be at least {_MIN_KEY_BYTES} bytes")

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the integers in ``[0, size)`` that satisfy ``is_valid``.

        The input must belong to that domain. Uses cycle walking: the network permutes an enclosing
        range of perfect-square size and is reapplied until the output falls inside the domain.
        """
        modulus = isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size}:".encode()
        )
        while True:
            value = self._cross(value, modulus, keyed_hash)
            if value < size and is_valid(value):
                return value

    def symbols(
        self,
        text: str,
        alphabets: Sequence[str],
        tweak: str,
        is_valid: Callable[[str], bool] = lambda _: True,
    ) -> str:
        """Permute ``text`` within the valid strings, using one alphabet per character position."""

        def unrank(value: int) -> str:
            symbols = []
            for alphabet in reversed(alphabets):
                value, digit = divmod(value, len(alphabet))
                symbols.append(alphabet[digit])
            return "".join(reversed(symbols))

        rank = 0
        for symbol, alphabet in zip(text, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        size = prod(map(len, alphabets))
        return unrank(
            self.number(rank, size, tweak, lambda value: is_valid(unrank(value)))
        )

    def _cross(self, value: int, modulus: int, keyed_hash: "hashlib._Hash") -> int:
        halves = list(divmod(value, modulus))
        sign = -1 if self.inverse else 1
        for round_index in range(_ROUNDS)[::sign]:
            round_hash = keyed_hash.copy()
            round_hash.update(f"{round_index}:{halves[1 - round_index % 2]}".encode())
            shift = int.from_bytes(round_hash.digest(modulus.bit_length() // 8 + 16))
            halves[round_index % 2] = (halves[round_index % 2] + sign * shift) % modulus
        return halves[0] * modulus + halves[1]
