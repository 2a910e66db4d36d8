"""Keyed permutations of arbitrary integer ranges, and format-preserving permutations of strings."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_STEPS = 10


@dataclass(frozen=True)
class Feistel:
    """A Feistel network with cycle walking (Black and Rogaway, 2002) over keyed BLAKE2b.

    Each `tweak` selects an independent permutation. If `backwards` is set, every method applies
    the inverse permutation.
    """

    secret: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Return the successor of `value` in a keyed cyclic permutation of `range(size)`.

        The result always differs from `value` when `size` is greater than 1.
        """
        key = hashlib.blake2b(self.secret).digest()
        keyed_hasher = hashlib.blake2b(f"{tweak}:{size:x}:".encode(), key=key)
        modulus = math.isqrt(size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1

        def round_function(round_idx: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(bytes([round_idx]) + half.to_bytes(num_bytes))
            return int.from_bytes(
                hashlib.shake_128(hasher.digest()).digest(num_bytes + 16)
            )

        def encrypt(plaintext: int) -> int:
            left, right = divmod(plaintext, modulus)
            for round_idx in range(_STEPS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
            return left * modulus + right

        def decrypt(ciphertext: int) -> int:
            left, right = divmod(ciphertext, modulus)
            for round_idx in reversed(range(_STEPS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
            return left * modulus + right

        while (value := encrypt(value)) >= size:
            pass
        value = (value + (-1 if self.backwards else 1)) % size
        while (value := decrypt(value)) >= size:
            pass
        return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a mixed-radix integer, keeping each position in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
