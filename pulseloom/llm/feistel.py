"""Keyed permutations of integer ranges of arbitrary size (Black and Rogaway, 2002)."""

import hashlib
from dataclasses import dataclass, field
from math import isqrt

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network over the two digits of a number in base ceil(sqrt(`size`)).

    A result of `size` or more is re-encrypted until it is in range (cycle walking). Under the same
    `key`, each `tweak` and each size gives an independent permutation.
    """

    key: bytes = field(repr=False)
    tweak: str
    size: int

    def _walk(self, number: int, backwards: bool) -> int:
        base = isqrt(self.size - 1) + 1
        n_bytes = base.bit_length() // 8 + 1
        prefix = (
            hashlib.sha256(self.key).digest() + f"{self.tweak}:{self.size:x}:".encode()
        )

        def round_function(round_no: int, digit: int) -> int:
            state = hashlib.shake_256(
                prefix + bytes([round_no]) + digit.to_bytes(n_bytes)
            )
            return int.from_bytes(state.digest(n_bytes + 8))

        while True:
            high, low = divmod(number, base)
            for step in range(ROUNDS):
                if backwards:
                    high, low = (
                        low - round_function(ROUNDS - 1 - step, high)
                    ) % base, high
                else:
                    high, low = low, (high + round_function(step, low)) % base
            number = high * base + low
            if number < self.size:
                return number

    def encipher(self, number: int) -> int:
        """Return the position of `number` in the keyed permutation."""
        return self._walk(number, backwards=False)

    def decipher(self, number: int) -> int:
        """Invert `encipher`."""
        return self._walk(number, backwards=True)

    def neighbour(self, number: int, step: int) -> int:
        """Return the number `step` positions later in the keyed order, which is a derangement."""
        return self.decipher((self.encipher(number) + step) % self.size)
