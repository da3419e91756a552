"""A Feistel cipher over mixed-radix numbers, implemented as a column expression (Black and Rogaway, 2002)."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmill.llm.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation that encrypts digit arrays, or decrypts them if ``inverse`` is set.

    The two Feistel halves are the digits at even and odd positions. Each round shifts every digit
    of one half, modulo its radix, by a value derived from the SHA-256 of the key and the other half.
    This gives an exact permutation of any domain that is a product of radices, without cycle walking.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __call__(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Permute an array of digits, each less than its radix. Different tweaks give independent permutations."""
        derived_key = F.lit(
            f"feistel-key-{hashlib.sha256(f'{tweak}:{self.key}'.encode()).hexdigest()}"
        )
        sign, rounds = (-1, range(ROUNDS)[::-1]) if self.inverse else (1, range(ROUNDS))

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
                radix = F.get(bases, position)
                shifted = F.pmod(
                    digit + sign * F.pmod(F.xxhash64(digest, position), radix), radix
                )
                return F.when(position % 2 == round_index % 2, shifted).otherwise(digit)

            unchanged_half = F.filter(
                state, lambda _, position: position % 2 != round_index % 2
            )
            message = F.concat_ws(
                ":",
                derived_key,
                round_index,
                bases.cast("string"),
                unchanged_half.cast("string"),
            )
            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda x, i: shift_digit(digest, x, i)
                ),
            )

        def apply_all_rounds(bases: Column) -> Column:
            return F.aggregate(
                F.lit(list(rounds)),
                digits.cast("array<long>"),
                lambda acc, i: apply_round(acc, i, bases),
            )

        return let(radices, apply_all_rounds)
