"""A keyed permutation of digit sequences, implemented with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of mixed-radix digits, each less than its radix.

    This is an alternating Feistel network. Each round shifts the digits at either even or odd
    indices by offsets derived from a SHA-256 hash of the key and the other digits. Those are left
    unchanged, so every round is invertible and no two inputs collide.
    """

    def apply_round(state: Column, round_idx: Column, bases: Column) -> Column:
        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                shifted = (
                    digit + F.pmod(F.xxhash64(digest, index), bases[index])
                ) % bases[index]
                return F.when(index % 2 == round_idx % 2, shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        fixed_digits = F.filter(state, lambda _, index: index % 2 != round_idx % 2)
        hash_inputs = [part.cast("string") for part in (round_idx, bases, fixed_digits)]
        return let(F.sha2(F.concat_ws("|", key, *hash_inputs), 256), shift_digits)

    def apply_rounds(bases: Column) -> Column:
        round_indices = F.lit(list(range(ROUNDS)))
        initial_state = digits.cast("array<bigint>")
        return F.aggregate(
            round_indices,
            initial_state,
            lambda state, round_idx: apply_round(state, round_idx, bases),
        )

    return let(radices, apply_rounds)
