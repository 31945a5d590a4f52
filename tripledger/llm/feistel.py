"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network: each round adds a keyed SHA-256 of one half of the digits to the other
half, digit by digit and modulo each digit's radix. Every digit therefore stays in range, and subtracting in
reverse round order inverts the permutation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.llm.frames import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the permutation defined by ``key`` and ``radices``, or its inverse, to ``digits``."""

    def apply_round(state: Column, round_idx: Column, radices: Column) -> Column:
        def in_active_half(position: Column) -> Column:
            return (position + round_idx) % 2 == 0

        def apply_digest(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digit_hash = F.sha2(F.concat(digest, position.cast("string")), 256)
                shift = F.conv(F.substring(digit_hash, 1, 15), 16, 10).cast("long")
                shifted = digit - shift if inverse else digit + shift
                return F.when(
                    in_active_half(position), F.pmod(shifted, radices[position])
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        other_half = F.filter(state, lambda _, position: ~in_active_half(position))
        message = F.concat_ws(
            "|",
            key,
            *(part.cast("string") for part in (radices, round_idx, other_half))
        )
        return let(F.sha2(message, 256), apply_digest)

    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    rounds = F.sequence(F.lit(first_round), F.lit(last_round))
    initial_state = digits.cast("array<long>")
    # Evaluate the radices once; recomputing them for each digit would be quadratic in the number of digits.
    return let(
        radices,
        lambda bound: F.aggregate(
            rounds, initial_state, lambda acc, i: apply_round(acc, i, bound)
        ),
    )
