"""A keyed permutation of tuples of bounded integers, as a Spark SQL expression.

Implements an alternating Feistel network with field-wise modular addition (Bellare et al., "Format-Preserving
Encryption", 2009). The two halves are the fields at even and odd indices. Each round shifts every field of one
half within its own range, by an amount derived with SHA-256 from the key and the other half. Every round is
therefore invertible, and the output always preserves the format.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def bounded_field(value: Column, lowest: Column | int, highest: Column | int) -> Column:
    """Build a struct of an integer and the inclusive range to permute it within."""
    columns = {"value": value, "lowest": F.lit(lowest), "highest": F.lit(highest)}
    return F.struct(
        *(column.cast("long").alias(name) for name, column in columns.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(fields: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Permute an array of `bounded_field` values within their ranges. Each `tweak` selects an independent permutation."""
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    round_order = range(ROUNDS)[::-1] if inverse else range(ROUNDS)

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_field(seed: Column, field: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", secret, seed, index.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            offset = field["value"] - field["lowest"] + (-shift if inverse else shift)
            shifted = field["lowest"] + F.pmod(
                offset, field["highest"] - field["lowest"] + 1
            )
            return F.when(
                is_active(index),
                bounded_field(shifted, field["lowest"], field["highest"]),
            ).otherwise(field)

        inactive_half = F.transform(
            state,
            lambda field, index: F.when(is_active(index), -1).otherwise(field["value"]),
        )
        seed = F.sha2(
            F.concat_ws(
                "|",
                secret,
                tweak,
                round_number.cast("string"),
                inactive_half.cast("array<string>"),
            ),
            256,
        )
        return let(
            seed,
            lambda bound: F.transform(
                state, lambda field, index: shift_field(bound, field, index)
            ),
        )

    initial_state = fields.cast(
        "array<struct<value: long, lowest: long, highest: long>>"
    )
    return F.aggregate(F.lit(list(round_order)), initial_state, apply_round)
