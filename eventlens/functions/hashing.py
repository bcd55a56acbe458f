"""Positions of ids in a fixed-size visitor bitmap."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The default bitmap: 2^29 bits (64 MiB), addressed by a polynomial hash with multiplier 61.
BITMAP_BITS = 1 << 29
BITMAP_SEED = 61

_MAX_DIGITS = len(str(2**63))
_MAX_BITS = 1 << 48


def bitmap_position(
    column: str, bits: int = BITMAP_BITS, seed: int = BITMAP_SEED
) -> Column:
    """The bit of an id: the character codes of its decimal text as a polynomial in ``seed``, modulo ``bits``.

    The polynomial is spelled out by decimal place, with its powers already reduced. That cannot
    overflow, and it is plain integer arithmetic in generated code, where a fold over the text is not.
    """
    if not 0 < bits <= _MAX_BITS:
        raise ValueError(f"bits must lie between 1 and {_MAX_BITS}, got {bits}")
    powers = [pow(seed, place, bits) for place in range(_MAX_DIGITS + 1)]
    digits = " + ".join(
        f"`{column}` div {10**place} % 10 * {powers[place]}"
        for place in range(_MAX_DIGITS)
    )
    # The rest depends only on the text's length: the code of '0' under each digit, and that of a minus sign.
    zeros = [ord("0") * sum(powers[:length]) for length in range(_MAX_DIGITS + 1)]
    signed = [0] + [
        total + ord("-") * power for total, power in zip(zeros, powers, strict=True)
    ]
    rest = f"if(`{column}` < 0, array{tuple(signed)}, array{tuple(zeros)})[length(string(`{column}`))]"
    return expr(f"(abs({digits}) + {rest}) % {bits}")
