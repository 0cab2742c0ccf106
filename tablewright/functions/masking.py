"""Deterministic masking of ids and strings with a secret key, so no lookup table has to be stored or joined."""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column

_ROUND_PAIRS = 2
_LOW_HALF = 2**32 - 1
_HIGH_HALF_BUT_SIGN = 2**31 - 1
_SIGN_OF_HALF = 2**31


def mask_id(value: ColumnOrName, secret: str, namespace: str) -> Column:
    """Mask a 64-bit id with a permutation keyed by ``secret`` and ``namespace``. Nulls are preserved.

    The lower 63 bits pass through a Feistel network, which guarantees no collisions. The sign bit is
    flipped so that no id maps to itself and masked ids are distinguishable from real ones.
    """
    id_value = column(value).cast("long")
    high = F.shiftrightunsigned(id_value, 32)
    low = id_value.bitwiseAND(_LOW_HALF)

    def round_function(half: Column, round_label: str) -> Column:
        digest = _keyed_digest(
            half.cast("string"), secret, f"{namespace}/{round_label}"
        )
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

    for round_index in range(_ROUND_PAIRS):
        high = high.bitwiseXOR(
            round_function(low, f"high{round_index}").bitwiseAND(_HIGH_HALF_BUT_SIGN)
        )
        low = low.bitwiseXOR(round_function(high, f"low{round_index}"))
    return F.shiftleft(high.bitwiseXOR(_SIGN_OF_HALF), 32).bitwiseOR(low)


def mask_text(value: ColumnOrName, secret: str, namespace: str) -> Column:
    """Hash the exact text to 64 hex digits, keyed by ``secret`` and ``namespace``. Nulls are preserved."""
    return _keyed_digest(
        _keyed_digest(column(value), secret, f"{namespace}/inner"),
        secret,
        f"{namespace}/outer",
    )


def _keyed_digest(text: Column, secret: str, context: str) -> Column:
    key = hmac.digest(secret.encode(), context.encode(), "sha256")
    return F.sha2(F.concat(F.lit(key), text.cast("binary")), 256)
