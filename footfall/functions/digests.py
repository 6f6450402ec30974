"""Keyed hashes for pseudonymizing values."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(key: bytes, value: ColumnOrName) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the value's bytes, or null for null input."""
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return digest(
        _OUTER_PAD, F.unhex(digest(_INNER_PAD, as_column(value).cast("binary")))
    )
