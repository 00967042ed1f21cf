"""Deterministic numeric ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_ID_MODULUS = 10**18
_CHUNK_HEX = 10  # 40 hex digits of SHA-1 folded in four chunks of 10


def variant_id(card_id: Column | str, price_type: Column | str) -> Column:
    """SHA-1 of ``card_id|price_type`` read as an unsigned big-endian integer, modulo 10^18.

    The 160-bit digest overflows every integral Spark type, so the hex digest is folded
    ten hex digits at a time: ``acc = (acc * 16^10 + chunk) mod 10^18``. Every
    intermediate fits ``decimal(33, 0)``. The id depends only on the two keys, so it is
    stable across runs and inputs.
    """
    cid = F.col(card_id) if isinstance(card_id, str) else card_id
    ptype = F.col(price_type) if isinstance(price_type, str) else price_type
    digest = F.sha1(F.concat_ws("|", cid, ptype).cast("binary"))
    shift = F.lit(16**_CHUNK_HEX).cast("decimal(13,0)")
    modulus = F.lit(VARIANT_ID_MODULUS).cast("decimal(19,0)")
    acc = F.lit(0).cast("decimal(18,0)")
    for start in range(1, 41, _CHUNK_HEX):
        chunk = F.conv(F.substring(digest, start, _CHUNK_HEX), 16, 10).cast("decimal(13,0)")
        acc = F.pmod(acc * shift + chunk, modulus).cast("decimal(18,0)")
    return F.when(cid.isNotNull() & ptype.isNotNull(), acc.cast("long"))
