"""A bit map of hashed keys that is small enough to send to every task, however many keys there are.

It answers "surely absent" or "probably present" from the leading bits of a 64-bit hash. A crowded map
lets more keys through, so whatever passes it still needs an exact test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 32 MB.
FILTER_BITS = 28
_PAGE_BYTES = 4096  # what one group of Spark's bitmap functions covers


def leading_bits(keys: np.ndarray) -> np.ndarray:
    """The place of each hash in the bit map."""
    return keys >> np.uint64(64 - FILTER_BITS)


def build_filter(places: DataFrame) -> np.ndarray:
    """The bit map of the places in the only column of ``places``; each page is put together by Spark."""
    place = F.col(places.columns[0]) + 1
    pages = places.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in pages.toLocalIterator():
        at = (row["page"] - 1) * _PAGE_BYTES
        out[at : at + _PAGE_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_hold(bit_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which hashes may be in the bit map."""
    place = leading_bits(keys)
    return (bit_map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
