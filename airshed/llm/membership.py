"""A test of bounded size for keys that may be in a table.

Before a join that few rows of a large table survive, it keeps the others from
being shuffled.  It never turns a present key away; absent keys that it lets
through are for the join to drop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 4 MB, whatever the number of keys.
BITS = 1 << 25


def may_contain(table: DataFrame, key: str) -> Callable[[Column], Column]:
    """A predicate on 64-bit hashes that holds for every value of ``table``'s column ``key``, and for few others."""

    def place(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(BITS)) + 1  # bitmap buckets count from 1

    parts = (
        table.select(place(F.col(key)).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    bitmap = parts.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits")))).scalar()

    def held(hashed: Column) -> Column:
        bit = F.bitmap_bit_position(place(hashed))
        byte = F.substring(F.try_element_at(bitmap, F.bitmap_bucket_number(place(hashed))), F.floor(bit / 8).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        return F.coalesce(F.getbit(value, (bit % 8).cast("int")) == 1, F.lit(False))

    return held
