"""A filter of bounded size that spares rows a shuffle when they can't find a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per wanted key, and how many there are at least and at most: the bitmap is sent whole, in rows of 4 KB, 64 MB in all.
KEY_BITS = 32
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29


def flag_likely(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """``rows`` with a column ``likely``: false only if no row of ``wanted`` has the same key.

    About one other row in ``KEY_BITS`` is flagged too, and more once the bitmap has its full size; a join has the
    last word. ``wanted`` is counted first, so it should be a stored table.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (KEY_BITS * wanted.count()).bit_length()))
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    bitmap = wanted.select(F.pmod(F.xxhash64(wanted_key), F.lit(bits)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("likely_row"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("likely_bits"))
    place = F.bitmap_bit_position("likely_bit")
    byte = F.conv(F.hex(F.substring("likely_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # Bit k of a byte is set if the byte, k times halved, is odd.
    is_set = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    found = rows.withColumn("likely_bit", bit).withColumn("likely_row", F.bitmap_bucket_number("likely_bit"))
    found = found.join(F.broadcast(bitmap), "likely_row", "left")
    return found.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("likely"))
