"""Where keyed records belong in a partitioned log: the usual placement by the key's murmur2 hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEED, _FACTOR, _WORD = 0x9747B28C, 0x5BD1E995, 0xFFFFFFFF


def murmur2(key: str | Column) -> Column:
    """The 32-bit murmur2 hash of a binary key, as a number from 0 to 2^32 - 1; null stays null."""
    key = F.col(key) if isinstance(key, str) else key
    digits, size = F.hex(key), F.octet_length(key)

    def number(start: Column, count: int) -> Column:
        """``count`` bytes from ``start``, the first one lowest."""
        parts = [F.substring(digits, (start + i) * 2 + 1, F.lit(2)) for i in reversed(range(count))]
        return F.conv(F.concat(*parts), 16, 10).cast("long")

    def spread(value: Column) -> Column:
        return (value * F.lit(_FACTOR)).bitwiseAND(F.lit(_WORD))

    def add(found: Column, nth: Column) -> Column:
        word = spread(number(nth * 4, 4))
        return spread(found).bitwiseXOR(spread(word.bitwiseXOR(F.shiftright(word, 24))))

    words = F.when(size >= 4, F.sequence(F.lit(0), F.floor(size / 4).cast("int") - 1)).otherwise(
        F.array().cast("array<int>"))
    found = F.aggregate(words, F.lit(_SEED).bitwiseXOR(size.cast("long")), add)
    rest = size - size % 4
    tail = F.when(size % 4 == 1, number(rest, 1)).when(size % 4 == 2, number(rest, 2)).when(
        size % 4 == 3, number(rest, 3))
    found = F.coalesce(spread(found.bitwiseXOR(tail)), found)
    found = spread(found.bitwiseXOR(F.shiftright(found, 13)))
    return found.bitwiseXOR(F.shiftright(found, 15))


def key_partition(key: str | Column, partitions: int) -> Column:
    """The partition, from 0, of records with this key; records without a key go to partition 0."""
    return F.coalesce(murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions, F.lit(0)).cast("int")
