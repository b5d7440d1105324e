"""Even shards that keep linked rows together, by balanced label propagation.

Rows with the same link key (for example equal texts) are neighbours. Linked
rows start spread evenly over the shards. In every round each group counts its
members per shard, and members elsewhere ask to move to the shard where most of
their neighbours are. Two rows that want each other's shard swap places; other
moves need room, which a shard has until linked rows alone fill its quota. A
group larger than a shard first fills one shard and then gathers in the next
one with room. Rows without neighbours fill what is left, so that all shards
end within one row of each other whatever the groups look like.

Everything is joins, aggregates and windows. Rows are numbered within hash
buckets plus bucket offsets, so neither a shard nor a group is ever sorted in
one task; only tables with one row per pair of shards are small by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.common import materialize

#: Hash buckets that a numbering is split into.
BUCKETS = 1024


def number_rows(df: DataFrame, within: list[str], unique: str, name: str,
                buckets: int = BUCKETS) -> DataFrame:
    """Add a gapless number from 0 within the columns ``within``; ``unique`` tells rows apart."""
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(unique), F.lit(buckets)))
    keys = [*within, "_bucket"]
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).count()
               .select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*keys).orderBy(unique)
    return (df.withColumn("_place", F.row_number().over(inside)).join(offsets, keys)
            .withColumn(name, F.col("_offset") + F.col("_place") - 1)
            .drop("_bucket", "_offset", "_place"))


def _quota(total: int, shards: int, shard: int) -> int:
    return total // shards + (shard < total % shards)


def _per_shard(values: list[int]):
    return F.array(*[F.lit(v).cast("long") for v in values])


def _moves(linked: DataFrame, quotas: list[int], held: list[int]) -> DataFrame:
    """Accepted moves of one round: ``(row, target)``."""
    room = [q - h for q, h in zip(quotas, held)]
    counts = linked.groupBy("link", "shard").count()
    # A full shard can still be reached by swapping, so room only breaks ties between shards.
    best = counts.groupBy("link").agg(F.max(F.struct(
        F.element_at(_per_shard([int(r > 0) for r in room]), F.col("shard") + 1).alias("open"),
        "count", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"))
    wishes = (linked.join(counts, ["link", "shard"]).join(best, "link")
              .where("best.shard != shard AND (best.count > count OR "
                     "(best.count = count AND best.tie > xxhash64(link, shard)))")
              .select("row", "shard", F.col("best.shard").alias("target")))
    wishes = materialize(wishes)
    flows = wishes.groupBy("shard", "target").count()
    back = flows.select(F.col("target").alias("shard"), F.col("shard").alias("target"),
                        F.col("count").alias("back"))
    earlier = Window.partitionBy("target").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)
    flows = (flows.join(back, ["shard", "target"], "left")
             .withColumn("swaps", F.least("count", F.coalesce("back", F.lit(0))))
             .withColumn("ahead", F.coalesce(F.sum(F.col("count") - F.col("swaps")).over(earlier),
                                             F.lit(0)))
             .select("shard", "target", "swaps", "ahead"))
    return (number_rows(wishes, ["shard", "target"], "row", "place").join(flows, ["shard", "target"])
            .where((F.col("place") < F.col("swaps"))
                   | (F.col("place") - F.col("swaps") + F.col("ahead")
                      < F.element_at(_per_shard(room), F.col("target") + 1)))
            .select("row", "target"))


def balanced_shards(df: DataFrame, link: str, shards: int = 24, rounds: int = 12) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 within the shard) to every row.

    Row counts of the shards differ by one at most. Rows with equal ``link``
    values stay together as far as the quotas allow; rows with a null ``link``
    have no neighbours. Repeated rows are separate rows, an empty table gives an
    empty result, and other columns of ``df`` pass through, except older ones named ``shard`` or ``slot``
    (names starting with ``_`` are reserved). ``rounds`` bounds how long placement is improved, never
    which rows are placed.
    """
    base = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    keys = base.select(F.col("_row").alias("row"), F.col(link).alias("link"))
    shared = keys.where("link IS NOT NULL").groupBy("link").count().where("count > 1").select("link")
    total = base.count()
    quotas = [_quota(total, shards, s) for s in range(shards)]
    linked = materialize(number_rows(keys.join(shared, "link"), [], "row", "place").select(
        "row", "link", F.pmod("place", F.lit(shards)).cast("int").alias("shard")))

    def held() -> list[int]:
        sizes = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
        return [sizes.get(s, 0) for s in range(shards)]

    filled = held()
    for _ in range(rounds if sum(filled) else 0):
        moves = materialize(_moves(linked, quotas, filled))
        if moves.isEmpty():
            break
        linked = materialize(linked.join(moves, "row", "left").select(
            "row", "link", F.coalesce("target", "shard").alias("shard")))
        filled = held()

    # Rows without neighbours take the free places, shard after shard.
    free = number_rows(keys.join(linked, "row", "left_anti"), [], "row", "place")
    upto, shard = 0, F.lit(shards - 1)
    ends = []
    for s in range(shards):
        upto += quotas[s] - filled[s]
        ends.append(upto)
    for s in reversed(range(shards)):
        shard = F.when(F.col("place") < ends[s], F.lit(s)).otherwise(shard)
    placed = linked.select("row", "shard").union(free.select("row", shard.alias("shard")))
    return (number_rows(materialize(placed), ["shard"], "row", "slot")
            .withColumnRenamed("row", "_row").join(base.drop("shard", "slot"), "_row").drop("_row"))


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into shards of equal row counts, equal texts together.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size``
    is the UTF-8 length plus 8 (8 for a null text), ``text_crc32`` the unsigned
    checksum of the text (0 for a null one). ``law`` says what holds for the
    shards: ``rows``, counts at most one apart; ``grown_shard`` is null under it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return balanced_shards(rows, "text_hash", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
