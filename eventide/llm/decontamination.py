"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts become templates: names, numbers and numbers with a unit turn into typed
placeholders, everything else into lower-case words without punctuation.
Windows of eight template words are hashed at every position of items and
documents and joined, so any shared run of eight words is seen. An item below
eight words is one window of its own length. Each hit fixes how item and document
line up. The whole item is then compared word for word along that line, and what
stands in its placeholders must be consistent: one value of the item always
matches the same value of the document. Two values may become equal there.

Benchmarks are small; their windows are broadcast only after counting them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.common import broadcast_if_small, materialize

#: Template words in a window; a shorter item is a window as a whole.
WINDOW = 8
#: Words that must agree in line with an item; shorter items need this share of their words.
AGREEING_WORDS = 13
AGREEING_SHARE = 0.8
#: Words whose placeholders are counted together.
BLOCK = 512

_UNITS = ("kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|l|ml|litres?|liters?|"
          "hours?|hrs?|h|minutes?|min|seconds?|s|days?|weeks?|months?|years?|dollars?|euros?|cents?")
NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
QUANTITY = NUMBER + r" ?(?:[%€$£]|(?:" + _UNITS + r")(?!\p{L}))"
#: A capitalised word inside a sentence.
NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{L}*"
_SLOT = f"{NAME}|{QUANTITY}|{NUMBER}"
#: Placeholders are private-use characters, which texts do not hold.
_NAME, _QUANTITY, _NUMBER = "\ue000", "\ue001", "\ue002"


def template_words(text: Column) -> Column:
    """Words of the template of ``text``; null and texts without words give an empty array."""
    text = F.coalesce(text, F.lit(""))
    for pattern, placeholder in ((NAME, _NAME), (QUANTITY, _QUANTITY), (NUMBER, _NUMBER)):
        text = F.regexp_replace(text, pattern, f" {placeholder} ")
    words = F.split(F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\x{E000}-\x{E002}]+", " "))), " ")
    return F.filter(words, lambda w: w != "")


def slot_values(text: Column) -> Column:
    """What stands in the placeholders of ``template_words``, in the same order."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SLOT), F.lit(0))


def _windows(words: str, length: str) -> Column:
    """Hashes of all runs of ``length`` words, in the order of their first words."""
    last = F.size(words) - F.col(length)
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, F.col(length))))


def _is_slot(word: Column) -> Column:
    return word.isin(_NAME, _QUANTITY, _NUMBER)


def _slots(words: Column) -> Column:
    return F.size(F.filter(words, _is_slot))


def _slots_by_block(words: str) -> Column:
    """How many placeholders stand before each block of ``BLOCK`` words."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(words) / BLOCK).cast("int"))
    counts = F.transform(blocks, lambda b: _slots(F.slice(words, b * BLOCK + 1, F.lit(BLOCK))))
    return F.aggregate(counts, F.array(F.lit(0)), lambda acc, x: F.concat(
        acc, F.array(F.element_at(acc, -1) + x)))


def _slot_number(words: str, blocks: str, place: Column) -> Column:
    """How many placeholders stand before the word at ``place``: those before its block, and in it."""
    block = F.floor(place / BLOCK).cast("int")
    return F.get(blocks, block) + _slots(F.slice(words, block * BLOCK + 1, place % BLOCK))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id, text``) that hold an item (``item_id, text``) of the benchmark.

    Returns one row per document and item: ``doc_id, item_id, agreeing_words,
    item_words``. Null and empty texts never match. Items below eight words are
    found where all their words stand in a row, items without any words (numbers
    only) where their own values do. Rows with the same id are judged one by one
    and reported once; other columns are ignored.
    """
    items = materialize(
        benchmark.select("item_id", template_words(F.col("text")).alias("item"),
                         slot_values(F.col("text")).alias("item_slots"))
        .where(F.size("item") > 0).distinct()
        .withColumn("length", F.least(F.size("item"), F.lit(WINDOW))))
    index = items.select("item_id", F.posexplode(_windows("item", "length")).alias("at", "window"))
    lengths = [F.lit(row.length) for row in items.select("length").distinct().collect()]
    cut = (docs.select("doc_id", template_words(F.col("text")).alias("words"))
           .select("*", F.explode(F.array(*lengths).cast("array<int>")).alias("length")))
    found = (cut.select("doc_id", F.posexplode(_windows("words", "length")).alias("n", "window"))
             .join(broadcast_if_small(index), "window")
             .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("n") - F.col("at")).alias("shifts")))
    found = materialize(found)

    texts = docs.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi")
    texts = texts.select("doc_id", template_words(F.col("text")).alias("words"),
                         slot_values(F.col("text")).alias("doc_slots"))
    pairs = found.join(texts, "doc_id").join(broadcast_if_small(items), "item_id")
    pairs = (pairs.withColumn("item_blocks", F.when(F.size("item_slots") > 0, _slots_by_block("item")))
             .withColumn("blocks", F.when(F.size("item_slots") > 0, _slots_by_block("words")))
             .withColumn("worded", F.exists("item", lambda w: ~_is_slot(w))))

    def line(shift: Column) -> Column:
        """Where item and document agree along one line, and what fills the placeholders there."""
        places = F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.get(
            "item", i) == F.get("words", F.greatest(i + shift, F.lit(-1))))
        filled = F.transform(
            F.filter(places, lambda i: _is_slot(F.get("item", i))),
            lambda i: F.struct(F.lower(F.get("item_slots", _slot_number("item", "item_blocks", i))).alias("item"),
                               F.lower(F.get("doc_slots", _slot_number("words", "blocks", i + shift)))
                               .alias("doc")))
        return F.struct(F.size(places).alias("agreeing"), F.array_distinct(filled).alias("filled"))

    def consistent(filled: Column) -> Column:
        return ((F.size(F.array_distinct(filled["item"])) == F.size(filled))
                & (F.col("worded") | F.forall(filled, lambda v: v["item"] == v["doc"])))

    enough = F.least(F.lit(AGREEING_WORDS), F.ceil(F.size("item") * AGREEING_SHARE))
    lines = F.filter(F.transform("shifts", line),
                     lambda x: (x["agreeing"] >= enough) & consistent(x["filled"]))
    return (pairs.select("doc_id", "item_id", F.array_max(lines["agreeing"]).alias("agreeing"),
                         F.size("item").alias("words"))
            .where("agreeing IS NOT NULL").groupBy("doc_id", "item_id")
            .agg(F.max("agreeing").alias("agreeing_words"), F.max("words").alias("item_words")))
