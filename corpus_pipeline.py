"""Prepare a text corpus for training: from raw documents to token pieces, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame. All but the last
return the columns they were given. ``run`` writes every stage's result as Parquet
under the shared checkpoint folder and reads it back for the next one, so a stage
that fails never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import contaminated_documents
from eventide.llm.language import UNKNOWN, identify_language, train_language_model
from eventide.llm.minhash_dedup import near_duplicates
from eventide.llm.piece_lattice import encode_pieces, load_vocabulary
from eventide.llm.secret_scan import find_secrets
from eventide.session import output_root

#: Share of a document's words that must be in one language.
LANGUAGE_SHARE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` beside one column with all others, which no operator's columns can clash with."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c)
                           for c in columns])


def language_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; ``lang`` becomes what was found."""
    model = train_language_model(docs)
    judged = identify_language(_packed(docs), model, keep_text=True).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SHARE))
    judged = judged.withColumn("others", F.col("others").withField("lang", F.col("lang_pred")))
    return _unpacked(judged, docs.columns)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id.

    Texts are told apart by a hash, so different texts under one id are judged each
    on its own. Rows without an id or a text all stay.
    """
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("key"), F.struct("*").alias("row"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("key"), "class_id").distinct()
    kept = (rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(groups, "key")
            .groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.*"))
    return (rows.join(kept, ["doc_id", "key"], "left_semi").dropDuplicates(["doc_id", "key"])
            .select("row.*").union(docs.where("doc_id IS NULL OR text IS NULL")))


def benchmark_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text contains items of the ``benchmark`` table."""
    found = contaminated_documents(docs.select(F.xxhash64("text").alias("doc_id"), "text"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = found.select(F.col("doc_id").alias("key")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["key"], "left_anti")


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts by their kind; every document stays."""
    clean = _unpacked(find_secrets(_packed(docs), redact=True), docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def piece_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode texts: ``doc_id, lang, source, ids, score, alternatives``."""
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), load_vocabulary()).drop("text")


STAGES = [
    ("language", language_filter),
    ("near_duplicates", near_duplicate_filter),
    ("benchmark", benchmark_filter),
    ("secrets", secret_redaction),
    ("pieces", piece_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    root = output_root(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
