"""Prepare a document table for training: from raw documents to packed token sequences.

Each stage reads what the one before it kept, written as Parquet:

1. language: texts without a recognisable language go.
2. near_copies: of each group of near-duplicate documents the one with the smallest id stays.
3. repeats: passages that an earlier document holds are cut out.
4. benchmark: benchmark passages are cut out; mostly contaminated documents go.
5. packing: documents are tokenised and packed into training sequences.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, language, packing, set_join, substring_dedup
from ledgerflow.runtime import work_dir

#: Share of a document's words inside benchmark windows beyond which it is dropped whole.
MOST_CONTAMINATED = 0.5


def _with_text(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """``docs`` with the texts of ``changes`` (doc_id, text_hash, new_text); a text that became blank drops its row."""
    changes = changes.dropDuplicates(["doc_id", "text_hash"]).toDF("_changed_id", "_changed_hash", "_new_text")
    same = F.col("doc_id").eqNullSafe(F.col("_changed_id")) & (F.xxhash64("text") == F.col("_changed_hash"))
    joined = docs.join(changes, same, "left").where("_new_text is null or trim(_new_text) <> ''")
    size = F.when(F.col("_new_text").isNotNull(), F.char_length("_new_text").cast("long")).otherwise(F.col("n_chars"))
    return joined.withColumns({"text": F.coalesce("_new_text", "text"), "n_chars": size}).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language the labelled ones let recognise."""
    judged = language.identify(docs, language.learn(docs))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of equal rows one.

    A row goes only for its own text, also where its id occurs again with another
    one. Documents without an id come last in their group.
    """
    key = F.xxhash64("doc_id", "text")
    groups = set_join.similar_sets(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
    members = docs.select(key.alias("_key"), F.col("doc_id").alias("_id")).distinct().join(groups.distinct(), "_key").checkpoint()
    first = members.groupBy("component_id").agg(F.min_by("_key", F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_first"))
    gone = members.join(first, "component_id").where("_key <> _first").select("_key")
    repeated = docs.groupBy(key.alias("_key")).count().where("count > 1").select("_key")
    kept = docs.join(gone, key == gone["_key"], "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key == repeated["_key"], "left_anti")
    return once.union(kept.join(repeated, key == repeated["_key"], "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; what is left empty goes."""
    found = substring_dedup.remove_repeats(docs).where("n_removed > 0")
    return _with_text(docs, found.select("doc_id", "text_hash", F.col("kept").alias("new_text")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of them go."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("n_hit > 0")
    left = F.when(F.col("n_hit") > MOST_CONTAMINATED * F.col("n_words"), "").otherwise(F.col("kept"))
    return _with_text(docs, found.select("doc_id", "text_hash", left.alias("new_text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences."""
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeats", cut_repeats),
    ("benchmark", cut_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared work folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
