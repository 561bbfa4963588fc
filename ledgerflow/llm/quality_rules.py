"""Judge texts line by line: drop lines that are not prose, then reject texts that lose too much.

All rules are SQL functions, so they run inside Spark's own engine.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
#: Phrases of menus and page furniture; a line of up to 25 words with one of them is dropped.
BOILERPLATE = (
    "all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|click here|sign up|log in|subscribe to|enable javascript|read more|back to top|skip to content|share this"
)
#: What ends a sentence or clause, closing quotes and brackets included.
ENDED = "[.!?:;,…。！？：；，、।؟][\\p{Pe}\\p{Pf}\"'*_]*\\s*$"
#: Signs between the items of a menu or path.
SEPARATOR = "\\s[/>|·•»›→]\\s"
#: An open-ended line of up to so many words is a menu item if it stands in a run of so many such lines.
ITEM_WORDS, ITEM_RUN = 4, 3
#: A text is rejected when its dropped lines hold more than this share of its characters.
MOST_LOST = 0.4


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def is_prose(line: Column) -> Column:
    """Whether a line by itself passes the punctuation, navigation, shouting and boilerplate rules."""
    size = F.char_length(_without(line, SPACES))
    symbols = F.char_length(line) - F.char_length(_without(line, SYMBOLS))
    n_words = F.size(F.split(line, " "))
    furniture = (n_words <= 25) & F.lower(line).rlike(BOILERPLATE)
    shouted = (line == F.upper(line)) & (line != F.lower(line)) & (size > 20)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    path = (separators > 0) & (n_words <= (ITEM_WORDS + 1) * (separators + 1)) & ~line.rlike(ENDED)
    punctuated = 2 * F.regexp_count(line, F.lit("[\\p{P}\\p{S}]")) > size
    return (20 * symbols <= size) & ~shouted & ~furniture & line.rlike("\\p{L}") & ~punctuated & ~path


def is_item(line: Column) -> Column:
    """Whether a line is short and open-ended, as headings and the items of a menu are."""
    return (F.size(F.split(F.trim(line), " +")) <= ITEM_WORDS) & ~line.rlike(ENDED)


def _in_run(items: str, at: Column) -> Column:
    """Whether the true value at a place stands in a run of ``ITEM_RUN`` or more."""
    near = lambda step: F.coalesce(F.get(items, at + step), F.lit(False))
    runs = [reduce(and_, [near(first + k) for k in range(ITEM_RUN)]) for first in range(1 - ITEM_RUN, 1)]
    return reduce(or_, runs)


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add measures of each text and the verdict ``kept`` to doc_id.

    n_words counts runs of anything but ASCII white space and word_chars their
    characters; n_symbols counts ``#*$%&|<>``; n_dup_lines the lines with a word
    that equal an earlier line; n_repeat_words the words inside three-word runs
    that occur more than once. ``base_failed`` is true below 50 words or when over
    half of the words repeat. ``kept_share`` is the share of characters in lines
    that read as prose and are no items of a menu; ``cleaned`` has just these lines. A null text counts
    as empty and fails.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    filled = F.filter(lines, lambda x: F.char_length(_without(x, SPACES)) > 0)
    docs = docs.select(
        "doc_id",
        F.array_remove(F.split(whole, "[\\x20\\x09-\\x0D]+"), "").alias("words"),
        F.char_length(_without(whole, SPACES)).cast("long").alias("word_chars"),
        (F.char_length(whole) - F.char_length(_without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
        filled.alias("lines"),
    )
    runs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    docs = docs.withColumn("items", F.transform("lines", is_item))
    docs = docs.select(
        "*",
        F.slice(runs, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("runs"),
        F.filter("lines", lambda line, at: ~_in_run("items", at) & is_prose(line)).alias("prose"),
    )
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    docs = docs.withColumn("ranked", F.when(repeats, F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    before, after = (lambda k: F.get("ranked", k - 1)["run"]), (lambda k: F.get("ranked", k + 1)["run"])
    twice = F.filter("ranked", lambda item, k: item["run"].eqNullSafe(before(k)) | item["run"].eqNullSafe(after(k)))
    docs = docs.withColumn("places", F.sort_array(F.transform(twice, lambda item: item["at"])))
    # A run covers three words, fewer where the next one begins before its end.
    covered = F.transform("places", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - at, F.lit(3))))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    docs = docs.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words"),
        F.coalesce(F.char_length(F.array_join("prose", "")) / F.nullif(F.char_length(F.array_join("lines", "")), F.lit(0)), F.lit(0.0)).alias("kept_share"),
        F.array_join("prose", "\n").alias("cleaned"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("kept_share") >= 1 - MOST_LOST)).alias("kept"),
        "kept_share",
        "cleaned",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("cleaned")
