"""Turn texts into fill-in-the-middle examples: prefix, middle and suffix, reordered around markers.

A text is counted in units, and a hash of its id chooses two of the places
between them. One pattern made for the row, with counted possessive groups for
the units of the prefix and of the middle, then captures all three parts in a
single match without ever stepping back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What texts are counted and cut in: runs of ASCII letters, and every other character by itself.
UNIT = "[A-Za-z]++|[^A-Za-z]"
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Order of the parts (1 prefix, 2 middle, 3 suffix) by form.
ORDERS = {"psm": (1, 3, 2), "spm": (3, 1, 2)}


def _marked(markers: tuple[str, str, str]) -> dict[int, str]:
    prefix, suffix, middle = markers
    return {1: prefix, 2: middle, 3: suffix}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    mark, text = _marked(markers), output
    for name, order in ORDERS.items():
        pattern = "(?s)\\A" + "".join(f"\\Q{mark[part]}\\E(.*)" for part in order) + "\\z"
        back = "".join(f"${order.index(part) + 1}" for part in (1, 2, 3))
        text = F.when(form == name, F.regexp_replace(output, pattern, back)).otherwise(text)
    return text


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """An example for each row: ``percent`` of the texts are cut, ``suffix_first`` percent of those start with the suffix.

    Returns doc_id, n (units of the text), form (``psm``, ``spm`` or ``plain``),
    prefix_chars, middle_chars (NULL if plain) and ``output``. Texts that hold a
    marker stay plain, so ``restore`` always finds the parts again; so do null
    and empty texts, whose output is empty. Rows with the same id are cut by the
    same numbers, each in its own text; a null id counts as an empty one. Other
    columns are left out.
    """
    mark = _marked(markers)
    h1, h2, h3, h4 = _draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    held = F.greatest(*[F.contains(text, F.lit(m)) for m in markers])
    form = F.when((text == "") | held | (h3 % 100 >= percent), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    counted = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
    places = F.col("n") + 1
    a, b = F.least(F.col("h1") % places, F.col("h2") % places), F.greatest(F.col("h1") % places, F.col("h2") % places)
    pattern = F.format_string(f"(?s)\\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\\z", a, b - a)
    output = F.col("text")
    for name, order in ORDERS.items():
        parts = "".join(mark[part].replace("\\", "\\\\").replace("$", "\\$") + f"${part}" for part in order)
        output = F.when(F.col("form") == name, F.regexp_replace("text", pattern, F.lit(parts))).otherwise(output)
    made = counted.select("doc_id", "n", "form", output.alias("output"))

    def after(marker: str) -> Column:
        return F.locate(marker, F.col("output")) + len(marker)

    prefix_end = F.when(F.col("form") == "psm", F.locate(mark[3], F.col("output"))).otherwise(F.locate(mark[2], F.col("output")))
    cut = F.col("form") != "plain"
    return made.select(
        "doc_id",
        "n",
        "form",
        F.when(cut, prefix_end - after(mark[1])).cast("long").alias("prefix_chars"),
        F.when(cut, F.length("output") + 1 - after(mark[2])).cast("long").alias("middle_chars"),
        "output",
    )


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example made from each document, as digests of its text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
