"""Judge URLs by host rules and, where no rule fits, by boosted trees on lexical features.

The trees learn from the URLs that rules decide. Features are the lengths and
depth of host and path, shares of digits and hyphens, character entropy, the
number of parameters, and how often training URLs with the same suffix are blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host with a path prefix, and the verdict for it and its subdomains. The longest rule that fits wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Different URLs the trees learn from at most, half of them for each verdict, chosen by a hash of the URL.
SAMPLE = 20_000


def parts_of(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a url without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _share(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.array_remove(F.split(text, ""), ""))
    return F.when(size > 0, -F.aggregate(letters, F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c)))).otherwise(0.0)


FEATURES = {
    "host_length": lambda u, h, p: F.length(h),
    "path_length": lambda u, h, p: F.length(p),
    "host_depth": lambda u, h, p: F.size(F.split(h, r"\.")),
    "path_depth": lambda u, h, p: F.size(F.split(p, "/")),
    "digits": lambda u, h, p: _share(u, "0123456789"),
    "hyphens": lambda u, h, p: _share(h, "-"),
    "entropy": lambda u, h, p: _entropy(h),
    "parameters": lambda u, h, p: F.regexp_count(u, F.lit("[?&][^=&#]+=")),
}


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, sample: int = SAMPLE) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to each page's id.

    A url may be null or malformed: its host and path are then empty and the
    trees judge it by that. If the rules decide no URL, or all alike, there is
    nothing to learn, and the rest gets their one verdict, or ``allow``.
    """
    host, path = parts_of(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    url = F.coalesce("url", F.lit(""))
    described = ruled.select(
        "page_id", "host", "path", "rule", by_rule.alias("decided"), F.xxhash64("url").alias("order"),
        F.substring_index("host", ".", -1).alias("suffix"),
        *[make(url, F.col("host"), F.col("path")).cast("double").alias(name) for name, make in FEATURES.items()],
    )
    labelled = described.where("decided is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    labelled = labelled.select("order", "suffix", "label", *FEATURES).dropDuplicates(["order"])
    allowed, blocked = (labelled.where(F.col("label") == label).orderBy("order").limit(sample // 2) for label in (0.0, 1.0))
    labelled = allowed.union(blocked).checkpoint()
    labels = [row.label for row in labelled.select("label").distinct().collect()]
    if len(labels) < 2:
        other = F.lit("block" if labels == [1.0] else "allow")
        return described.select("page_id", "host", "path", "rule", F.coalesce("decided", other).alias("verdict"))

    rates = labelled.groupBy("suffix").agg((F.sum("label") / (F.count("*") + 1)).alias("suffix_rate"))

    def with_features(frame: DataFrame) -> DataFrame:
        """The blocked share among the sampled URLs of a suffix has one row per sampled URL at most."""
        frame = frame.join(F.broadcast(rates), "suffix", "left").fillna(0.0, ["suffix_rate"])
        return VectorAssembler(inputCols=[*FEATURES, "suffix_rate"], outputCol="features").transform(frame)

    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(with_features(labelled).select("features", "label"))
    judged = model.transform(with_features(described))
    risk = vector_to_array("probability")[1]
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("decided", F.when(risk > 0.5, "block").otherwise("allow")).alias("verdict"), risk.alias("risk")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
