"""Link documents whose sets of word n-grams are similar, by an exact set-similarity join.

Equal texts are joined first. Of the other documents only those stay whose
n-grams mostly occur elsewhere too; the rarest of these (the *prefix*) must hold
one in common for any similar pair, so each document meets only the documents
that share such an n-gram. Those are gathered around a *pivot*, the smallest
document among them. There, index lists are skipped by the position that size
allows, and a set's overlaps with all others are derived from the overlaps
already known of a similar set and the few n-grams in which the two differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import census
from ledgerflow.llm.components import components
from ledgerflow.llm.words import SPACED_LOWER, grams_of, slices, texts_of, words_of
from ledgerflow.llm.worker import free

#: Sets compared within one task; larger groups are compared block by block.
BLOCK = 1000
#: Sets of a larger group that each of its blocks is compared with.
GUIDES = 8


def _sets(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, as text rows and codes ordered by row, then code."""
    free()
    rows, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, part in slices(texts_of(table["text"])):
        words = words_of(part, SPACED_LOWER)
        at, gram = grams_of(words.row, words.code, n)
        rows.append(words.row[at] + first)
        codes.append(gram)
        sizes = np.bincount(words.row, minlength=len(part.bounds) - 1)
        for size in range(1, n):  # short texts: the whole sequence
            few = np.flatnonzero(sizes[words.row] == size)
            at, gram = grams_of(words.row[few], words.code[few], size)
            rows.append(words.row[few][at] + first)
            codes.append(gram)
    row, code = np.concatenate(rows), np.concatenate(codes)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])] if len(row) else np.zeros(0, bool)
    return row[new], code[new]


def similar(group: list[tuple[int, int, np.ndarray]], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect every similar pair of ``(id, set size, n-grams that others have too)``.

    Returns a spanning forest of the similarity graph. With ``sides``, only sets
    of different sides are compared.
    """
    order = sorted(range(len(group)), key=lambda i: (group[i][1], group[i][0]))
    ids = [group[i][0] for i in order]
    size = np.array([group[i][1] for i in order])
    side = sides[order] if sides is not None else None
    count = np.array([len(group[i][2]) for i in order])
    grams, inverse = np.unique(np.concatenate([group[i][2] for i in order]), return_inverse=True)
    bounds = np.r_[0, np.cumsum(count)]
    own = np.repeat(np.arange(len(ids)), count)
    by_gram = np.argsort(inverse, kind="stable")
    holders, lists = own[by_gram], np.r_[0, np.cumsum(np.bincount(inverse, minlength=len(grams)))]

    def holding(wanted: np.ndarray) -> np.ndarray:
        """How many of the wanted n-grams each set has."""
        length = lists[wanted + 1] - lists[wanted]
        skip = np.repeat(lists[wanted] - np.r_[0, np.cumsum(length)[:-1]], length)
        return np.bincount(holders[np.arange(length.sum()) + skip], minlength=len(ids))

    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links, pivots = [], []
    first_fit = np.searchsorted(size, -(-size * percent // 100))
    for i in range(len(ids)):
        mine = inverse[bounds[i] : bounds[i + 1]]
        near = max(pivots, key=lambda p: p[1][i], default=None)
        if near is not None and 2 * near[1][i] >= len(mine) and 2 * near[1][i] >= len(near[0]):
            overlap = near[1] + holding(np.setdiff1d(mine, near[0], True)) - holding(np.setdiff1d(near[0], mine, True))
        else:
            overlap = holding(mine)
            pivots = [*pivots[-7:], (mine, overlap)]
        part = slice(first_fit[i], i)
        alike = 100 * overlap[part] >= percent * (size[part] + size[i] - overlap[part])
        if side is not None:
            alike &= side[part] != side[i]
        for j in (np.flatnonzero(alike) + first_fit[i]).tolist():
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                links.append((ids[i], ids[j]))
    return links


def _distinct(table: pa.Table) -> pa.Table:
    """One row for each text, with its smallest document id."""
    found = table.group_by(["text", "h1", "h2"]).aggregate([("doc_id", "min")])
    return found.rename_columns({"doc_id_min": "doc_id"}).select(["doc_id", "text", "h1", "h2"])


def _rare_grams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each distinct text its hashes, smallest id, set size and, if it may have partners, n-grams and prefix."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(n), "text").alias("h2"))

    def drop_copies(batches):
        for batch in batches:
            yield from _distinct(pa.table(batch)).to_batches()

    texts, shape = census.deal(keyed.where("text is not null").mapInArrow(drop_copies, keyed.schema), ("text",))
    buckets = texts.groupBy("bucket")

    def count(table: pa.Table) -> pa.Table:
        """In how many distinct texts each n-gram occurs."""
        codes = np.sort(census.shorten(_sets(_distinct(table), n)[1], shape.bits))
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)
        found = np.diff(np.r_[starts, len(codes)]).astype(np.uint32)
        return census.question(table["bucket"][0].as_py(), codes[starts], found, shape, short=True)

    def choose(table: pa.Table, counts: pa.Table) -> pa.Table:
        table = _distinct(table)
        row, code = _sets(table, n)
        found = census.joined(counts.sort_by("shard")["values"], np.uint32)
        short = census.shorten(code, shape.bits)
        found = found[np.searchsorted(np.unique(short), short)] if len(short) else found
        size = np.bincount(row, minlength=len(table))
        row, code, found = row[found > 1], code[found > 1], found[found > 1]
        prefix = np.bincount(row, minlength=len(table)) + (-size * percent) // 100 + 1
        order = np.lexsort((code, found, row))
        row, code = row[order], code[order].view(np.int64)
        bounds = np.searchsorted(row, np.arange(len(table) + 1)).tolist()
        ids = table["doc_id"].to_pylist()
        keep = [(size[i] > 0 and prefix[i] > 0 and ids[i] is not None) for i in range(len(table))]
        return pa.table(
            {
                "h1": table["h1"],
                "h2": table["h2"],
                "first_id": table["doc_id"],
                "n_shingles": size,
                "grams": pa.array([code[bounds[i] : bounds[i + 1]].tobytes() if k else None for i, k in enumerate(keep)], pa.binary()),
                "prefix": pa.array([code[bounds[i] : bounds[i] + prefix[i]] if k else None for i, k in enumerate(keep)], pa.list_(pa.int64())),
            }
        )

    counts = census.answers(buckets.applyInArrow(count, census.QUESTION), shape, "add", "u4", short=True)
    return buckets.cogroup(counts.groupBy("bucket")).applyInArrow(
        choose, "h1 long, h2 long, first_id long, n_shingles long, grams binary, prefix array<long>"
    )


def _groups(table: pa.Table, *keys: str):
    """The rows of each combination of the ``keys``, with these."""
    table = table.sort_by([(key, "ascending") for key in keys])
    values = np.stack([table[key].to_numpy() for key in keys])
    ends = np.r_[np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1, len(table)].tolist()
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        yield values[:, start].tolist(), table.slice(start, end - start)


def _members(part: pa.Table) -> list[tuple[int, int, np.ndarray]]:
    grams = [np.frombuffer(g, np.int64) for g in part["grams"].to_pylist()]
    return list(zip(part["first_id"].to_pylist(), part["n_shingles"].to_pylist(), grams, strict=True))


def _guides_met(ids: list[int], links: list[tuple[int, int]], guides: dict[int, int]) -> list[int]:
    """For each id the guides, as bits, that the links lead to."""
    near = {i: [] for i in ids}
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    met = dict.fromkeys(ids, 0)
    for guide, bit in guides.items():
        todo = [guide]
        while todo:
            if not met[i := todo.pop()] & bit:
                met[i] |= bit
                todo += near[i]
    return [met[i] for i in ids]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar pairs of ``sets`` (first_id, n_shingles, grams, prefix).

    A group of more than ``BLOCK`` sets is first compared within its blocks, each
    joined by the same few *guides*. Sets linked to one guide are connected, so
    across blocks only the sets that are not need to meet all others.
    """
    entries = sets.select("first_id", F.explode("prefix").alias("gram"))
    pivots = entries.groupBy("gram").agg(F.min("first_id").alias("pivot"), F.max("first_id").alias("other")).where("pivot < other")
    members = entries.join(pivots, "gram").select("pivot", "first_id").distinct().checkpoint()
    sizes = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    code, contents = F.xxhash64("first_id"), sets.select("first_id", "n_shingles", "grams")
    dealt = members.join(sizes, "pivot")
    guide = F.pow(F.lit(2), F.pmod(F.xxhash64("first_id", F.lit(1)), F.lit(GUIDES))).cast("int")
    guides = dealt.where("blocks > 1").groupBy("pivot", "blocks", guide.alias("guide")).agg(F.min_by("first_id", code).alias("first_id"))
    guides = guides.select("pivot", "first_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "guide", F.lit(True).alias("parted"))
    blocks = dealt.select("pivot", "first_id", F.pmod(code, "blocks").cast("int").alias("block"), F.lit(0).alias("guide"), (F.col("blocks") > 1).alias("parted"))

    def in_lots(rows: DataFrame, n_rows: int, *keys: str):
        """Groups of whole blocks, with about ``BLOCK`` rows each."""
        return rows.join(contents, "first_id").withColumn("lot", F.pmod(F.xxhash64(*keys), F.lit(n_rows // BLOCK + 1))).groupBy("lot")

    def compare_within(table: pa.Table) -> pa.Table:
        """Links within blocks; for each set of a parted group also a row with its pivot and the guides it is linked to."""
        a, b, pivots, met = [], [], [], []
        for (pivot, _), part in _groups(table, "pivot", "block"):
            ids = part["first_id"].to_numpy()
            guide = part["guide"].to_numpy()
            bits = dict(zip(ids[guide > 0].tolist(), guide[guide > 0].tolist(), strict=True))
            own, guests = part.filter(guide == 0), part.filter((guide > 0) & ~np.isin(ids, ids[guide == 0]))
            ids = own["first_id"].to_pylist()
            links = similar(_members(own) + _members(guests), percent)
            a += [x for x, _ in links]
            b += [y for _, y in links]
            pivots += [None] * len(links)
            met += [None] * len(links)
            if part["parted"][0].as_py():
                a += ids
                b += [None] * len(ids)
                pivots += [pivot] * len(ids)
                met += _guides_met(ids + guests["first_id"].to_pylist(), links, bits)[: len(ids)]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "pivot": pa.array(pivots, pa.int64()), "met": pa.array(met, pa.int32())})

    within = in_lots(blocks.union(guides), members.count(), "pivot", "block").applyInArrow(compare_within, "a long, b long, pivot long, met int").checkpoint()
    links, parted = within.where("pivot is null").select("a", "b"), within.where("pivot is not null").select("pivot", F.col("a").alias("first_id"), "met")

    # The hub of a group: the guides connected with the one that most sets are linked to.
    kinds = parted.groupBy("pivot", "met").agg(F.count("*").alias("n"))
    widen = lambda hub, met: F.when(hub.bitwiseAND(met) != 0, hub.bitwiseOR(met)).otherwise(hub)
    hubs = kinds.groupBy("pivot").agg(F.max_by("met", F.when(F.col("met") > 0, F.col("n")).otherwise(0)).alias("most"), F.collect_list("met").alias("all"))
    hub = F.aggregate(F.sequence(F.lit(1), F.lit(GUIDES)), F.col("most"), lambda hub, _: F.aggregate("all", hub, widen))
    hubs = hubs.select("pivot", hub.alias("hub"))
    linked = F.col("met").bitwiseAND(F.col("hub")) != 0
    n_apart, n_linked = F.sum(F.when(linked, 0).otherwise(F.col("n"))), F.sum(F.when(linked, F.col("n")).otherwise(0))
    counts = kinds.join(hubs, "pivot").groupBy("pivot", "hub").agg(n_apart.alias("n_apart"), n_linked.alias("n_linked")).where("n_apart > 0")
    counts = counts.withColumns({"apart": F.ceil(F.col("n_apart") / BLOCK).cast("int"), "joined": F.ceil(F.col("n_linked") / BLOCK).cast("int")}).checkpoint()
    copies = counts.agg(F.sum(F.expr("n_apart * (apart + joined) + n_linked * apart"))).first()[0]
    if not copies:
        return links

    # Blocks of sets apart from the hub come first; they meet each other and the blocks of linked sets.
    block = F.when(linked, F.col("apart") + F.pmod(code, F.greatest("joined", F.lit(1)))).otherwise(F.pmod(code, "apart")).cast("int")
    others = F.sequence(F.lit(0), F.when(linked, F.col("apart")).otherwise(F.col("apart") + F.col("joined")) - 1)
    pairs = parted.join(counts, "pivot").select("pivot", "first_id", block.alias("block"), F.explode(others).alias("other"))
    pairs = pairs.select("pivot", "first_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare_across(table: pa.Table) -> pa.Table:
        found = []
        for (_, i, j), part in _groups(table, "pivot", "i", "j"):
            found += similar(_members(part), percent, part["block"].to_numpy() if i != j else None)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links.union(in_lots(pairs, copies, "pivot", "i", "j").applyInArrow(compare_across, "a long, b long"))


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of lower-cased ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for each row of ``docs`` its doc_id, n_shingles and component_id, the
    smallest id that links lead to, itself included. A text of fewer than ``n``
    words is one shingle; a null, empty or blank text has none and no links.
    Rows without an id are linked with nothing and have no component.
    """
    texts = _rare_grams(docs, n, percent).checkpoint()
    links = _links(texts.where("grams is not null"), percent)
    found = components(links).withColumnRenamed("node", "first_id")
    texts = texts.select("h1", "h2", "first_id", "n_shingles").join(found, "first_id", "left")
    texts = texts.select("h1", "h2", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(n), "text").alias("h2"))
    linked = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
    return keyed.join(texts, ["h1", "h2"], "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), linked.alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the size of its shingle set and the group of near copies it belongs to."""
    return similar_sets(spark.read.parquet(f"{data_dir}/documents.parquet"))
