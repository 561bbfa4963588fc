"""Compress vectors to one byte per part, with codebooks learned by Lloyd's rounds on resident members.

Vectors are cut into parts, and every part belongs to the nearest entry of its
position's codebook. Parts live with their owner, a task that holds the members
of one (position, entry, salt). In each round the owners update the entries from
the members they hold, and only parts whose nearest entry has changed move to
another owner. At the end the entries of each vector's parts return to its *home*,
a few thousand neighbouring rows, and are put together there.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a home, as a power of two, and about how many members an owner holds.
HOME_BITS, OWNED = 13, 500_000
#: Parts compared with a codebook in one go.
COMPARED = 1 << 14
#: Components times 256 stay below this, so that squared distances are exact.
LARGEST = 1 << 28
#: Members of one owner from one home: their rows there, and their components as 32-bit integers.
BLOCK = "position int, entry int, home long, rows binary, parts binary"


class Codes(NamedTuple):
    """``rows``: id, label, code (a byte per part), error. ``codebooks``: integers by part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part, the first one of equals, and its squared distance."""
    entry, least = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), COMPARED):
        some = parts[at : at + COMPARED].astype(np.int64)
        distance = np.zeros((len(some), len(codebook)), np.int64)
        for values, entries in zip(some.T, codebook.T, strict=True):
            distance += (values[:, None] - entries) ** 2
        entry[at : at + COMPARED] = distance.argmin(1)
        least[at : at + COMPARED] = distance.min(1)
    return entry, least


class _Members(NamedTuple):
    position: np.ndarray
    entry: np.ndarray
    home: np.ndarray
    row: np.ndarray
    part: np.ndarray


def _members(batch: pa.RecordBatch, width: int) -> _Members:
    rows = batch["rows"].to_pylist()
    of = np.repeat(np.arange(len(rows)), [len(r) // 2 for r in rows])
    position, entry, home = (batch[name].to_numpy()[of] for name in ("position", "entry", "home"))
    part = np.frombuffer(b"".join(batch["parts"].to_pylist()), "<i4").reshape(-1, width)
    return _Members(position, entry, home, np.frombuffer(b"".join(rows), "<u2"), part)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in np.split(values, starts[1:])] if len(starts) else [], pa.binary())


def _blocks(m: _Members) -> dict:
    order = np.lexsort((m.row, m.home, m.entry, m.position))
    m = _Members(*(values[order] for values in m))
    starts = _starts(m.position, m.entry, m.home)
    return {
        "position": pa.array(m.position[starts], pa.int32()),
        "entry": pa.array(m.entry[starts], pa.int32()),
        "home": pa.array(m.home[starts], pa.int64()),
        "rows": _cut(m.row.astype("<u2"), starts),
        "parts": _cut(m.part.astype("<i4"), starts),
    }


def _judged(m: _Members, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each member's codebook, and its squared distance."""
    entry, least = np.zeros(len(m.row), np.int64), np.zeros(len(m.row), np.int64)
    for position in np.unique(m.position):
        here = m.position == position
        entry[here], least[here] = nearest(m.part[here], codebooks[position])
    return entry, least


def _integers(vectors: pa.Array, length: int) -> np.ndarray:
    """Components times 256, rounded down; one row per vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * 256)
    if len(values) != len(vectors) * length or (np.diff(vectors.offsets.to_numpy()) != length).any():
        raise ValueError(f"all vectors must have {length} components, as the one with the smallest id has")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST // 256}")
    return values.astype(np.int32).reshape(-1, length)


def _settled(blocks: DataFrame, salts: int) -> DataFrame:
    """Bring blocks to their owners; an entry with very many members has several, one per salt."""
    return blocks.repartition("position", "entry", F.pmod("home", F.lit(salts)))


def _migrated(members: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """Members by their nearest entry now. Only those whose entry has changed are shuffled."""
    width = codebooks.shape[2]

    def judge(moving: bool):
        def pick(batches):
            for batch in batches:
                m = _members(batch, width)
                entry = _judged(m, codebooks)[0]
                here = (entry != m.entry) == moving
                yield pa.RecordBatch.from_pydict(_blocks(_Members(*(v[here] for v in m._replace(entry=entry)))))

        return members.mapInArrow(pick, BLOCK)

    return judge(False).union(_settled(judge(True), salts)).checkpoint()


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    width = codebooks.shape[2]

    def add_up(batches):
        for batch in batches:
            m = _members(batch, width)
            order = np.lexsort((m.entry, m.position))
            position, entry = m.position[order], m.entry[order]
            starts = _starts(position, entry)
            sums = np.add.reduceat(m.part[order], starts, dtype=np.int64) if len(starts) else np.zeros((0, width), np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "position": pa.array(np.repeat(position[starts], width), pa.int32()),
                    "entry": pa.array(np.repeat(entry[starts], width), pa.int32()),
                    "component": pa.array(np.tile(np.arange(width), len(starts)), pa.int32()),
                    "n": pa.array(np.repeat(np.diff(np.r_[starts, len(entry)]), width), pa.int64()),
                    "total": pa.array(sums.ravel(), pa.int64()),
                }
            )

    sums = members.mapInArrow(add_up, "position int, entry int, component int, n long, total long")
    means = codebooks.copy()
    for r in sums.groupBy("position", "entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        means[r["position"], r["entry"], r["component"]] = r["total"] // r["n"]
    return means


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2
) -> Codes:
    """Product quantisation of all vectors, in integers of 1/256.

    The codebooks start as the parts of the ``entries`` (at most 256) rows with
    the smallest ids. Rows are dropped whose vector is null, empty or has null or
    non-finite components; all others must have the same length, a multiple of
    ``parts``. Repeated rows and ids each give a row of their own; null ids come
    last, and null labels stay. ``error`` is the squared distance between a vector
    and its code.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(vector_col) > 0) & finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    schema = f"id {kept.schema['id'].dataType.simpleString()}, label {kept.schema['label'].dataType.simpleString()}"
    if not len(first):
        return Codes(vectors.sparkSession.createDataFrame([], f"{schema}, code binary, error long"), np.zeros((parts, 0, 0), np.int64))
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    codebooks = _integers(first, length).reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)

    def assign(batches):
        for batch in batches:
            part = _integers(batch["vector"], length).reshape(-1, width)
            row = batch["row"].to_numpy()
            home, at = row >> HOME_BITS, row & ((1 << HOME_BITS) - 1)
            m = _Members(np.tile(np.arange(parts), len(row)), None, np.repeat(home, parts), np.repeat(at, parts), part)
            made = _blocks(m._replace(entry=_judged(m, codebooks)[0]))
            size = len(made["home"])
            names = pa.StructArray.from_arrays([batch["id"], batch["label"]], ["id", "label"])
            yield pa.RecordBatch.from_pydict(made | {"names": pa.nulls(size, pa.list_(names.type))})
            starts = _starts(home)
            none = pa.nulls(len(starts), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "position": none,
                    "entry": none,
                    "home": pa.array(home[starts], pa.int64()),
                    "rows": _cut(at.astype("<u2"), starts),
                    "parts": pa.nulls(len(starts), pa.binary()),
                    "names": pa.ListArray.from_arrays(pa.array(np.r_[starts, len(home)], pa.int32()), names),
                }
            )

    numbered = kept.select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector")
    names_type = kept.select(F.array(F.struct("id", "label"))).schema[0].dataType.simpleString()
    salts = kept.count() // OWNED + 1
    stored = _settled(numbered.mapInArrow(assign, f"{BLOCK}, names {names_type}"), salts).checkpoint()
    members = stored.where("position is not null").drop("names")
    for done in range(rounds):
        if done:
            members = _migrated(members, codebooks, salts)
        codebooks = _updated(members, codebooks)

    def send_home(batches):
        for batch in batches:
            m = _members(batch, width)
            entry, least = _judged(m, codebooks)
            order = np.argsort(m.home, kind="stable")
            starts = _starts(m.home[order])
            found = {"rows": m.row.astype("<u2"), "positions": m.position.astype("u1"), "entries": entry.astype("u1"), "errors": least}
            yield pa.RecordBatch.from_pydict({"home": pa.array(m.home[order][starts], pa.int64())} | {k: _cut(v[order], starts) for k, v in found.items()})

    def put_together(table: pa.Table) -> pa.Table:
        named = table.filter(table["names"].is_valid())
        found = table.filter(table["names"].is_null())
        row, position, entry, error = (
            np.frombuffer(b"".join(found[k].to_pylist()), t) for k, t in (("rows", "<u2"), ("positions", "u1"), ("entries", "u1"), ("errors", "<i8"))
        )
        code, total = np.zeros((1 << HOME_BITS, parts), np.uint8), np.zeros(1 << HOME_BITS, np.int64)
        code[row, position] = entry
        np.add.at(total, row, error)
        at = np.frombuffer(b"".join(named["rows"].to_pylist()), "<u2")
        names = pa.concat_arrays([chunk.flatten() for chunk in named["names"].chunks])
        codes = pa.array([c.tobytes() for c in code[at]], pa.binary())
        return pa.table({"id": names.field("id"), "label": names.field("label"), "code": codes, "error": total[at]})

    back = members.mapInArrow(send_home, "home long, rows binary, positions binary, entries binary, errors binary")
    homes = back.unionByName(stored.where("position is null").select("home", "rows", "names"), allowMissingColumns=True)
    return Codes(homes.groupBy("home").applyInArrow(put_together, f"{schema}, code binary, error long"), codebooks)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of each embedding, the error of all with its label, and a digest of the codebooks."""
    rows, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = rows.checkpoint()
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
