"""Near-duplicate embeddings by product quantisation with exact reranking.

A coarse k-means splits the unit sphere into cells. What is left of a vector after
its cell's centre is cut into subspaces, each stored as the nearest of 256 code
words. A query visits its own cell and every cell whose border is close enough for
a near copy to lie behind it. There it reads one small table of dot products per
subspace instead of the members' vectors. The known quantisation error bounds how
far off such an estimate can be, so only members that could reach the threshold are
compared, exactly and in double precision, and none that does is thrown away.

Centres and code words are learnt from a bounded sample; every vector is indexed and
every vector is a query. Equal vectors are searched once. Cells are searched in
tiles of bounded size, so a crowded cell is spread over many tasks, and a tile
returns counts and a spanning forest of its links, not the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.common import materialize
from eventide.operators.graph import component_roots

THRESHOLD = 0.95
#: Vectors that centres and code words are learnt from, at most about.
TRAINING_VECTORS = 20_000
MAX_CELLS = 1024
SUBSPACES, CODE_WORDS = 8, 256
#: Standard deviations of a near copy's offset towards a border that a query looks behind.
BORDER_REACH = 3.5
TILE = 4096
#: Pairs compared exactly in one numpy step.
PAIRS = 1 << 17


@dataclass
class VectorIndex:
    centres: np.ndarray  # cells x dimensions
    words: np.ndarray  # subspaces x code words x dimensions of a subspace
    reach: float  # distance to a border within which the cell behind it is searched


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of an Arrow list column at length one, zero-padded to ``size`` dimensions."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), size))
    rows = np.repeat(np.arange(len(column)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten()
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for the constant square of each ``x``."""
    return (centres ** 2).sum(1) - 2 * x @ centres.T


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _pieces(x: np.ndarray) -> np.ndarray:
    """Subspaces x vectors x dimensions of a subspace."""
    return x.reshape(len(x), SUBSPACES, -1).transpose(1, 0, 2)


def fit_index(sample: np.ndarray, total: int, threshold: float) -> VectorIndex:
    """Learn an index for ``total`` unit vectors from some of them."""
    cells = int(np.clip(np.sqrt(total), 1, min(MAX_CELLS, max(1, len(sample) // 8))))
    centres = _k_means(sample, cells)
    rest = sample - centres[_distances(sample, centres).argmin(1)]
    words = np.stack([_k_means(piece, min(CODE_WORDS, len(sample))) for piece in _pieces(rest)])
    apart = np.sqrt(2 - 2 * threshold)
    # Vectors that span few directions differ in few, so more of a difference can point to one border.
    spread = np.linalg.eigvalsh(np.cov(rest, rowvar=False)) if len(rest) > 1 else np.ones(1)
    spans = spread.sum() ** 2 / max((spread ** 2).sum(), 1e-30)
    return VectorIndex(centres, words, apart * min(1, BORDER_REACH / np.sqrt(max(spans, 1))))


def _place(x: np.ndarray, index: VectorIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Home cells, code words, quantisation errors, and which cells each vector searches."""
    far = _distances(x, index.centres)
    home = far.argmin(1)
    between = np.sqrt(np.maximum(0, ((index.centres[:, None] - index.centres) ** 2).sum(2)))
    to_border = (far - far[np.arange(len(x)), home][:, None]) / np.maximum(2 * between[home], 1e-12)
    rest = _pieces(x - index.centres[home])
    codes = np.stack([_distances(p, w).argmin(1) for p, w in zip(rest, index.words)], 1)
    missing = rest - np.stack([w[c] for w, c in zip(index.words, codes.T)])
    return home, codes.astype(np.uint8), np.sqrt((missing ** 2).sum((0, 2))), to_border <= index.reach


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable place for every place, after linking ``a`` with ``b``."""
    a, b = np.concatenate([a, np.arange(len(label))]), np.concatenate([b, label])
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(tile: pa.Table, index: VectorIndex, threshold: float) -> pa.Table:
    """Links of a tile's queries with its members: counts, and a forest that connects them."""
    x = unit_vectors(tile.column("vector"), index.centres.shape[1])
    ids, copies = np.asarray(tile.column("id")), np.asarray(tile.column("copies"))
    is_query = np.asarray(tile.column("query"))
    queries, members = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    if len(members):
        centre = index.centres[tile.column("cell")[0].as_py()]
        stored = tile.filter(pa.array(~is_query))
        error = np.asarray(stored.column("error"))
        codes = np.frombuffer(b"".join(stored.column("codes").to_pylist()), np.uint8)
        codes = codes.reshape(len(members), SUBSPACES)
        # A link that a member's own search can't see, as it never visits the query's cell, counts for both now.
        visits, cells = stored.column("visits").combine_chunks(), len(index.centres)
        visited = np.repeat(np.arange(len(members)), np.diff(np.asarray(visits.offsets))) * cells + visits.flatten()
        homes = np.asarray(tile.column("home"))
        for start in range(0, len(queries), 256):
            own = queries[start:start + 256]
            estimate = (x[own] @ centre)[:, None] + error
            for piece, words, code in zip(_pieces(x[own]), index.words, codes.T):
                estimate += (piece @ words.T)[:, code]
            i, j = np.nonzero(estimate >= threshold - 1e-9)
            a, b = own[i], members[j]
            near = np.concatenate([np.zeros(0, bool), *(
                np.einsum("ij,ij->i", x[a[k:k + PAIRS]], x[b[k:k + PAIRS]]) >= threshold
                for k in range(0, len(a), PAIRS))])
            near &= ids[a] != ids[b]
            a, b, j = a[near], b[near], j[near]
            unseen = ~np.isin(j * cells + homes[a], visited)
            np.add.at(links, a, copies[b])
            np.add.at(links, b[unseen], copies[a[unseen]])
            label = _merge(label, a, b)
    told = (links > 0) | (label != np.arange(len(x)))
    return pa.table({"id": ids[told], "links": links[told], "other": ids[label[told]]})


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors (``vec_id, embedding``) whose cosine is at least ``threshold``.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true where both
    ids agree). Vectors that are null, empty, all zero or hold null or non-finite
    components link with nothing. Shorter vectors read as padded with zeros.
    """
    usable = F.coalesce(F.expr(
        "exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < "
        "double('infinity') AND NOT isnan(x))"), F.lit(False))
    rows = materialize(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, F.col("embedding")).alias("vector"),
        F.when(usable, F.xxhash64("embedding")).alias("key"),
        F.when(usable, F.hash("embedding")).alias("key2")))
    keys = ["key", "key2"]
    distinct = materialize(rows.where("vector IS NOT NULL").groupBy(*keys).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    total, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                        F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone
    size = -(-size // SUBSPACES) * SUBSPACES
    share = min(1.0, TRAINING_VECTORS / total)
    sample = distinct.where(F.pmod("key", F.lit(1 << 20)) < max(1, int(share * (1 << 20))))
    sample = sample.select("vector").toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(TRAINING_VECTORS).toArrow()
    index = fit_index(unit_vectors(sample.column(0), size), total, threshold)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, codes, error, visits = _place(unit_vectors(batch.column("vector"), size),
                                                    shared.value)
                row, cell = np.nonzero(visits)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(home)))])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home, pa.int32()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell, pa.int32()))],
                    ["id", "copies", "vector", "home", "codes", "error", "visits"])

    placed = materialize(distinct.select("id", "copies", "vector").mapInArrow(
        place, f"id long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, "
               "home int, codes binary, error double, visits array<int>"))
    found = materialize(_tiles(placed).groupBy("cell", "i", "j").applyInArrow(
        lambda tile: _search(tile, shared.value, threshold), "id long, links long, other long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = component_roots(found, "id", "other")
    known = (distinct.select(*keys, "id", "copies").join(links, "id", "left")
             .join(roots.withColumnRenamed("node", "id"), "id", "left")
             .select(*keys, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    return (rows.join(known, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _tiles(placed: DataFrame) -> DataFrame:
    """Members of every cell and the queries that visit it, in tiles ``cell, i, j``."""
    visits = placed.select("id", "copies", "vector", "home", F.explode("visits").alias("cell"))
    sizes = (placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("members"))
             .join(visits.groupBy("cell").agg(F.count("*").alias("queries")), "cell")
             .select("cell", F.ceil(F.col("members") / TILE).cast("int").alias("across"),
                     F.ceil(F.col("queries") / TILE).cast("int").alias("down")))
    sizes = F.broadcast(sizes)  # one row per cell, MAX_CELLS at most
    part = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    members = placed.withColumn("cell", F.col("home")).join(sizes, "cell").select(
        "cell", part("across").alias("i"), every("down").alias("j"), F.lit(False).alias("query"),
        "id", "copies", "vector", "home", "codes", "error", "visits")
    return members.union(visits.join(sizes, "cell").select(
        "cell", every("across").alias("i"), part("down").alias("j"), F.lit(True).alias("query"),
        "id", "copies", "vector", "home", F.lit(None).cast("binary"), F.lit(None).cast("double"),
        F.lit(None).cast("array<int>")))
