"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors of one label are first split into cells by the signs of a few random projections, as many
as its size needs; a vector close to a border goes to both sides.  Within a cell, vectors are
sorted on many projections; around each vector a window on every projection collects the others,
and pairs that collide often enough for the wanted recall are verified by their exact cosine.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm.linking import components, smallest_connected, whole_groups
from legajo.llm.tables import read_corpus_table, stored

SIMILARITY = 0.98
PROJECTIONS = 24
RECALL = 0.9999
# Windows and border zones in standard deviations of the projected distance of a linked pair.
WINDOW = 2.5
CELL_ROWS = 512
# A cell keeps about this share of its parent's vectors, border zones included.
CELL_SHARE = 0.6
MAX_SPLITS = 40


def least_collisions(projections: int = PROJECTIONS, recall: float = RECALL) -> int:
    """The largest count that a pair at the similarity limit reaches with probability ``recall``."""
    hit = erf(WINDOW / sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 1


@lru_cache(maxsize=8)
def _directions(dimension: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).normal(size=(dimension, count))


def _matrix(vectors, dimension: int) -> np.ndarray:
    x = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(reach: float):
    def run(batches):
        for batch in batches:
            for dimension in set(batch.column("size").to_pylist()):
                part = batch.filter(pa.array(np.asarray(batch.column("size")) == dimension))
                side = _matrix(part.column("vector"), dimension) @ _directions(dimension, MAX_SPLITS, 1)
                bit = np.int64(1) << np.arange(MAX_SPLITS, dtype=np.int64)
                used = np.arange(MAX_SPLITS) < np.asarray(part.column("splits"))[:, None]
                code = ((side > 0) & used) @ bit
                near = (np.abs(side) < reach / 2) & used
                row, cell = np.arange(len(code)), code
                for k in range(MAX_SPLITS):
                    both = near[row, k]
                    row, cell = np.concatenate([row, row[both]]), np.concatenate([cell, cell[both] ^ bit[k]])
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*(out.column(c) for c in ("id", "label", "size", "vector", "copies")), pa.array(cell),
                     pa.array((near @ bit)[row])],
                    names=["id", "label", "size", "vector", "copies", "cell", "near"])
    return run


def window_collisions(projected: np.ndarray, rows: np.ndarray, reach: float) -> np.ndarray:
    """How many projections hold each vector within ``reach`` of each of the vectors ``rows``."""
    counts = np.zeros((len(rows), len(projected)), dtype=np.uint8)
    for values in projected.T:
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        first = np.searchsorted(ranked, values[rows] - reach)
        end = np.searchsorted(ranked, values[rows] + reach, side="right")
        for k, (a, b) in enumerate(zip(first.tolist(), end.tolist())):
            counts[k, order[a:b]] += 1
    return counts


def _links(similarity: float, reach: float):
    least = least_collisions()

    def run(batches):
        for table, starts in whole_groups(batches, ["label", "size", "cell", "low", "high"], rows=1024):
            for a, b in zip(starts, starts[1:]):
                group = table.slice(a, b - a)
                ids, copies, near, block = (group[c].to_numpy() for c in ("id", "copies", "near", "block"))
                cell, halves = group["cell"][0].as_py(), group["low"][0].as_py() != group["high"][0].as_py()
                x = _matrix(group["vector"], group["size"][0].as_py())
                projected = x @ _directions(x.shape[1], PROJECTIONS, 2)
                pairs = []
                for at in range(0, len(x), CELL_ROWS):
                    rows = np.arange(at, min(at + CELL_ROWS, len(x)))
                    left, right = np.nonzero(window_collisions(projected, rows, reach) >= least)
                    left = left + at
                    # each pair once: of the cells that both are in, the one with no shared border bit set
                    ok = (left < right) & ((near[left] & near[right] & cell) == 0)
                    ok &= ~(halves & (block[left] == block[right]))
                    left, right = left[ok], right[ok]
                    ok = np.concatenate([np.einsum("ij,ij->i", x[left[i:i + 65536]], x[right[i:i + 65536]]) >= similarity
                                         for i in range(0, len(left), 65536)] or [np.zeros(0, bool)])
                    pairs.append((left[ok], right[ok]))
                left, right = (np.concatenate(p) for p in zip(*pairs))
                links = np.zeros(len(x), dtype=np.int64)
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                label = smallest_connected(len(x), left, right, ids)
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(label[found]), pa.array(links[found])],
                                                 names=["id", "label", "links"])
    return run


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns one row for each row of ``vectors``: the id, ``n_links``, ``component_id`` (the smallest
    id that links reach, itself included) and ``kept``.  Vectors that are null, empty or zero, hold
    a null or non-finite component, or have no label link with nothing; vectors of different length
    never link.  Equal vectors take part once and count as often as they occur.  Ids are unique.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    usable = usable.withColumn("label", F.xxhash64("label"))
    groups = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("size", F.size("vector")), "vector_groups")
    # Distance of a pair at the limit is the standard deviation of its projected difference.
    reach = WINDOW * sqrt(2 - 2 * similarity)
    splits = F.ceil(F.log(F.col("rows") / CELL_ROWS) / F.log(F.lit(1 / CELL_SHARE)))
    sizes = groups.groupBy("label", "size").agg(F.count(F.lit(1)).alias("rows")).select(
        "label", "size", F.greatest(F.lit(0), F.least(F.lit(MAX_SPLITS), splits)).cast("int").alias("splits"))
    cells = stored(groups.join(sizes, ["label", "size"]).mapInArrow(
        _cells(reach), "id long, label long, size int, vector array<double>, copies long, cell long, near long"), "vector_cells")
    keys = ["label", "size", "cell"]
    blocks = F.ceil(F.col("rows") / (8 * CELL_ROWS)).cast("int")
    cut = (cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
           .select(*keys, blocks.alias("blocks")))
    rows = (cells.join(cut, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks"))
    keys += ["low", "high"]
    links = stored(rows.repartition(*keys).sortWithinPartitions(*keys, "id")
                   .mapInArrow(_links(similarity, reach), "id long, label long, links long"), "vector_links")
    classes = components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    reps = groups.join(classes, "id", "left").join(counts, "id", "left").select(
        "label", "vector", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = usable.join(reps, ["label", "vector"]).select("id", "component_id", "n_links")
    return (vectors.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links and component among embeddings of the same label."""
    return similar_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
