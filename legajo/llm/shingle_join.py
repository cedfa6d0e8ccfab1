"""Similarity join of documents on word shingles by chosen paths.

Each document is a set of five-word shingles.  A repetition splits all documents again and again
on the value of a sampled shingle (a min-hash of the set), with 1.25 samples at a node on average,
so that a pair of similarity 0.8 is expected to stay together in one node at every depth.  Nodes
that are small enough are compared by brute force, first on min-hash sketches, then exactly.  Pairs
are lost with depth, so documents in deep nodes take part in as many repetitions as the recall needs.

Splitting never parts a large group of near copies.  So documents that resemble a common representative form
a dense group first.  Its members are compared with each other once, in blocks, and meet in the
paths only with documents of other groups; nodes of one dense group alone are left out.
"""

from __future__ import annotations

from functools import cache
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm.linking import components, pairs_within, smallest_connected, whole_groups
from legajo.llm.shingles import joined_texts, min_hashes, mix, shingle_hashes, word_hashes
from legajo.llm.tables import read_corpus_table, small_batches, stored, text_slices

SIMILARITY = 0.8
SKETCH = 48
# A pair of similarity 0.8 agrees on fewer sketch values than this with probability 0.0005.
LEAST_AGREEMENT = 0.6
# So many pairs of similarity 0.8 are to meet in a node, at any depth.
RECALL = 0.999
# Every document takes part in so many repetitions at least.
REPETITIONS = 10
# Nodes of up to NODE_ROWS are compared; deeper than MAX_DEPTH, larger ones are compared in blocks.
NODE_ROWS = 512
MAX_DEPTH = 7
BLOCK_ROWS = 1024
# Dense groups are looked for among documents that share one of so many sketch values.
DENSE_VALUES = 6
DENSE_AGREEMENT = 0.3


def _text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = joined_texts(texts)
    hashes, _, _, first = word_hashes(data, offsets)
    return shingle_hashes(hashes, first)


def _sketches(batches):
    for part in text_slices(batches, "text", 1 << 19):
        shingles, first = _text_shingles(part.column("text"))
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            continue
        sums = [np.add.reduceat(x, first[:-1][full]).view(np.int64) for x in (shingles, mix(shingles + np.uint64(9)))]
        sketch = min_hashes(shingles, first, SKETCH)[full].view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(full)), *map(pa.array, sums),
             pa.ListArray.from_arrays(np.arange(0, sketch.size + 1, SKETCH, dtype=np.int32), sketch.ravel())],
            names=["id", "key1", "key2", "sketch"])


@cache
def repetitions_for(depth: int, recall: float = RECALL) -> int:
    """Repetitions after which a pair of similarity 0.8 has met in a node of ``depth`` with ``recall``.

    The pair agrees on each value of its sketches with probability 0.8, and all repetitions sample
    the same sketches, so the recall is averaged over the number of values that agree.
    """
    agree = np.arange(SKETCH + 1)
    weight = np.array([comb(SKETCH, int(k)) * SIMILARITY ** k * (1 - SIMILARITY) ** (SKETCH - k) for k in agree])
    share, together = agree / SKETCH, np.ones(SKETCH + 1)
    for _ in range(depth):
        one = share * together
        together = 0.75 * one + 0.25 * (1 - (1 - one) ** 2)
    repetitions = REPETITIONS
    while weight @ (1 - together) ** repetitions > 1 - recall:
        repetitions += 1
    return repetitions


def dense_groups(sketches: DataFrame, node_rows: int = NODE_ROWS) -> DataFrame:
    """``(id, dense)`` of documents in a large group whose sketches resemble each other.

    The least id of each sketch value that over ``node_rows`` documents share represents them.
    Documents resemble it if they share DENSE_AGREEMENT of its values, and representatives with a
    document in common have one group.  All pairs in a group are compared, so none is lost by a loose limit.
    """
    values = sketches.select("id", F.posexplode(F.slice("sketch", 1, DENSE_VALUES))).select("id", F.xxhash64("pos", "col").alias("node"))
    common = (values.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
              .filter(F.col("n") > node_rows).select("node", "first"))
    near = values.join(common, "node").select("id", "first").distinct()
    both = (near.join(sketches.select("id", "sketch"), "id")
            .join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("other")), "first"))
    agree = F.size(F.filter(F.zip_with("sketch", "other", lambda a, b: a == b), lambda same: same))
    near = stored(both.filter(agree >= DENSE_AGREEMENT * SKETCH).groupBy("id").agg(F.collect_set("first").alias("firsts"))
                  .select("id", F.array_min("firsts").alias("first"), "firsts"), "dense_members")
    merged = components(near.select(F.explode("firsts").alias("a"), F.col("first").alias("b")))
    return (near.join(merged.withColumnRenamed("id", "first"), "first", "left")
            .select("id", F.coalesce("component_id", "first").alias("dense")))


def chosen_path_nodes(sketches: DataFrame, node_rows: int = NODE_ROWS, max_depth: int = MAX_DEPTH,
                      recall: float = RECALL) -> DataFrame:
    """``(id, node, n)``: the nodes of two or more documents in which each document ends.

    ``sketches`` has ``id``, ``sketch`` and perhaps ``dense``; nodes within one dense group are left out.
    The depth that a document reaches in the first repetitions decides how many more it takes part in.
    """
    if "dense" not in sketches.columns:
        sketches = sketches.withColumn("dense", F.col("id"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(REPETITIONS - 1).cast("long"))).alias("node")
    ended, split = _paths(sketches.select("id", "dense", "sketch", first), sketches, node_rows, max_depth)
    # for a document whose deepest node to split has depth d, the repetitions that depth d + 1 needs
    wanted = F.get(F.array(*(F.lit(repetitions_for(depth + 1, recall)) for depth in range(max_depth))), F.col("depth"))
    split = split.select("id", wanted.alias("wanted")).filter(F.col("wanted") > REPETITIONS)
    if not split.isEmpty():
        reached = split.groupBy("id").agg(F.max("wanted").alias("wanted"))
        more = F.explode(F.sequence(F.lit(REPETITIONS).cast("long"), F.col("wanted").cast("long") - 1)).alias("node")
        ended = ended.unionByName(_paths(sketches.join(reached, "id").select("id", "dense", "sketch", more), sketches, node_rows, max_depth)[0])
    return ended


def _splits(depth: int, levels: int):
    """Structs ``depth``, ``parent`` and ``node`` of all nodes that follow ``node`` within ``levels`` splits."""
    def children(node):
        first = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(SKETCH))
        second = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(SKETCH))
        two = (F.pmod(F.xxhash64(node, F.lit(3)), F.lit(4)) == 0) & (first != second)
        value = lambda at: F.xxhash64(node, at, F.get("sketch", at.cast("int")))
        return F.when(two, F.array(value(first), value(second))).otherwise(F.array(value(first)))

    found, last = [], F.array("node")
    for level in range(depth + 1, depth + levels + 1):
        below = lambda parent: F.transform(children(parent), lambda node: F.struct(
            F.lit(level).alias("depth"), parent.alias("parent"), node.alias("node")))
        found.append(F.flatten(F.transform(last, below)))
        last = found[-1].getField("node")
    return F.concat(*found)


def _paths(rows: DataFrame, sketches: DataFrame, node_rows: int, max_depth: int) -> tuple[DataFrame, DataFrame]:
    """The nodes in which ``rows`` end, and ``(id, depth)`` of the larger ones that split again.

    A round costs several shuffles however few documents are left, so each follows twice as many splits as the last.
    """
    ended, split, depth, levels = None, None, 0, 1
    while True:
        levels = min(levels, max_depth - depth)
        nodes = rows.select("id", "dense", F.explode(_splits(depth, levels)).alias("at")).select("id", "dense", "at.*")
        sizes = (nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("dense").alias("low"), F.max("dense").alias("high"),
                                           F.min("depth").alias("depth"), F.min("parent").alias("parent"))
                 .filter("low < high"))
        if levels > 1:
            # a node is at most as large as its parent, so a large parent was reached itself
            large = sizes.filter(F.col("n") > node_rows).select(F.col("node").alias("parent"), F.lit(True).alias("large"))
            sizes = sizes.join(large, "parent", "left").filter(F.col("large") | (F.col("depth") == depth + 1))
        nodes = stored(nodes.select("id", "dense", "depth", "node").join(sizes.select("node", "n"), "node"), "path_nodes")
        depth, levels = depth + levels, 2 * levels
        splits = (F.col("n") > node_rows) & (F.col("depth") < max_depth)
        small, large = nodes.filter(~splits).select("id", "node", "n"), nodes.filter(splits)
        ended = small if ended is None else ended.unionByName(small)
        split = large.select("id", "depth") if split is None else split.unionByName(large.select("id", "depth"))
        large = large.filter(F.col("depth") == depth)
        if depth == max_depth or large.isEmpty():
            return ended, split
        rows = large.select("id", "dense", "node").join(sketches.select("id", "sketch"), "id")


def _in_blocks(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Cut each node larger than ``block_rows`` into blocks and pair every two of them."""
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    return (nodes.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("other", "n"))


def _candidates(table: pa.Table, starts: np.ndarray):
    """Pairs of like sketches that have no smaller node in common, so each pair is met once."""
    n = table.num_rows
    sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(n, SKETCH)
    node, block, dense = (table[c].to_numpy() for c in ("node", "block", "dense"))
    halves = table["low"].to_numpy() != table["high"].to_numpy()
    nodes = table["nodes"].combine_chunks()
    lengths = nodes.value_lengths().to_numpy()
    grid = np.full((n, lengths.max()), np.iinfo(np.int64).max)
    grid[np.arange(grid.shape[1]) < lengths[:, None]] = nodes.flatten().to_numpy()
    for left, right in pairs_within(starts):
        ok = ~(halves[left] & (block[left] == block[right])) & (dense[left] != dense[right])
        left, right = left[ok], right[ok]
        agree = np.zeros(len(left), dtype=np.int16)
        for k in range(SKETCH):
            column = np.ascontiguousarray(sketch[:, k])
            agree += column[left] == column[right]
        like = agree >= LEAST_AGREEMENT * SKETCH
        left, right = left[like], right[like]
        seen = np.zeros(len(left), dtype=bool)
        for k in range(grid.shape[1]):
            value = grid[left, k]
            smaller = np.flatnonzero((value < node[left]) & ~seen)
            seen[smaller] = (grid[right[smaller]] == value[smaller, None]).any(1)
        yield left[~seen], right[~seen]


def _with_candidates(batches):
    for table, starts in whole_groups(batches, ["node", "low", "high"]):
        found = np.zeros(table.num_rows, dtype=bool)
        for left, right in _candidates(table, starts):
            found[left] = found[right] = True
        yield from table.filter(pa.array(found)).to_batches()


def _sets(batches):
    for part in text_slices(batches, "text", 1 << 20):
        shingles, first = _text_shingles(part.column("text"))
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of common values of every two sets, by products of 0/1 matrices."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    common = counts[value] > 1
    member, value = member[common], place[value[common]]
    order = np.argsort(value, kind="stable")
    member, value = member[order], value[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for at in range(0, int(value[-1]) + 1 if len(value) else 0, columns):
        a, b = np.searchsorted(value, [at, at + columns])
        matrix = np.zeros((len(sets), columns), dtype=np.float32)
        matrix[member[a:b], value[a:b] - at] = 1
        total += matrix @ matrix.T
    return total


def _verified(similarity: float):
    def run(batches):
        for table, starts in whole_groups(batches, ["node", "low", "high"], rows=256):
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            for a, b in zip(starts, starts[1:]):
                shared = shared_counts(sets[a:b])
                linked, links = ([], []), np.zeros(b - a, dtype=np.int64)
                group = table.slice(a, b - a)
                for left, right in _candidates(group, np.array([0, b - a])):
                    common = shared[left, right]
                    # in whole numbers, so that a similarity of exactly 0.8 counts
                    ok = common >= similarity * (sizes[a + left] + sizes[a + right] - common) - 1e-9
                    left, right = left[ok], right[ok]
                    np.add.at(links, left, copies[a + right])
                    np.add.at(links, right, copies[a + left])
                    linked[0].append(left)
                    linked[1].append(right)
                left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in linked)
                label = smallest_connected(b - a, left, right, ids[a:b])
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][found]), pa.array(label[found]), pa.array(links[found])],
                                                 names=["id", "label", "links"])
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Words are compared in lower case; a text of fewer than five words is one shingle, and texts
    without words (null included) link with nothing.  Returns one row for each row of ``docs``: the
    id, ``class_id`` (the smallest id that links reach, itself included) and ``n_links`` (documents
    linked directly).  Documents with the same shingles take part once and count as often as they
    occur.  Ids are unique; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sketches = stored(docs.transform(small_batches).mapInArrow(_sketches, "id long, key1 long, key2 long, sketch array<int>"), "sketches")
    groups = stored(sketches.groupBy("key1", "key2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "copy_groups")
    single = stored(sketches.join(groups.select(F.col("rep").alias("id"), "copies"), "id").select("id", "copies", "sketch"), "sketches")
    grouped = stored(single.join(dense_groups(single), "id", "left").withColumn("dense", F.coalesce("dense", "id")), "sketches")
    sizes = grouped.groupBy("dense").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups_alone = grouped.select("id", "dense").join(sizes, "dense").select("id", F.xxhash64(F.lit("dense"), "dense").alias("node"), "n")
    near = near_members(chosen_path_nodes(grouped), grouped).unionByName(near_members(groups_alone, single))
    sets = docs.join(near.select("id").distinct(), "id").transform(small_batches).mapInArrow(_sets, "id long, shingles binary")
    links = verified_links(near, sets, similarity)
    classes = components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    reps = (groups.join(classes.withColumnRenamed("id", "rep"), "rep", "left").join(counts.withColumnRenamed("id", "rep"), "rep", "left")
            .select("key1", "key2", F.coalesce("component_id", "rep").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = sketches.select("id", "key1", "key2").join(reps, ["key1", "key2"]).select("id", "class_id", "n_links")
    return (docs.select("id").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def near_members(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of ``nodes`` (``id``, ``node``, ``n``) with a partner of like sketch there.

    ``sketches`` has ``id``, ``copies`` and ``sketch``; with ``dense``, documents of the same dense
    group are no partners.
    """
    places = nodes.groupBy("id").agg(F.collect_set("node").alias("nodes"))
    names = ["id", "node", "block", "low", "high", "dense", "copies", "sketch", "nodes"]
    if "dense" not in sketches.columns:
        sketches = sketches.withColumn("dense", F.col("id"))
    rows = nodes.select("id", "node", "n").join(sketches.join(places, "id"), "id")
    rows = _in_blocks(rows, BLOCK_ROWS).select(names)
    return stored(_by_node(rows).transform(small_batches).mapInArrow(_with_candidates, rows.schema), "near_members")


def verified_links(near: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Exact links among ``near_members``: ``id``, ``links`` and the smallest id ``label`` of its node
    that they reach.  ``sets`` has ``id`` and its sorted distinct ``shingles``."""
    return stored(_by_node(near.join(sets, "id")).transform(small_batches).mapInArrow(
        _verified(similarity), "id long, label long, links long"), "links")


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and how many documents it links to."""
    found = similar_documents(read_corpus_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))
