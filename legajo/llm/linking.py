"""Verifying similar pairs inside buckets, and the components that their links form.

Pairs never leave a task: a bucket yields, for each member, how many links it has there and the
smallest member it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.llm.tables import discard, stored

PAIRS_AT_ONCE = 200_000


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join consecutive rows of equal keys, from sorted batches, into tables of whole groups.

    Yields each table with the first row of every group and the end.
    """
    waiting: list[pa.Table] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = pa.Table.from_batches([batch.slice(at, rows)])
            waiting.append(part)
            size += part.num_rows
            if size < rows:
                continue
            table = pa.concat_tables(waiting).combine_chunks()
            starts = _group_starts(table, keys)
            if len(starts) > 1:
                yield table.slice(0, int(starts[-1])), starts
                table = table.slice(int(starts[-1]))
            waiting, size = [table], 0 if len(starts) > 1 else table.num_rows
    if waiting and sum(t.num_rows for t in waiting):
        table = pa.concat_tables(waiting).combine_chunks()
        yield table, np.append(_group_starts(table, keys), table.num_rows)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def pairs_within(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, in pieces of bounded size."""
    ends = np.repeat(starts[1:], np.diff(starts))
    partners = ends - np.arange(len(ends)) - 1
    upto = np.cumsum(partners)
    at = 0
    while at < len(partners):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        n = partners[at:to]
        left = np.repeat(np.arange(at, to), n)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        at = to


def smallest_connected(size: int, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the smallest id that links reach within these rows."""
    label = ids.copy()
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        if np.array_equal(before, label):
            break
    return label


def components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id on an edge ``(a, b)``: the smallest id it connects to.

    Alternates between hanging each id's larger neighbours and its smaller neighbours on the
    smallest one, until only stars are left; ids with many edges are pre-aggregated by the grouping.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "component_edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        before, edges = edges, stored(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "component_edges")
        discard(before)
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` of the distinct ``edges`` has one ``b``, which is no ``a`` itself."""
    ends = (edges.select(F.col("a").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below"))
            .unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("above"), F.lit(1).alias("below"))))
    moving = ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")).filter("above + below > 1")
    return moving.count() == 0
