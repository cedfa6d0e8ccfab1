"""Passages that repeat across documents, and which of them to remove.

Paragraphs (lines) of 50 words or more are sketched by min-hashes; bands of the sketch, tuned for
high recall at a similarity of 0.8, bring colliding paragraphs together, and their exact Jaccard
similarity decides.  A passage may also start and end inside paragraphs.  So windows of 25 words at
places chosen by their content are matched first: any 51 words in a row that two documents share
hold such a window in both.  Where all documents with a window also agree on the 26 words on either
side, they share every run of 51 words that holds it; around other windows each such run is compared.
Matches that overlap in a document form one passage; components of linked passages keep their first
one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.llm.linking import components
from legajo.llm.shingle_join import SKETCH, near_members, verified_links
from legajo.llm.shingles import joined_texts, min_hashes, mix, shingle_hashes, word_hashes
from legajo.llm.tables import discard, read_corpus_table, stored, text_slices

PARAGRAPH_WORDS = 50
PASSAGE_WORDS = 51
WINDOW_WORDS = 25
# Of so many neighbouring places one at least starts a window.
PLACES = PASSAGE_WORDS - WINDOW_WORDS + 1
# A pair of similarity 0.8 agrees on one of 12 bands of 4 values with probability 0.998.
BANDS, BAND_ROWS = 12, 4


def _long_paragraphs(texts: pa.Array):
    """Shingles of each paragraph of 50 words or more: its text, first word and length."""
    data, offsets = joined_texts(texts)
    hashes, start, _, first = word_hashes(data, offsets)
    cuts = np.unique(np.append(np.searchsorted(start, np.flatnonzero(data == 10)), [0, len(start)]))
    long = np.flatnonzero(np.diff(cuts) >= PARAGRAPH_WORDS)
    words = np.diff(cuts)[long]
    taken = np.repeat(cuts[:-1][long] - np.concatenate([[0], np.cumsum(words)[:-1]]), words) + np.arange(words.sum())
    shingles, at = shingle_hashes(hashes[taken], np.concatenate([[0], np.cumsum(words)]))
    doc = np.searchsorted(first, cuts[:-1][long], side="right") - 1
    return shingles, at, doc, cuts[:-1][long] - first[doc], words


def _paragraph_sketches(batches):
    for part in text_slices(batches, "text", 1 << 19):
        shingles, at, doc, start, words = _long_paragraphs(part.column("text"))
        if len(doc):
            sketch = min_hashes(shingles, at, SKETCH).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(doc)), pa.array(start), pa.array(start + words),
                 pa.ListArray.from_arrays(np.arange(0, sketch.size + 1, SKETCH, dtype=np.int32), sketch.ravel())],
                names=["doc", "start", "end", "sketch"])


def _paragraph_sets(batches):
    for part in text_slices(batches, "text"):
        shingles, at, doc, start, _ = _long_paragraphs(part.column("text"))
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(at, at[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(doc)), pa.array(start), pa.array(sets, pa.binary())],
                                         names=["doc", "start", "shingles"])


def _digest(hashes: np.ndarray, at: np.ndarray, size: int, factor: int) -> pa.Array:
    """64-bit digest of the ``size`` words from each place ``at``."""
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = (total + hashes[at + k]) * np.uint64(factor)
    return pa.array(mix(total).view(np.int64))


def _windows(batches):
    """Every window that starts where a shingle's hash is the least of neighbouring places.

    Equal windows one after another, as a word repeated on and on gives, are one row from ``start``
    to ``last``.  ``around`` is a digest of the 26 words on either side and ``end`` is where they end.
    """
    for part in text_slices(batches, "text"):
        data, offsets = joined_texts(part.column("text"))
        hashes, _, _, first = word_hashes(data, offsets)
        full = np.maximum(np.diff(first) - WINDOW_WORDS + 1, 0)
        doc = np.repeat(np.arange(len(full)), full)
        place = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
        if not len(place):
            continue
        rank = hashes.copy()
        for k in range(1, 5):
            rank[:-k] += hashes[k:] * np.uint64(2 * k + 3)
        rank = mix(rank)[place + first[doc]]
        padded = np.concatenate([rank, np.full(PLACES - 1, 2**64 - 1, dtype=np.uint64)])
        least = np.lib.stride_tricks.sliding_window_view(padded, PLACES).min(1)
        starts = np.flatnonzero(place + PLACES <= full[doc])
        chosen = np.zeros(len(rank), dtype=bool)
        for k in range(PLACES):
            chosen[starts[rank[starts + k] == least[starts]] + k] = True
        doc, place = doc[chosen], place[chosen]
        key = _digest(hashes, place + first[doc], WINDOW_WORDS, 0x9E3779B97F4A7C15).to_numpy()
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        last = place[np.append(new[1:], True)] if len(new) else place
        doc, place, key = doc[new], place[new], key[new]
        at, low, high = place + first[doc], first[doc], first[doc + 1]
        around = np.zeros(len(at), dtype=np.uint64)
        for k in (*range(1 - PLACES, 0), *range(WINDOW_WORDS, PASSAGE_WORDS)):
            inside = (at + k >= low) & (at + k < high)
            around = (around + np.where(inside, hashes[np.clip(at + k, 0, len(hashes) - 1)], np.uint64(0))) * np.uint64(0xC2B2AE3D27D4EB4F)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc").take(pa.array(doc)), *(pa.array(x.astype(np.int32)) for x in (
                place, last, np.minimum(at + PASSAGE_WORDS, high) - low)), pa.array(key), pa.array(mix(around).view(np.int64))],
            names=["doc", "start", "last", "end", "key", "around"])


def _runs(batches):
    """Digests of all runs of 51 words that hold one of a text's ``windows``.

    Equal runs one after another are one row.
    """
    for part in text_slices(batches, "text"):
        data, offsets = joined_texts(part.column("text"))
        hashes, _, _, first = word_hashes(data, offsets)
        windows = part.column("windows")
        doc = np.repeat(np.arange(part.num_rows), windows.value_lengths())
        start, last = (x.to_numpy() + first[doc] for x in windows.flatten().flatten())
        wanted = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(wanted, np.maximum(start - PLACES + 1, first[doc]), 1)
        np.add.at(wanted, np.minimum(last, first[doc + 1] - PASSAGE_WORDS) + 1, -1)
        at = np.flatnonzero(np.cumsum(wanted) > 0)
        doc = np.searchsorted(first, at, side="right") - 1
        keys = [_digest(hashes, at, PASSAGE_WORDS, f).to_numpy() for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(doc) > 0) | (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
        start = at - first[doc]
        end = start[np.append(new[1:], True)] + PASSAGE_WORDS if len(at) else start
        yield pa.RecordBatch.from_arrays(
            [part.column("doc").take(pa.array(doc[new])), pa.array(start[new]), pa.array(end), *(pa.array(k[new]) for k in keys)],
            names=["doc", "start", "end", "key1", "key2"])


def _similar_paragraphs(paragraphs, groups, near, texts) -> DataFrame:
    """``(doc, start, end, key1, key2)`` of long paragraphs that equal or are like another one; equal keys link."""
    where = near.select("id").distinct().join(paragraphs.select("id", "doc", "start"), "id")
    sets = where.join(texts.mapInArrow(_paragraph_sets, "doc long, start long, shingles binary"), ["doc", "start"])
    links = verified_links(near, sets.select("id", "shingles"))
    classes = components(links.select(F.col("id").alias("a"), F.col("label").alias("b")))
    linked = (groups.join(classes, "id", "left").filter("copies > 1 OR component_id IS NOT NULL")
              .select("sketch", F.coalesce("component_id", "id").alias("key1")))
    return paragraphs.join(linked, "sketch").select("doc", "start", "end", "key1", F.lit(-1).cast("long").alias("key2"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of over 50 words that occur in two or more documents.

    Returns one row for each occurrence: the id, ``start_word`` and ``end_word`` (words counted from
    0, end excluded), ``component_doc`` and ``component_word`` (the first occurrence that links
    reach, by id and position) and ``kept``, true for that one only.  Documents without such a
    passage, null and empty texts have no rows.  Ids are unique.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    windows = stored(docs.mapInArrow(_windows, "doc long, start int, last int, end int, key long, around long"), "windows")
    alike = (F.min("around") == F.max("around")) & (F.max(F.col("last") - F.col("start")) == 0)
    shared = (windows.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), alike.alias("alike"))
              .filter("low < high").select("key", "alike"))
    hits = stored(windows.join(shared, "key"), "window_hits")
    discard(windows)
    whole = hits.filter("alike").select(
        "doc", F.greatest(F.col("start") - PLACES + 1, F.lit(0)).cast("long").alias("start"), F.col("end").cast("long"),
        F.col("key").alias("key1"), F.col("around").alias("key2"))
    partial = hits.filter("NOT alike").groupBy("doc").agg(F.collect_list(F.struct("start", "last")).alias("windows"))

    paragraphs = docs.mapInArrow(_paragraph_sketches, "doc long, start long, end long, sketch array<int>")
    paragraphs = stored(paragraphs.withColumn("id", F.monotonically_increasing_id()), "paragraphs")
    # Paragraphs of equal sketch take part once.
    groups = stored(paragraphs.groupBy("sketch").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "paragraph_groups")
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("sketch", b * BAND_ROWS + 1, BAND_ROWS)) for b in range(BANDS)])
    nodes = groups.select("id", F.explode(bands).alias("node"))
    sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = near_members(stored(nodes.join(sizes, "node"), "band_nodes"), groups)

    wanted = partial.select("doc").union(near.select("id").distinct().join(paragraphs, "id").select("doc")).distinct()
    texts = stored(docs.join(wanted, "doc"), "passage_texts")
    runs = texts.join(partial, "doc").mapInArrow(_runs, "doc long, start long, end long, key1 long, key2 long")
    found = stored(runs.unionByName(whole).unionByName(_similar_paragraphs(paragraphs, groups, near, texts)), "found_passages")
    discard(hits, paragraphs, groups, texts)
    matches = stored(found.join(_in_two_documents(found, "key1", "key2"), ["key1", "key2"]), "matches")
    discard(found)
    placed = stored(_placed(matches), "passages")
    discard(matches)
    firsts = placed.groupBy("key1", "key2").agg(F.min("at").alias("b"))
    classes = components(placed.select("key1", "key2", F.col("at").alias("a")).distinct().join(firsts, ["key1", "key2"]).select("a", "b"))
    spans = placed.groupBy("at").agg(F.max("end").alias("end")).join(classes.withColumnRenamed("id", "at"), "at")
    return spans.select(
        F.col("at.doc").alias(id_col), F.col("at.start").alias("start_word"), F.col("end").alias("end_word"),
        F.col("component_id.doc").alias("component_doc"), F.col("component_id.start").alias("component_word"),
        (F.col("at") == F.col("component_id")).alias("kept"))


def _placed(matches: DataFrame) -> DataFrame:
    """Add ``at``: the document and first word of the run of overlapping matches that a match is in."""
    by_doc = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("opened", F.when(reached >= F.col("start"), F.lit(None)).otherwise(F.col("start")))
    first = F.last("opened", ignorenulls=True).over(by_doc.rowsBetween(Window.unboundedPreceding, 0))
    return opened.withColumn("at", F.struct("doc", first.alias("start"))).drop("opened")


def _in_two_documents(rows: DataFrame, *keys: str) -> DataFrame:
    return (rows.groupBy(*keys).agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
            .filter("low < high").select(*keys))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that documents share, with the occurrence that stays."""
    return repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
