"""Runs of words that repeat one period four times or more, as menus, stuck generators and spam do.

Each appended word looks up, for all suffixes of the text so far, where they occurred last.  A suffix
automaton holds the suffixes, and its link tree is walked as link-cut trees do it: the path from the
new prefix to the root becomes one segment of the new end, and each segment that it overwrites tells
how long a suffix occurred at which earlier end.  A suffix that is three times as long as the distance
between both ends is a repetition; comparing words on either side extends it to the whole run.

Only stretches where runs are possible go through the automaton: within a run, every three words
have occurred one period before, and a run holds three periods of such places.  That leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.shingles import mix, text_buffer, word_hashes
from legajo.llm.tables import free_name, text_slices

# A run has this many periods and words at least.
PERIODS = 4
LEAST_WORDS = 6

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest suffix and suffix link of every state, and the state of every prefix of ``words``."""
    length, link, after = [0], [-1], [{}]
    prefixes, last = [], 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        after.append({})
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at >= 0:
            old = after[at][word]
            if length[old] != length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                after.append(after[old].copy())
                link[old] = split
                while at >= 0 and after[at].get(word) == old:
                    after[at][word] = split
                    at = link[at]
                old = split
            link[new] = old
        last = new
        prefixes.append(new)
    return length, link, prefixes


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The topmost state of the heavy path that each state lies on."""
    order = np.argsort(np.array(length), kind="stable")[1:].tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(order):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = [0] * len(length)
    for state in order:
        parent = link[state]
        top[state] = top[parent] if heavy[parent] == state and parent else state
    return top


def repeated_suffixes(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(end, distance, length)``: for each word, the suffixes ending there that occurred before, by
    how far back they ended last, each with the longest suffix of that distance.

    Each heavy path keeps its segments as a stack, the topmost state last, as a walk overwrites
    segments from the top down.
    """
    length, link, prefixes = suffix_automaton(words)
    top = _heavy_paths(length, link)
    segments: list[list[tuple[int, int]]] = [[] for _ in length]
    for end, state in enumerate(prefixes):
        while state > 0:
            first, reach = top[state], length[state]
            path, longest = segments[first], 0
            while path and path[-1][0] <= reach:
                longest, before = path.pop()
                yield end, end - before, longest
            if path and longest < reach:
                yield end, end - path[-1][1], reach
            path.append((reach, end))
            state = link[first]


def periodic_runs(words: list[int], periods: int = PERIODS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by start and period."""
    runs, checked = [], {}
    for end, period, longest in repeated_suffixes(words):
        if longest < (periods - 1) * period or checked.get(period, -1) >= end:
            continue
        start, stop = end - longest - period + 1, end + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        checked[period] = stop - 1
        if stop - start >= max(least_words, periods * period):
            runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def possible_stretches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First and last word, in pairs, of disjoint stretches that hold every run of their text whole.

    A run of period q and L words has L - q - 2 >= 3q - 2 places in a row at which three words occurred
    at most q words before.
    """
    count = len(hashes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if count < LEAST_WORDS:
        return np.zeros((0, 2), dtype=np.int64)
    keys = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:] + text[2:].astype(np.uint64))))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    distance = np.full(count - 2, count, dtype=np.int64)
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    distance[text[2:] != text[:-2]] = count
    at = np.flatnonzero(distance < count)
    while len(at):
        opens = np.append(True, np.diff(at) > 1)
        lengths = np.diff(np.append(np.flatnonzero(opens), len(at)))
        period = np.repeat((lengths + 2) // 3, lengths)
        possible = distance[at] <= period
        if possible.all():
            break
        at = at[possible]
    if not len(at):
        return np.zeros((0, 2), dtype=np.int64)
    opens = np.flatnonzero(np.append(True, np.diff(at) > 1))
    low, high = at[opens], at[np.append(opens[1:], len(at)) - 1] + 2
    low = np.maximum(low - (high - low + 1) // 3, first[text[low]])
    low = np.minimum.accumulate(low[::-1])[::-1]
    apart = np.append(True, low[1:] > high[:-1])
    return np.column_stack([low[apart], high[np.append(apart[1:], True)]])


def _whole_words(data: np.ndarray, offsets: np.ndarray):
    """Hash, first byte and end of every word, those that were hashed in pieces for their length too."""
    hashes, start, end, _ = word_hashes(data, offsets)
    at = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
    if len(at) < len(start):
        stop = np.append(at[1:], len(start))
        cut = np.flatnonzero(stop - at > 1)
        hashes, start, end = hashes[at], start[at], end[stop - 1]
        for k in cut:
            hashes[k] = int.from_bytes(sha256(data[start[k]:end[k]]).digest()[:8], "big")
    return hashes, start, end, np.searchsorted(start, offsets)


def _collapse(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], pa.Array]:
    """The runs of each text, and its words outside their repetitions."""
    data, offsets = text_buffer(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n"))
    hashes, start, end, first = _whole_words(data, offsets)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    dropped = np.zeros(len(hashes) + 1, dtype=np.int64)
    for low, high in possible_stretches(hashes, first).tolist():
        text = int(np.searchsorted(first, low, side="right")) - 1
        _, words = np.unique(hashes[low:high + 1], return_inverse=True)
        for at, length, period in periodic_runs(words.tolist()):
            runs[text].append((low + at - int(first[text]), length, period))
            dropped[low + at + period] += 1
            dropped[low + at + length] -= 1
    kept = np.cumsum(dropped)[:-1] == 0
    # A kept word takes the white space behind it along, as one space, but for the last of its text.
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[start[kept]] += 1
    inside[end[kept] + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    upto = np.concatenate([[0], np.cumsum(kept)])[first]
    last = np.flatnonzero(kept)[upto[1:][np.diff(upto) > 0] - 1]
    inside[end[last]] = False
    spaces = np.zeros(len(data), dtype=bool)
    spaces[end] = True
    out = np.where(spaces, np.uint8(32), data)[inside]
    cuts = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int64)
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(out)))
    return runs, joined.cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs",
                  collapsed_col: str = "collapsed") -> DataFrame:
    """Find the periodic runs of every text and write each of them once.

    Words are runs of characters other than ASCII white space.  A run is a stretch of words with
    smallest period q, of 4q words and 6 words at least, that no neighbouring word extends.  Adds
    ``runs_col``: the runs' ``start`` (words counted from 0), ``length`` and ``period``, by start and
    period; and ``collapsed_col``: the words that no run holds after its first q words, joined by one
    space.  All rows and columns stay, repeated rows too, and columns of these names are replaced.
    Null and empty texts have no runs and collapse to an empty text; an empty table gives an empty
    result.  Memory grows with the longest stretch in which words keep repeating, by about a
    kilobyte a word.
    """
    text = free_name(docs, "whole_text")
    docs = docs.withColumn(text, F.col(text_col)).drop(runs_col, collapsed_col)
    kept = [c for c in docs.columns if c != text]

    def run(batches):
        for part in text_slices(batches, text):
            runs, collapsed = _collapse(part.column(text))
            found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rows] for rows in runs],
                             pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), found, collapsed],
                                             names=[*kept, runs_col, collapsed_col])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(runs_col, RUNS),
                                              T.StructField(collapsed_col, T.StringType())]))


def run_digests(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each document of ``collapse_runs``: how many runs it has, the longest of them, and
    digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then that of the smaller period; without runs the
    longest is null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    start, period = -best["col2"], -best["col3"]
    return collapsed.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), best["length"].alias("length"),
        period.alias("period"), F.floor(best["length"] * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
