"""Packing documents into as few training sequences of fixed length as possible.

Only how many pieces there are of each length decides the packing, so the driver plans with these
counts alone, of which there are never more than a sequence has tokens.  Starting from the longest
pieces, gaps are looked up in an index of single lengths and of sums of two and three, and combinations that
fill a gap exactly are used as often as their lengths last.  What has no exact complement goes to the
fullest sequence that it fits in.  Tasks then look up the place of each piece by its length and rank.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from legajo.llm.tables import free_name, read_corpus_table, stored, text_slices

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces of one length are numbered in groups of about this many.
GROUP_PIECES = 100_000

# Words of these characters alone, with the letters of Latin and Cyrillic alphabets, are put in lower case and
# split here as the tokenizer would, which takes it far longer.
_PLAIN_WORD = "^[!-~À-ÖØ-öø-įı-ſЀ-џ]*$"
# The tokenizer's split pattern for such words, one on each line.
_PLAIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\uffff]+|[0-9]|\n|[^a-z0-9\n\x80-\uffff]+")
# These bound a worker's memory: pieces of words remembered, bytes of texts encoded in one go, and characters
# of one text, which is cut only at white space since the tokenizer joins nothing across it.
PIECES_REMEMBERED = 1_000_000
SLICE_BYTES = 8 << 20
LONG_TEXT = 1_000_000
_TEXT_PART = re.compile(rf"(?s).{{1,{LONG_TEXT}}}[^ \t\n\x0b\x0c\r]*")
# Stands for the end of a word among ids.
_WORD_END = 2**32 - 1


class PieceIds(dict):
    """Token ids of normalized pieces of words, found when first asked for; a line feed ends a word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"\n": _WORD_END.to_bytes(4, "little")})
        self.byte_letters, self.tokenize = tokenizer.pre_tokenizer[1], tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else self.byte_letters.pre_tokenize_str(piece)[0][0]
        ids = self[piece] = b"".join([token.id.to_bytes(4, "little") for token in self.tokenize(letters)])
        return ids


class WordEncoder:
    """Encodes texts as a ``tokenizers`` definition says, each distinct word of a batch once."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.splitter = self.tokenizer.pre_tokenizer[0]
        self.pieces = PieceIds(self.tokenizer)

    def _joined_ids(self, pieces: list[str]) -> pa.Array:
        """Token ids of words whose ``pieces`` are listed with a line feed after each word."""
        if len(self.pieces) > PIECES_REMEMBERED:
            self.pieces = PieceIds(self.tokenizer)
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), dtype="<u4")
        ends = np.flatnonzero(ids == _WORD_END)
        offsets = np.append(0, 4 * (ends - np.arange(len(ends)))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != _WORD_END])])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Token ids of each word."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        other = pc.invert(plain)
        lines = pa.concat_arrays([words.filter(plain), pa.array([""])])
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_py()
        normal = map(self.tokenizer.normalizer.normalize_str, words.filter(other).to_pylist())
        split = [piece for word in normal for piece in (*(p for p, _ in self.splitter.pre_tokenize_str(word)), "\n")]
        ids = pc.replace_with_mask(pa.nulls(len(words), pa.binary()), plain, self._joined_ids(_PLAIN_PIECE.findall(lines.lower())))
        return pc.replace_with_mask(ids, other, self._joined_ids(split))

    def _encode(self, texts: list[str]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        found = words.values.dictionary_encode()
        ids = self._word_ids(found.dictionary).take(found.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"").to_pylist()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers, names of special tokens as text."""
        out = self._encode([text if len(text) <= LONG_TEXT else "" for text in texts])
        for k, text in enumerate(texts):
            if len(text) > LONG_TEXT:
                out[k] = b"".join([self._encode([part.group()])[0] for part in _TEXT_PART.finditer(text)])
        return out


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """The encoder that all tasks of a Python worker share, with the pieces it remembers."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Replace ``text_col`` by the document's tokens, cut into pieces only where it has over ``capacity``.

    Each document ends with ``end_id``, so null and empty texts have one token.  Adds ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers); columns of these names are replaced.
    """
    text = free_name(docs, "whole_text")
    added = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType()}
    docs = docs.withColumn(text, F.col(text_col)).drop(text_col, *added)
    kept = [c for c in docs.columns if c != text]
    with open(tokenizer_file, "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoder = word_encoder(definition.value)
        end = int(end_id).to_bytes(4, "little")
        for part in text_slices(batches, text, SLICE_BYTES):
            row, rows = [], []
            for k, ids in enumerate(encoder.encode(pc.fill_null(part.column(text), "").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    row.append(k)
                    cut = ids[at:at + 4 * capacity]
                    rows.append((piece, at // 4, len(cut) // 4, cut))
            found = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*(found.column(c) for c in kept), *(pa.array(x, t) for x, t in zip(
                    zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.binary())))], names=[*kept, *added])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(c, t) for c, t in added.items())]))


class LengthSums:
    """Lengths still to be had, indexed by themselves and by the sums of two and three of them."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.pair = np.zeros(len(left), dtype=np.int64)
        for a in np.flatnonzero(left):
            others = np.flatnonzero(left[:len(left) - a])
            self.pair[a + others] = np.maximum(a, others)

    def _pair(self, total: int) -> list[int]:
        """Two lengths of the given sum, the longer one as long as possible."""
        longer = int(self.pair[total])
        while longer:
            other = total - longer
            if self.left[longer] and self.left[other] > (longer == other):
                return [longer, other]
            both = (self.left[1:total] > 0) & (self.left[total - 1:0:-1] > 0)
            if total % 2 == 0:
                both[total // 2 - 1] = self.left[total // 2] > 1
            found = np.flatnonzero(both)
            longer = self.pair[total] = int(found[-1]) + 1 if len(found) else 0
        return []

    def exactly(self, gap: int, most: int) -> list[int]:
        """At most ``most`` lengths that fill ``gap``, or none."""
        if self.left[gap]:
            return [gap]
        found = self._pair(gap) if most > 1 else []
        if found or most < 3:
            return found
        firsts = np.flatnonzero((self.left[1:gap] > 0) & (self.pair[gap - 1:0:-1] > 0)) + 1
        for a in firsts[::-1].tolist():
            self.left[a] -= 1
            found = self._pair(gap - a)
            self.left[a] += 1
            if found:
                return [a, *found]
        return []


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The plan of fewest sequences among those that fill gaps exactly by up to three, two or one pieces
    or by best fit alone, which suits lengths that are mostly over half a sequence."""
    return min((plan_fills(counts, most) for most in (3, 2, 1, 0)), key=lambda plan: plan[1])


def plan_fills(counts: np.ndarray, most: int) -> tuple[np.ndarray, int]:
    """Where pieces go, from how many there are of each length; ``counts[n]`` for length n, the last
    one being that of a whole sequence.

    Each row stands for ``sequences`` sequences that take ``each`` pieces of one ``length`` from
    ``offset`` on: ``length``, ``first`` (rank of the first such piece), ``sequences``, ``each``,
    ``sequence`` (number of the first one) and ``offset``.  Also returns the number of sequences.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, dtype=np.int64)
    rows, total = [], 0
    alone = np.zeros(capacity + 1, dtype=np.int64) if most else left.copy()

    def put(length, each, sequences, sequence, offset):
        rows.append((length, used[length], sequences, each, sequence, offset))
        used[length] += each * sequences

    sums = LengthSums(left) if most else None
    while most and left.any():
        longest = int(np.flatnonzero(left)[-1])
        chosen, gap, length = Counter(), capacity, longest
        while length and (not chosen or gap > most * length):
            # so many that the rest takes at most ``most`` of them
            some = int(min(left[length], max(-(-gap // length) - most, 0 if chosen else 1)))
            if some:
                chosen[length] += some
                gap -= some * length
            length = int(np.flatnonzero(left[:length])[-1]) if left[:length].any() else 0
        for n, each in chosen.items():
            left[n] -= each
        rest = sums.exactly(gap, most) if gap else []
        for n, each in chosen.items():
            left[n] += each
        if gap and not rest:
            alone[longest], left[longest] = left[longest], 0
            continue
        chosen.update(rest)
        sequences, offset = int(min(left[n] // each for n, each in chosen.items())), 0
        for n, each in chosen.items():
            put(n, each, sequences, total, offset)
            left[n] -= each * sequences
            offset += each * n
        total += sequences

    gaps, by_gap = [], {}

    def leave(gap, sequence, sequences):
        if gap and sequences:
            if gap not in by_gap:
                insort(gaps, gap)
            by_gap.setdefault(gap, []).append((sequence, sequences))

    for length in np.flatnonzero(alone)[::-1].tolist():
        pieces = int(alone[length])
        while pieces:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-pieces // (capacity // length))
                leave(capacity, total, new)
                total += new
                continue
            gap = gaps[at]
            sequence, sequences = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            each = min(gap // length, pieces)
            taken = min(sequences, pieces // each)
            put(length, each, taken, sequence, capacity - gap)
            pieces -= each * taken
            leave(gap - each * length, sequence, taken)
            leave(gap, sequence + taken, sequences - taken)
    names = ("length", "first", "sequences", "each", "sequence", "offset")
    return np.rec.fromrecords(sorted(rows) or [(0,) * 6], names=names)[:len(rows)], total


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """Add the sequence that each piece goes to (``sequence_id``) and its place there (``offset``).

    Pieces have 1 to ``capacity`` tokens, and sequences are filled from 0 without gaps.  Rows
    may repeat.  ``pieces`` is read several times, so callers pass a stored table.  An empty table gives an
    empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy(length_col).count().collect():
        counts[length] = count
    plan, _ = plan_sequences(counts)
    shift = 62 - capacity.bit_length()
    shared = pieces.sparkSession.sparkContext.broadcast((plan, (plan["length"] << shift) + plan["first"]))

    columns = pieces.columns
    group, place, before = (free_name(pieces, c) for c in ("group", "place", "before"))
    groups = int(counts.sum()) // GROUP_PIECES + 1
    grouped = pieces.withColumn(group, F.pmod(F.xxhash64(*columns), F.lit(groups)))
    upto = Window.partitionBy(length_col).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy(length_col, group).agg(F.count(F.lit(1)).alias(before))
             .withColumn(before, F.coalesce(F.sum(before).over(upto), F.lit(0))))
    within = Window.partitionBy(length_col, group).orderBy(*columns)
    ranked = (grouped.withColumn(place, F.row_number().over(within) - 1).join(sizes, [length_col, group])
              .select(*columns, (F.col(before) + F.col(place)).alias(place)))

    def run(batches):
        plan, keys = shared.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in (length_col, place))
            row = plan[np.searchsorted(keys, (length << shift) + rank, side="right") - 1]
            rank = rank - row["first"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(row["sequence"] + rank // row["each"]),
                 pa.array(row["offset"] + rank % row["each"] * length)], names=[*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(run, T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                                                T.StructField("offset", T.LongType())]))


def filled_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.concat_ws("", F.transform(parts, lambda p: F.hex(p["ids"]))).alias("ids")).select(
        "sequence_id", F.unhex("ids").alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "token_pieces"))
