"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Every task cuts its texts with the tokenizer's split pattern and encodes each distinct match
once.  A recursive query holds one row for each token position of those matches, joins
neighbouring tokens to the merge table, and contracts the leftmost pair of least rank of each
match until none is left.  As each step of the query goes over all tokens of a match, the rare matches
of hundreds of bytes contract the same pairs from a heap.  Decoding joins token positions to the vocabulary and aggregates the
bytes in order.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.tables import read_corpus_table, small_batches, stored, text_slices

# The split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# These bound a task's memory and do not change results: matches encoded by one recursive query,
# tokens decoded by one query, matches remembered, and characters of a text cut in one go.
WORDS_PER_QUERY = 20_000
TOKENS_PER_QUERY = 250_000
WORDS_REMEMBERED = 150_000
LONG_TEXT = 1_000_000
# Matches of more bytes are contracted from a heap.
LONG_WORD = 256

# ``after`` is the position of the token to the right, ``beyond`` that of the one after it.
_ENCODE = """
WITH RECURSIVE state(word, pos, after, token, step) AS (
    SELECT word, pos, pos + 1, token, 0 FROM start
    UNION ALL
    SELECT s.word, s.pos, CASE WHEN s.pos = best.pos THEN best.beyond ELSE s.after END,
           CASE WHEN s.pos = best.pos THEN best.merged ELSE s.token END, s.step + 1
    FROM state s
    JOIN (SELECT word, unnest(arg_min({pos: pos, after: after, beyond: beyond, merged: merged},
                                      merged::BIGINT << 32 | pos))
          FROM (SELECT l.word, l.pos, l.after, r.after AS beyond, merges.merged
                FROM state l
                JOIN state r ON r.word = l.word AND r.pos = l.after
                JOIN merges ON merges.left_id = l.token AND merges.right_id = r.token)
          GROUP BY word) best ON best.word = s.word
    WHERE s.pos <> best.after
)
SELECT word, list(token ORDER BY pos) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

_DECODE = """
SELECT doc, string_agg(chars, '')
FROM (SELECT doc, chars FROM tokens JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY doc
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that joins to another one."""
    splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items()
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    left, right, merged = (pa.array(x, pa.int32()) for x in zip(*splits))
    return pa.table({"left_id": left, "right_id": right, "merged": merged})


class BytePairCoder:
    """Encodes and decodes texts with one in-process DuckDB connection of bounded memory."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, merges: pa.Table | None = None):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        # One character a byte, so that text aggregates can join tokens that cut characters.
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()),
                               "chars": pa.array(t.decode("latin-1") for t in ranks)})
        for name, rows in (("merges", merges or merge_table(ranks)), ("vocabulary", vocabulary)):
            self.db.register("incoming", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
            self.db.unregister("incoming")

    def close(self) -> None:
        """Give back the memory of the connection and of remembered matches."""
        self.db.close()
        self.known, self.older = {}, {}

    def _contract(self, word: bytes) -> bytes:
        """Ids of a long match: its leftmost pair of least rank contracts until none is left."""
        tokens: list[bytes | None] = [word[k:k + 1] for k in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(rank, k, word[k:k + 2]) for k in range(len(word) - 1) if (rank := self.ranks.get(word[k:k + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, merged = heappop(heap)
            right = after[left]
            if tokens[left] is None or right == len(word) or tokens[left] + tokens[right] != merged:
                continue
            tokens[left], tokens[right] = merged, None
            after[left] = beyond = after[right]
            if beyond < len(word):
                before[beyond] = left
            for a, b in ((before[left], left), (left, beyond)):
                if a >= 0 and b < len(word) and (rank := self.ranks.get(tokens[a] + tokens[b])) is not None:
                    heappush(heap, (rank, a, tokens[a] + tokens[b]))
        return np.array([self.ranks[t] for t in tokens if t is not None], dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, as little-endian 32-bit integers."""
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        ends = np.cumsum(lengths)
        start = pa.table({
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": (np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)).astype(np.int32),
            "token": self.single[np.frombuffer(b"".join(data), dtype=np.uint8)]})
        self.db.register("start", start)
        tokens = self.db.sql(_ENCODE).to_arrow_table()["tokens"].combine_chunks()
        self.db.unregister("start")
        ids = tokens.flatten().to_numpy().astype("<u4").tobytes()
        cuts = (np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())]) * 4).tolist()
        self.known.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def _remember(self, words: set[str]) -> None:
        """Bring the ids of all ``words`` into ``known``, encoding those not met before."""
        if len(self.known) > WORDS_REMEMBERED:
            self.known, self.older = {}, self.known
        new = []
        for word in words - self.known.keys():
            ids = self.older.get(word)
            if ids is None:
                whole = self.ranks.get(word.encode())
                ids = None if whole is None else whole.to_bytes(4, "little")
            if ids is None and len(word) > LONG_WORD // 4 and len(data := word.encode()) > LONG_WORD:
                ids = self._contract(data)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        new.sort(key=len)
        for i in range(0, len(new), WORDS_PER_QUERY):
            self._learn(new[i:i + WORDS_PER_QUERY])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        out = [b""] * len(texts)
        pieces = {i: self.pattern.findall(t) for i, t in enumerate(texts) if len(t) <= LONG_TEXT}
        self._remember(set().union(*pieces.values()))
        for i, words in pieces.items():
            out[i] = b"".join(map(self.known.__getitem__, words))
        for i in range(len(texts)):
            if i not in pieces:
                matches = (m.group() for m in self.pattern.finditer(texts[i]))
                parts = []
                while words := list(islice(matches, LONG_TEXT // 4)):
                    self._remember(set(words))
                    parts.append(b"".join(map(self.known.__getitem__, words)))
                out[i] = b"".join(parts)
        return out

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's token ids stand for."""
        parts: list[list[bytes]] = [[] for _ in ids]
        ends = np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)
        tokens = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
        for at in range(0, len(tokens), TOKENS_PER_QUERY):
            pos = np.arange(at, min(at + TOKENS_PER_QUERY, len(tokens)))
            rows = pa.table({"doc": np.searchsorted(ends, pos, side="right"), "pos": pos,
                             "id": tokens[at:at + TOKENS_PER_QUERY]})
            self.db.register("tokens", rows)
            for doc, chars in self.db.execute(_DECODE).fetchall():
                parts[doc].append(chars.encode("latin-1"))
            self.db.unregister("tokens")
        return [b"".join(p) for p in parts]


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``: binary, the ids as little-endian unsigned 32-bit integers.

    Texts are encoded whole and without special tokens; null and empty texts give no ids.  All
    other columns and all rows stay.  An existing column named like ``ids_col`` is replaced.
    """
    return _map_column(df, rank_file, pattern, text_col, ids_col,
                       lambda coder, column: coder.encode(pc.fill_null(column, "").to_pylist()))


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``bytes_col``: the bytes that the ids in ``ids_col`` stand for (none for null)."""
    copied = df.drop(bytes_col).withColumn(bytes_col, F.col(ids_col))
    return _map_column(copied, rank_file, pattern, bytes_col, bytes_col,
                       lambda coder, column: coder.decode(pc.fill_null(column, b"").to_pylist()))


def _map_column(df, rank_file, pattern, source, target, convert) -> DataFrame:
    with open(rank_file, "rb") as f:
        ranks = parse_ranks(f.read())
    shared = df.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))
    kept = [c for c in df.columns if c != source and c != target]

    def run(batches):
        ranks, merges = shared.value
        coder = BytePairCoder(ranks, pattern, merges)
        for part in text_slices(batches, source):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array(convert(coder, part.column(source)), pa.binary())],
                names=[*kept, target])
        coder.close()

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(target, T.BinaryType())])
    return df.transform(small_batches).mapInArrow(run, schema)


def default_rank_file() -> str:
    """The 50k rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digest of every document, and the digest of what its tokens decode to."""
    rank_file = rank_file or default_rank_file()
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(encoded_and_decoded(docs, rank_file)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encoded_and_decoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``, and ``decoded``: the bytes that they stand for.

    Ids are stored in between, so that a task has one Python worker and not two that wait for each other.
    """
    return decode_ids(stored(encode_texts(docs, rank_file), "token_ids"), rank_file)


def token_digests(coded: DataFrame) -> DataFrame:
    """Count and digests of ids and decoded bytes in place of the bytes themselves."""
    return coded.withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256)}).drop("token_ids", "decoded")
