"""Exact deduplication with an extendible-hash index on shared files.

Texts are indexed by the first 60 bits of their SHA-256 digest.  The directory starts as one
bucket and doubles where a bucket is overfull, until every bucket fits; owner tasks then take
ranges of buckets, chain entries of equal key, compare their bytes, and write their part of the
index to shared storage.  Copies are combined before they are sent to an owner, so a text with
any number of copies reaches it a few times for each task that read them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm.tables import read_corpus_table, small_batches, stored, text_slices

KEY_BITS = 60
BUCKET_TEXTS = 16_384
# Above so many buckets on average they hold more texts instead, so the directory stays small.
MAX_BUCKETS = 1 << 15
# Buckets that one owner task takes; they are read in order, one text after the other.
OWNER_BUCKETS = 8
# Prefix bits counted in one pass over the keys; deeper buckets take another pass.
BITS_PER_PASS = 12


def digest_key(sha256: Column) -> Column:
    """The first 60 bits of a binary SHA-256 digest as a long."""
    return F.conv(F.substring(F.hex(sha256), 1, KEY_BITS // 4), 16, 10).cast("long")


def pass_bits(overfull: int, largest: int, bucket_texts: int) -> int:
    """Further bits to count for ``overfull`` buckets, of which the fullest has ``largest`` keys."""
    needed = (largest // bucket_texts).bit_length()
    return min(BITS_PER_PASS, max(1, needed, BITS_PER_PASS - (overfull - 1).bit_length()))


def build_directory(keys: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> list[int]:
    """First key of every bucket, in order, for a table of distinct ``key`` values.

    A bucket with over ``bucket_texts`` keys splits in two by its next bit.  Only counts by prefix
    reach the driver: 4096 in a pass, or about as many as there will be buckets if those are more.
    """
    done, overfull, depth, largest = [], [0], 0, 0
    while overfull:
        bits = min(pass_bits(len(overfull), largest, bucket_texts), KEY_BITS - depth)
        prefix = F.shiftright("key", KEY_BITS - depth)
        below = keys.filter(prefix.isin(overfull)) if depth else keys
        counts = dict(below.groupBy(F.shiftright("key", KEY_BITS - depth - bits).alias("p"))
                      .agg(F.count(F.lit(1)).alias("n")).collect())
        if not depth:
            bucket_texts = max(bucket_texts, sum(counts.values()) // MAX_BUCKETS)
        again, largest = [], 0
        for root in overfull:
            leaves = np.array([counts.get((root << bits) + i, 0) for i in range(1 << bits)], dtype=np.int64)
            sums = np.concatenate([[0], np.cumsum(leaves)])
            split = [(0, 1 << bits)]
            while split:
                a, b = split.pop()
                if sums[b] - sums[a] <= bucket_texts or depth + bits == KEY_BITS and b - a == 1:
                    done.append(((root << bits) + a) << (KEY_BITS - depth - bits))
                elif b - a == 1:
                    again.append((root << bits) + a)
                    largest = max(largest, int(sums[b] - sums[a]))
                else:
                    split += [(a, (a + b) // 2), ((a + b) // 2, b)]
        overfull, depth = again, depth + bits
    return sorted(done)


def _larger_id(a: int | None, b: int | None) -> int | None:
    return a if b is None or a is not None and a >= b else b


def _combine(starts: np.ndarray):
    """Entries of equal bytes within a slice of rows become one, with its bucket and key."""
    def run(batches):
        for part in text_slices(batches, "text", 8 << 20):
            ids = part.column("id").to_pylist()
            found: dict[bytes, list] = {}
            for doc, text in zip(ids, pc.fill_null(part.column("text"), "").cast(pa.binary()).to_pylist()):
                entry = found.setdefault(text, [doc, 0])
                entry[0] = _larger_id(entry[0], doc)
                entry[1] += 1
            digests = [hashlib.sha256(t).digest() for t in found]
            keys = np.array([int.from_bytes(d[:8], "big") >> 4 for d in digests], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.searchsorted(starts, keys, side="right") - 1).astype(np.int32)),
                 pa.array(keys), pa.array(digests, pa.binary()), pa.array(found, pa.binary()),
                 pa.array([e[0] for e in found.values()], pa.int64()),
                 pa.array([e[1] for e in found.values()], pa.int64())],
                names=["bucket", "key", "sha256", "bytes", "keep_id", "group_size"])
    return run


def _chain(batches):
    """Chain entries of equal key, which arrive in order of key, and merge those of equal bytes."""
    key, chain = None, []

    def closed():
        if len({entry[0] for entry in chain}) < len(chain):
            raise ValueError("two different texts share a SHA-256 digest")
        return chain

    def batch(entries):
        return pa.RecordBatch.from_arrays(
            [pa.array([e[0] for e in entries], pa.binary()), pa.array([e[2] for e in entries], pa.int64()),
             pa.array([e[3] for e in entries], pa.int64())], names=["sha256", "keep_id", "group_size"])

    for part in text_slices(batches, "bytes", 8 << 20):
        out = []
        for k, sha, data, keep, size in zip(*(part.column(c).to_pylist() for c in
                                              ("key", "sha256", "bytes", "keep_id", "group_size"))):
            if k != key:
                out += closed()
                key, chain = k, []
            same = next((e for e in chain if e[1] == data), None)
            if same:
                same[2], same[3] = _larger_id(same[2], keep), same[3] + size
            else:
                chain.append([sha, data, keep, size])
        yield batch(out)
    yield batch(closed())


def build_index(docs: DataFrame, keys: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """The index on shared files: ``sha256``, ``keep_id`` and ``group_size`` of each distinct text."""
    starts = np.array(build_directory(keys, bucket_texts), dtype=np.int64)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = min(len(starts), max(partitions, len(starts) // OWNER_BUCKETS))
    entries = docs.select("id", "text").transform(small_batches).mapInArrow(
        _combine(starts), "bucket int, key long, sha256 binary, bytes binary, keep_id long, group_size long")
    owner = F.floor(F.col("bucket") * owners / len(starts)).cast("int")
    owned = entries.repartitionById(owners, owner).sortWithinPartitions("key", "sha256")
    return stored(owned.transform(small_batches).mapInArrow(_chain, "sha256 binary, keep_id long, group_size long"), "text_index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal byte for byte; of each group the largest id stays.

    Returns one row for each row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Null counts as empty text.  Rows that repeat an id count as copies and are
    kept or dropped together; a null id stays only where no copy has another.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digests = stored(docs.select("id", F.unhex(F.sha2("text", 256)).alias("sha256")), "text_digests")
    index = build_index(docs, digests.select(digest_key(F.col("sha256")).alias("key")).distinct())
    return digests.join(index, "sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(read_corpus_table(spark, tables_dir, "documents"))
