"""Language identification with one bit-sliced Bloom filter for all languages.

Each slot of the filter holds a bitmask with one bit for each language.  The masks at an n-gram's
slots, ANDed, name every language that contains it; a text's bits are counted for each language,
corrected for the filter's false positives, and the largest share decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legajo.llm.shingles import mix, text_buffer
from legajo.llm.tables import read_corpus_table, text_slices

GRAM_BYTES = 5
SLOT_BITS = 21
PROBES = 2
# A mask of 64 bits for every 64 languages; their numbers take a byte.
MASK_BITS = 64
MAX_LANGUAGES = 256
# The filter learns from at most this many documents of each language, drawn by hash of their id.
TRAINING_DOCUMENTS = 1_500
# An n-gram belongs to a language if as many of its n training documents hold it as the fourth root of n.
LEAST_POWER = 0.25
UNDETERMINED = "und"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as integers, and the text each belongs to.

    Texts are taken in lower case with every run of ASCII characters that are no letters as one
    space; an n-gram is five bytes of UTF-8.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    data, cuts = text_buffer(pc.binary_join_element_wise("  ", lowered, "  ", ""))
    letter = _LETTER[data]
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(cuts))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[cuts[:-1]] = True
    data, doc = np.where(letter, data, 32)[keep].astype(np.uint64), doc[keep]
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    n = len(data) - GRAM_BYTES + 1
    grams = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM_BYTES):
        grams |= data[k:k + n] << np.uint64(8 * k)
    inside = doc[:n] == doc[GRAM_BYTES - 1:]
    return grams[inside], doc[:n][inside]


def gram_slots(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams + np.uint64(1))
    return [(h >> np.uint64(SLOT_BITS * k)) & np.uint64((1 << SLOT_BITS) - 1) for k in range(PROBES)]


@dataclass
class LanguageFilter:
    """Languages in order of their bits, most frequent first, and the bitmasks of all slots, those of
    the first 64 languages before those of the next."""
    languages: list[str]
    masks: np.ndarray

    def __post_init__(self):
        filled = np.array([self._has(self.masks.reshape(-1, 1 << SLOT_BITS)[k // MASK_BITS], k).mean()
                           for k in range(len(self.languages))])
        self.false_share = filled ** PROBES

    def _has(self, masks: np.ndarray, language: int) -> np.ndarray:
        return (masks >> masks.dtype.type(language % MASK_BITS)) & 1

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and how much of its evidence points to it, from 0 to 1."""
        n = len(texts)
        grams, doc = text_grams(texts)
        slots = gram_slots(grams)
        total = np.maximum(np.bincount(doc, minlength=n), 1)
        shares = np.empty((n, max(1, len(self.languages))))
        shares[:] = 0
        for k, false in enumerate(self.false_share):
            if k % MASK_BITS == 0:
                found = np.bitwise_and.reduce([self.masks[(k // MASK_BITS << SLOT_BITS) + s.astype(np.int64)] for s in slots])
            hits = np.bincount(doc, weights=self._has(found, k), minlength=n) / total
            shares[:, k] = np.clip((hits - false) / max(1 - false, 1e-9), 0, 1)
        best = shares.argmax(1)
        score = shares.max(1) / np.maximum(shares.sum(1), 1e-9)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            lettered = np.zeros(n, dtype=bool)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                np.where(lettered, score, 0.0))


def train_language_filter(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                          max_documents: int = TRAINING_DOCUMENTS) -> LanguageFilter:
    """Learn which n-grams each language contains from rows with a language and a text."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES + 1).collect()
    languages = [r["lang"] for r in counts]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the filter holds at most {MAX_LANGUAGES} languages")
    dtype = np.uint8 if len(languages) <= 8 else np.uint64
    if not languages:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, dtype))
    # Hashes below this share of their range select about max_documents of each language.
    codes = {r["lang"]: (k, min(1.0, max_documents / r["count"])) for k, r in enumerate(counts)}
    table = spark.createDataFrame([(lang, k, share) for lang, (k, share) in codes.items()],
                                  "lang string, code int, share double")
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    sample = docs.join(F.broadcast(table), "lang").filter(draw < F.col("share")).select("code", "text")

    def grams(batches):
        for part in text_slices(batches, "text", 4 << 20):
            found, doc = text_grams(part.column("text"))
            code = np.asarray(part.column("code"))[doc].astype(np.uint64)
            # once for each document that holds it
            order = np.lexsort((doc, found))
            found, doc, code = found[order], doc[order], code[order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
            keys, n = np.unique(found[new] << np.uint64(8) | code[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                                             names=["key", "n"])

    def slots(batches):
        for part in batches:
            keys = np.asarray(part.column("key")).view(np.uint64)
            language = keys & np.uint64(255)
            bits = np.uint64(1) << (language % np.uint64(MASK_BITS))
            first = language // np.uint64(MASK_BITS) << np.uint64(SLOT_BITS)
            where = [first + slot for slot in gram_slots(keys >> np.uint64(8))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(where).astype(np.int64)),
                                              pa.array(np.tile(bits, PROBES).view(np.int64))], names=["slot", "mask"])

    least = [round(min(r["count"], max_documents) ** LEAST_POWER) for r in counts]
    least = F.element_at(F.array(*map(F.lit, least)), (F.col("key").bitwiseAND(255) + 1).cast("int"))
    common = (sample.mapInArrow(grams, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
              .filter(F.col("n") >= least))
    filled = (common.select("key").mapInArrow(slots, "slot long, mask long")
              .groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    masks = np.zeros(-(-len(languages) // MASK_BITS) << SLOT_BITS, dtype)
    masks[filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64).astype(dtype)
    return LanguageFilter(languages, masks)


def identify_language(docs: DataFrame, model: LanguageFilter, text_col: str = "text", lang_col: str = "lang_pred",
                      score_col: str = "score") -> DataFrame:
    """Replace ``text_col`` by a language and its score; ``und`` and 0 without any letter.

    All other columns and all rows stay, repeated ones too; of equally likely languages the more frequent one counts.
    An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in (text_col, lang_col, score_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in text_slices(batches, text_col):
            lang, score = shared.value.predict(part.column(text_col))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(lang, pa.string()),
                                              pa.array(score, pa.float64())], names=[*kept, lang_col, score_col])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(lang_col, T.StringType()),
                                              T.StructField(score_col, T.DoubleType())]))


def is_held_out(id_col: str = "doc_id") -> Column:
    """A third of documents, by checksum of their id, that no filter learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document from a filter learned on the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    model = train_language_filter(docs.filter(~is_held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
