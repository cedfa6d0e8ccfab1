"""Packing against the tokenizer itself and a search for the least number of sequences."""

from __future__ import annotations

import os
from functools import cache
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from legajo.llm.sequence_packing import (TOKENIZER_FILE, WordEncoder, filled_sequences, pack_pieces,
                                         plan_sequences, token_pieces)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
ODD_TEXTS = ["I'LL don't 'sun x's 12.50$, (a)b", "ÀÉ é̸ xy \x1c a\x1cb\x85c d", "İstanbul ΑΣ ΣΑΣ ß",
             "<|endoftext|> a<|startoftext|>b", "\x00\x7f tab\tnew\nline", "日本語 テキスト 123", "", "  "]


def test_words_encode_as_the_tokenizer_does_whole_texts():
    with open(FILE, "rb") as f:
        definition = f.read()
    whole = Tokenizer.from_buffer(definition)
    whole.encode_special_tokens = True
    texts = [*ODD_TEXTS, " ".join(ODD_TEXTS), "long text, " * 100_000]
    got = WordEncoder(definition).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]


def test_every_letter_encodes_as_the_tokenizer_does():
    with open(FILE, "rb") as f:
        definition = f.read()
    whole, encoder = Tokenizer.from_buffer(definition), WordEncoder(definition)
    for letter in map(chr, [*range(0x500), 0xE000, 0x2019, 0x4E00, 0x1F600]):
        text = f"{letter} a{letter}B {letter}'S1{letter}, '{letter}'LL {letter}{letter}."
        ids = np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, hex(ord(letter))


def test_accented_words_need_no_slow_normalizer():
    with open(FILE, "rb") as f:
        encoder = WordEncoder(f.read())
    tokenizer, seen = encoder.tokenizer, []
    encoder.tokenizer = SimpleNamespace(
        model=tokenizer.model, pre_tokenizer=tokenizer.pre_tokenizer,
        normalizer=SimpleNamespace(normalize_str=lambda text: seen.append(text) or tokenizer.normalizer.normalize_str(text)))
    encoder.encode(["Été, señor! Straße Привет 日本"])
    assert not set("éñßи") & set("".join(seen)) and "日本" in seen


def least_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """By trying every sequence for each piece."""
    @cache
    def rest(at: int, fills: tuple[int, ...]) -> int:
        if at == len(lengths):
            return len(fills)
        tries = {tuple(sorted(fills[:k] + (fill + lengths[at],) + fills[k + 1:]))
                 for k, fill in enumerate(fills) if fill + lengths[at] <= capacity}
        return min(rest(at + 1, new) for new in tries | {tuple(sorted((*fills, lengths[at])))})
    return rest(0, ())


def test_plans_place_every_piece_once_in_few_sequences():
    rng = np.random.default_rng(3)
    over = 0
    for _ in range(150):
        capacity = int(rng.integers(4, 30))
        lengths = rng.integers(1, capacity + 1, rng.integers(0, 9))
        counts = np.bincount(lengths, minlength=capacity + 1)
        plan, total = plan_sequences(counts)
        places = {}
        for row in plan:
            for rank in range(row.each * row.sequences):
                places[row.length, row.first + rank] = (row.sequence + rank // row.each, row.offset + rank % row.each * row.length)
        assert sorted(places) == [(n, k) for n, count in enumerate(counts) for k in range(count)]
        taken = sorted((*place, key[0]) for key, place in places.items())
        for (a, start, length), (b, after, _) in zip(taken, taken[1:]):
            assert after == (start + length if a == b else 0)
        assert all(start + length <= capacity for _, start, length in taken)
        least = least_sequences(tuple(sorted(map(int, lengths), reverse=True)), capacity)
        assert total <= least + 1
        over += total > least
    assert over <= 3


def test_sequences_hold_the_tokens_of_all_documents(spark):
    texts = [*ODD_TEXTS, None, *["same text"] * 60, *(" ".join(["word"] * n) for n in range(0, 90, 3))]
    docs = spark.createDataFrame([(i % 80, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = token_pieces(docs.repartition(4), FILE, capacity=20).cache()
    packed = pack_pieces(pieces, capacity=20).cache()
    assert packed.count() == pieces.count() and packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in filled_sequences(packed).collect()}
    assert all(0 < len(ids) <= 80 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == 4 * pieces.agg(F.sum("length")).first()[0]
    for r in packed.collect():
        at = 4 * r["offset"]
        assert sequences[r["sequence_id"]][at:at + 4 * r["length"]] == bytes(r["ids"])
        assert r["start"] == 20 * r["piece"]
    tokens = sum(map(len, sequences.values())) // 4
    assert len(sequences) <= -(-tokens // 20) + 2
    assert pack_pieces(token_pieces(docs.filter(F.lit(False)), FILE)).count() == 0
