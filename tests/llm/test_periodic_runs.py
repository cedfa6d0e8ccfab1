"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from legajo.llm.periodic_runs import collapse_runs, periodic_runs, run_digests


def runs_by_search(words: list) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(6, 4 * period):
                run = words[start:start + length]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[str]:
    words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 60))]
    if len(words) > 8 and rng.random() < 0.6:
        period, start = rng.randint(1, 6), rng.randint(0, len(words) // 2)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(4)
    for _ in range(1500):
        words = made_up_words(rng)
        assert periodic_runs([ord(w) for w in words]) == runs_by_search(words), words


def test_texts_collapse_to_words_outside_repetitions(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t "]).join(made_up_words(rng)) for _ in range(300)]
    huge = "w" * 1_200_000
    texts += [None, "", " \n", "x", "é ñ " * 9, " ".join([huge] * 7), "A a " * 3, "  " * 8,
              " ".join(f"w{i}" for i in range(5000)) + " go go go go go go go"]
    docs = spark.createDataFrame([(i, t, f"r{i}") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in collapse_runs(docs.repartition(3)).collect()}
    digests = {r["doc_id"]: r for r in run_digests(collapse_runs(docs)).collect()}
    assert len(rows) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").translate({c: " " for c in b"\t\n\x0b\x0c\r"}).split(" ") if w]
        want = runs_by_search(words) if len(words) < 4000 else [(5000, 7, 1)]
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in want)]
        assert [tuple(r) for r in rows[i]["runs"]] == want
        assert rows[i]["collapsed"] == " ".join(kept)
        assert digests[i]["n_runs"] == len(want)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(digests[i][c] for c in ("start", "length", "period")) == best
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        assert digests[i]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        if want:
            assert digests[i]["exponent_milli"] == 1000 * best[1] // best[2]


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 8, 7), (1, "a " * 8, 7), (None, None, None)],
                                 "doc_id long, text string, whole_text int")
    rows = collapse_runs(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["whole_text"], r["collapsed"]) for r in rows] == [(None, None, ""), *[("a " * 8, 7, "a")] * 2]
    assert run_digests(collapse_runs(docs.filter(F.lit(False)))).count() == 0
