"""Corpus operators against brute force, round trips and held-out rows, on small invented texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from legajo.llm import (byte_bpe, embedding_neighbours, exact_duplicates, language_id, linking, main_text,
                        quality_classifier, repeated_passages, shingle_join, source_mixing, warc_archive)

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 7))) for _ in range(3000)]
# Made-up texts, among them odd ones: null, empty, blank, control characters, one very long word.
ODD = [None, "", " \n\t ", "\x00a\x00", "x" * 5000, "日本語 テキスト 🙂", "a b", "a b", "\r\n\r\n0\r\n"]


def text(n):
    return " ".join(RNG.choices(WORDS, k=n))


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, 2) for i, t in enumerate(texts)]
    # ``copies`` and ``node`` clash with names that operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int, node int")


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, byte_bpe.RANK_FILE)


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark, rank_file):
    with open(rank_file, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, ODD + ["Aren't they 12,345 well-known?  Yes…\n\n", text(300)])
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.withColumn("source_text", F.col("text")), rank_file), rank_file)
    for row in coded.collect():
        value = row.source_text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.encode_ordinary(value)
        assert bytes(row.decoded) == value.encode()


def test_python_workers_get_documents_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 1000).alias("text"))
    machine = quality_classifier.fit_machine(np.zeros((0, quality_classifier.text_features(pa.array([""])).shape[1])), np.zeros(0))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    try:
        assert quality_classifier.score_quality(docs, machine).count() == 6000
        assert max(r.n for r in docs.mapInArrow(sizes, "n long").collect()) < 5 << 20
        spark.conf.set(setting, str(1 << 20))
        quality_classifier.score_quality(docs, machine)
        assert spark.conf.get(setting) == str(1 << 20)
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_tokenization_runs_one_python_worker_a_task(spark, rank_file):
    docs = documents(spark, ODD)
    coded = corpus_pipeline.tokenize_documents(spark, docs, "")
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert coded.count() == len(ODD)


def test_long_texts_are_encoded_in_parts(rank_file, monkeypatch):
    with open(rank_file, "rb") as f:
        coder = byte_bpe.BytePairCoder(byte_bpe.parse_ranks(f.read()))
    value = text(200)
    whole = coder.encode([value])
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 100)
    monkeypatch.setattr(byte_bpe, "TOKENS_PER_QUERY", 50)
    assert coder.encode([value, "ab"])[0] == whole[0]
    assert coder.decode(whole) == [value.encode()]


def test_exact_duplicates(spark):
    texts = ODD + [text(20) for _ in range(30)] + ["same"] * 50
    found = {r.doc_id: r for r in exact_duplicates.exact_duplicates(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (same[-1], len(same), i == same[-1])
        assert found[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_rows_without_an_id_or_with_a_repeated_one(spark, tmp_path):
    rows = [(None, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c"), (5, "d"), (4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, "a"), (None, "b"), (5, "c"), (5, "d")], key=str)


def test_counts_for_many_overfull_buckets_stay_near_their_number():
    assert exact_duplicates.pass_bits(1, 0, 16_384) == 12
    # 4096 buckets of 20,000 texts split once; 64 times as many texts need a few bits more.
    assert exact_duplicates.pass_bits(4096, 20_000, 16_384) == 1
    assert exact_duplicates.pass_bits(4096, 64 * 20_000, 16_384) == 7


def test_directory_doubles_until_buckets_fit(spark):
    keys = [RNG.getrandbits(60) for _ in range(500)] + [(5 << 40) + i for i in range(40)]
    starts = exact_duplicates.build_directory(spark.createDataFrame([(k,) for k in keys], "key long"), 16)
    sizes = np.bincount(np.searchsorted(starts, keys, side="right") - 1, minlength=len(starts))
    assert starts[0] == 0 and sizes.max() <= 16 and sizes.sum() == len(keys)


def similar_texts():
    base = [text(60) for _ in range(12)]
    out = list(ODD)
    for t in base:
        out.append(t)
        for changes in (1, 1, 2, 6):
            words = t.split()
            for _ in range(changes):
                words[RNG.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    return out + [base[0]] * 5


def test_shingle_join_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "NODE_ROWS", 4)  # so that nodes are split and cut into blocks
    texts = similar_texts()
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9]
            for i, a in enumerate(sets)]
    found = {r.doc_id: r for r in shingle_join.similar_documents(documents(spark, texts)).collect()}
    for i, linked in enumerate(near):
        reached, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        assert (found[i].n_links, found[i].class_id) == (len(linked), min(reached))


def test_large_groups_keep_their_pairs(spark):
    # Made-up sketches of one large group, of which every two agree on about 0.8 of their values.
    rng = np.random.default_rng(5)
    sketches = np.where(rng.random((400, shingle_join.SKETCH)) < 0.8 ** 0.5, 7, rng.integers(10, 2**31, (400, shingle_join.SKETCH)))
    rows = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sketches)], "id long, sketch array<int>")
    together = np.eye(400, dtype=bool)
    for node in shingle_join.chosen_path_nodes(rows, node_rows=8).groupBy("node").agg(F.collect_list("id").alias("ids")).collect():
        together[np.ix_(node.ids, node.ids)] = True
    assert together.mean() >= 0.998


def count_tables(monkeypatch, module):
    """Names of the tables that ``module`` stores from now on."""
    names, store = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, job: names.append(job) or store(df, job))
    return names


def test_deep_groups_take_few_rounds(spark, monkeypatch):
    """A large group that no split parts goes to the last depth in three rounds, not in one for each depth."""
    # Made-up sketches, all alike.
    rows = spark.createDataFrame([(i, list(range(shingle_join.SKETCH))) for i in range(20)], "id long, sketch array<int>")
    names = count_tables(monkeypatch, shingle_join)
    nodes = shingle_join.chosen_path_nodes(rows, node_rows=8).groupBy("node").count().collect()
    assert nodes and {r["count"] for r in nodes} == {20}
    assert len(names) == 6  # three for the first repetitions, three for those that depth adds


def test_components(spark, monkeypatch):
    names = count_tables(monkeypatch, linking)
    stars = spark.createDataFrame([(i, i % 3) for i in range(3, 50)] + [(0, 5000), (7, 7)], "a long, b long")
    assert {tuple(r) for r in linking.components(stars).collect()} == {(i, i % 3) for i in range(50)} | {(5000, 0)}
    assert len(names) == 1  # no round for edges that are stars already

    pairs = [(i, i + 1) for i in range(100, 130)] + [(RNG.randrange(200, 400), RNG.randrange(200, 400)) for _ in range(120)]
    label = {i: i for p in pairs for i in p if p[0] != p[1]}
    for _ in label:
        for a, b in pairs:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = linking.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(label) and {r.id: r.component_id for r in found} == label


def test_links_within_and_across_dense_groups(spark, monkeypatch):
    """Two large groups of near copies, texts between them, and others, against brute force."""
    groups = shingle_join.dense_groups
    monkeypatch.setattr(shingle_join, "dense_groups", lambda rows: groups(rows, node_rows=10))
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 8)
    texts = []
    for start, changes in [(0, 1)] * 30 + [(0, 2)] * 15 + [(7, 1)] * 30 + [(4, 1)] * 5 + [(30, 0)] * 3:
        words = [f"w{i}" for i in range(start, 100 + start)]
        for _ in range(changes):
            words[RNG.randrange(100)] = f"x{RNG.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(96)} for w in map(str.split, texts)]
    near = np.array([[len(a & b) >= 0.8 * len(a | b) - 1e-9 for b in sets] for a in sets])
    found = shingle_join.similar_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in found] == (near.sum(1) - 1).tolist()
    reached = np.linalg.matrix_power(near.astype(float), 8) > 0
    assert [r.class_id for r in found] == reached.argmax(1).tolist()


def test_repeated_passages(spark):
    shared, short = text(51), text(40)
    texts = ODD + [f"{text(30)} {shared} {text(30)}", f"{text(9)}\n{text(5)} {shared}", f"{text(20)} {short} {text(9)}",
                   f"{short} {text(30)}", "ha " * 200, text(80)]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    first = len(ODD)
    assert sorted((r.doc_id, r.start_word, r.end_word, r.component_doc, r.kept) for r in rows) == [
        (first, 30, 81, first, True), (first + 1, 14, 65, first, False)]


def test_short_quotes_of_a_long_shared_passage(spark):
    long, paragraph = text(200), text(50)
    words = long.split()
    quotes = [(k, n) for n in (51, 60, 75, 100) for k in range(0, 200 - n, 23)]
    texts = [f"{text(30)} {long} {text(30)}", f"{text(40)} {long}"]
    texts += [f"{text(20)} {' '.join(words[k:k + n])} {text(20)}" for k, n in quotes]
    texts += [f"{text(10)}\n{paragraph}\n{text(10)}", f"{paragraph}\n{text(10)}"]
    texts += [f"{text(5)} {'ha ' * 90}{text(5)}", f"{text(8)} {'ha ' * 70}{text(5)}"]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    last = len(quotes) + 2
    assert sorted((r.doc_id, r.start_word, r.end_word, r.component_doc) for r in rows) == [
        (0, 30, 230, 0), (1, 40, 240, 0), *((i + 2, 20, 20 + n, 0) for i, (_, n) in enumerate(quotes)),
        (last, 10, 60, last), (last + 1, 0, 50, last), (last + 2, 5, 95, last + 2), (last + 3, 8, 78, last + 2)]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.12, base + rng.normal(size=base.shape) * 0.2, base[:3]])
    rows = [(i, v.tolist(), i % 40 % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0] * 5]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_neighbours.similar_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(vectors)]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [found[i] for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert all(found[r[0]] == 0 for r in rows[len(vectors):])


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "abcd"[min(3, i % 11 // 2)] if i % 11 < 8 else None, RNG.randint(0, 300)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mixing.mix_sources(docs)
    per = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                      F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in per) == pytest.approx(sum(r[2] for r in rows))
    assert all(abs(r.taken - r.target) <= 0.002 * r.target + 1 and r.target <= 3 * r["size"] + 1e-6 for r in per)
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(source_mixing.mix_sources(docs.repartition(5)).collect())


def test_a_document_longer_than_the_gap_is_taken_if_that_is_nearer(spark):
    rows = [(1, "a", 1000), (2, "b", 500), (3, "b", 20), (4, "b", 30), (5, "c", 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    # Targets are 930, 465 and 1155 words.
    mixed = source_mixing.mix_sources(docs, weights=(930.0, 465.0, 1155.0))
    assert {r.doc_id: r.copies for r in mixed.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


def test_classifiers_hold_up_on_rows_they_did_not_learn_from(spark):
    # Made-up languages of two alphabets, and made-up junk of one repeated word.
    texts = [" ".join("".join(RNG.choices("abcdefg" if i % 2 else "rstuvwx", k=4)) for _ in range(30)) for i in range(300)]
    texts = [t if i % 5 else " ".join([t.split()[0]] * 30) for i, t in enumerate(texts)]
    docs = documents(spark, texts + ODD).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "one").otherwise("two"))
    learned = docs.filter("doc_id < 200")
    model = language_id.train_language_filter(learned)
    found = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    # One word, repeated, need not have occurred in the texts that were learned from.
    assert all(found[i].lang_pred == ("one" if i % 2 else "two") for i in range(200, 300) if i % 5)
    assert [found[300 + i].lang_pred for i in range(3)] == ["und"] * 3
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    machine = quality_classifier.train_quality_model(learned, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, machine).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 5 != 0) for i in range(200, 300)]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts) + len(ODD)


def test_a_rare_language_leaves_the_others_strict(spark):
    # Made-up words: "zzzzz" occurs in one document of the frequent language only.
    rows = [(i, "one", "abcde fghij" + " zzzzz" * (i == 0)) for i in range(60)] + [(60, "two", "klmno")]
    model = language_id.train_language_filter(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    held = [np.bitwise_and.reduce([model.masks[s] for s in language_id.gram_slots(np.array([int.from_bytes(w, "little")], np.uint64))])[0]
            for w in (b"abcde", b"zzzzz", b"klmno")]
    assert held == [1, 0, 2]


def test_factorisation_machine_equals_the_sum_over_pairs():
    features = np.random.default_rng(0).normal(size=(50, 6))
    machine = quality_classifier.fit_machine(features, np.arange(50) % 2, factors=3, epochs=2)
    x = (features - machine.mean) / machine.scale
    pairs = sum((machine.factors[i] @ machine.factors[j]) * x[:, i] * x[:, j] for i in range(6) for j in range(i))
    assert machine._margin(x) == pytest.approx(machine.bias + x @ machine.linear + pairs)


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>First <b>par</b>t<br>here.<p>Second "
            "&eacute;.<aside>More</aside><div id=comments><p>I disagree strongly with all of it</p></div></article>"
            "<footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain words"), (5, "<p>cut <b")], "page_id long, html string")
    weights = main_text.train_page_weights(pages)
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, weights).collect()}
    assert found == {1: "A & B First part here. Second é.", 2: "", 3: "", 4: "plain words", 5: "cut"}


@pytest.mark.parametrize("wrapper", ["layout has-sidebar", "post comments-open", "sidebar"])
def test_names_of_a_wrapper_leave_its_article(wrapper):
    page = (f"<body><div class='{wrapper}'><article><p>The whole story.</p><div class='related'><article>Teaser</article></div>"
            "</article><div class='cookie-banner'>We use cookies</div></div></body>")
    assert main_text.main_text(page, {}) == "The whole story."


@pytest.mark.parametrize("words", [1, 30, 400])
@pytest.mark.parametrize("block", ["<div class='ad'>{}</div>", "<div id='comments'><p>{}</p></div>", "<aside><ul><li>{}</ul></aside>"])
@pytest.mark.parametrize("wrapper", ["article", "div", "section"])
def test_text_on_both_sides_of_an_advert_stays(words, block, wrapper):
    page = (f"<body><nav><a>Home</a> <a>News and more</a></nav><{wrapper}><p>{'before ' * 20}</p>{block.format('buy ' * words)}<p>{'after ' * 7}</p>"
            f"</{wrapper}><footer>All rights reserved by us</footer></body>")
    assert main_text.main_text(page, {}) == " ".join(["before"] * 20 + ["after"] * 7)


def test_region_is_the_best_of_all_runs(spark):
    marked = "<body><nav><a>x y</a></nav><article><h1>t</h1><p>a b c d</p></article><div>q r</div><footer>z</footer></body>"
    weights = main_text.train_page_weights(spark.createDataFrame([(marked,)] * 3, "html string"))
    parts = ["<p>", "</p>", "<li><a>go</a></li>", "<div>", "</div>", "one two three", "<table><tr><td>5", "<nav>menu here</nav>",
             "<td>", "a much longer sentence with many words in it", "<br>", "<div class=ad>buy</div>"]
    for _ in range(200):
        texts, scores = main_text.scored_tokens("".join(RNG.choices(parts, k=RNG.randint(0, 25))), weights)
        upto = np.concatenate([[0], np.cumsum(scores)])
        best = max(upto[j] - upto[i] for i in range(len(upto)) for j in range(i, len(upto)))
        start, end = main_text.best_run(scores)
        assert upto[end] - upto[start] == pytest.approx(best)


def test_warc_round_trip(spark, tmp_path):
    payloads = [(t or "").encode() for t in ODD] + ["é".encode() * 3000 + b"\r\n" * 40, b"a b"]
    rows = [(i, None if i == 1 else f"http://x/{i} y", bytearray(p)) for i, p in enumerate(payloads)]
    records = warc_archive.mark_revisits(spark.createDataFrame(rows, "page_id long, uri string, payload binary"), "page_id")
    name = lambda c: F.concat(F.lit("urn:x-page:"), c)
    records = records.withColumns({"record_id": name(F.col("page_id")), "refers_to": name(F.col("refers_to"))})
    warc_archive.write_warc(records, str(tmp_path / "warc"), chunk_bytes=101)
    chunks = warc_archive.read_warc_chunks(spark, str(tmp_path / "warc")).collect()
    for i, p in enumerate(payloads):
        own = sorted((c for c in chunks if c.record_id == f"urn:x-page:{i}"), key=lambda c: c.chunk_no)
        first = payloads.index(p)
        assert own[-1].bytes_so_far == len(p) and own[-1].intact
        assert own[-1].digest_so_far == base64.b32encode(hashlib.sha1(p).digest()).decode()
        if i == first:
            assert b"".join(bytes(c.data) for c in own) == p and all(len(c.data) <= 101 for c in own)
        else:
            assert own[-1].refers_to == f"urn:x-page:{first}"


def test_empty_tables(spark, rank_file):
    docs = documents(spark, ODD).limit(0)
    assert exact_duplicates.exact_duplicates(docs).count() == 0
    assert shingle_join.similar_documents(docs).count() == 0
    assert repeated_passages.repeated_passages(docs).count() == 0
    assert byte_bpe.encode_texts(docs, rank_file).count() == 0
    assert language_id.identify_language(docs, language_id.train_language_filter(docs)).count() == 0
    assert source_mixing.mix_sources(docs.withColumn("size", F.length("text"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_neighbours.similar_vectors(vectors).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "html string"), {}).count() == 0


def test_pipeline_stages(spark, tmp_path, rank_file):
    texts = ODD + similar_texts()
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.when(F.col("doc_id") % 9 < 8, 1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() == r.decoded_sha256 for r in out} == {True}
