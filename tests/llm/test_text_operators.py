"""Text operators on small rows made up for the tests: nulls, empty texts, repeats, clashing columns."""

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from mixlens.llm import components, huffman, jaccard_join, language_id, license_scan, line_quality, mixing, packing, separators, vector_search, warc
from mixlens.llm.files import create
from mixlens.llm.tokens import TokenCoder
from mixlens.sources.sinks import SHUFFLE_CLEANUP, materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, kept int"
WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([3, 60, 300])) for _ in range(60)]
    texts += [texts[5], texts[5] + " end", texts[7].upper(), None, "", " \n ", "one", prose(rng, 9000)]
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None)], SCHEMA)


def test_line_quality_counts_and_boilerplate(spark, docs):
    shared = "\n".join(["all rights belong to their owners here"] * 2)
    rng = random.Random(9)
    rows = [(1000 + i, prose(rng, 80) + "\n" + shared, "en", "host", 0, None, None) for i in range(30)]
    rows += [(2000 + i, (shared + "\n") * 9 + prose(rng, 10), "en", "host", 0, None, None) for i in range(3)]
    table = docs.union(spark.createDataFrame(rows, SCHEMA))
    found = line_quality.judge(table).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in table.collect()}
    assert len(found) == table.count()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(repeated))
    assert all(r["kept"] for r in found if 1000 <= (r["doc_id"] or 0) < 1030)
    assert not any(r["kept"] for r in found if (r["doc_id"] or 0) >= 2000)
    clean = line_quality.clean(table)
    assert clean.columns == table.columns
    assert sum("rights" in r["text"] for r in clean.collect()) == 1  # the first document keeps the line


def hosted(spark, texts):
    return spark.createDataFrame([(i, t, "en", "host", len(t), None, None) for i, t in enumerate(texts)], SCHEMA)


def test_frequent_lines_are_a_share_of_the_host(spark):
    rng = random.Random(5)
    for n in (60, 600):  # one text in five holds the first line, one in twenty-five the second
        texts = [prose(rng, 60) + "\nall rights reserved" * (i % 5 == 0) + "\nan ordinary line" * (i % 25 == 1) for i in range(n)]
        found = [r["text"] for r in line_quality.clean(hosted(spark, texts)).collect()]
        assert len(found) == n and sum("rights" in t for t in found) == 1
        assert sum("ordinary" in t for t in found) == sum("ordinary" in t for t in texts)


def test_a_frequent_line_survives_in_a_kept_document(spark):
    rng = random.Random(6)
    menu, passage = "home about contact", prose(rng, 100)
    texts = [menu] + [prose(rng, 60) + "\n" + menu for _ in range(10)]  # the first is too short to be kept
    texts += [prose(rng, 20) + "\n" + passage for _ in range(10)]  # each is mostly the same passage
    found = [r["text"] for r in line_quality.clean(hosted(spark, texts)).collect()]
    assert len(found) == 11 and sum(menu in t for t in found) == 1 and sum(passage in t for t in found) == 1


def test_lines_of_figures_are_not_alike(spark):
    rng = random.Random(7)
    texts = [f"{prose(rng, 60)}\n{1900 + i} {i * i}\n{2000 + i}: {i}%\nPage {i} of 40" for i in range(40)]
    found = [r["text"] for r in line_quality.clean(hosted(spark, texts)).collect()]
    assert sum("Page" in t for t in found) == 1
    assert all(sum(line in t.split("\n") for t in found) == 1 for text in texts for line in text.split("\n")[1:3])


def test_targets_are_met_and_shared_out(docs):
    assert mixing.share_out([10, 100, 100], [5, 1, 1], 3) == [30.0, 90.0, 90.0]
    rows = mixing.plan_mix(docs, block_words=200, shard_blocks=5).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()]
    assert sorted(r["size"] for r in rows) == sorted(words)
    taken = Counter()
    for r in rows:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"]
        taken[r["source_size"], r["target"]] += words
    assert len(rows) == docs.count() and all(abs(n - target) <= 100 for (_, target), n in taken.items())
    quotas = np.array([7, 50, 3])
    own = [mixing.split_quotas(quotas, 4, k, 1) for k in range(4)]
    assert sum(n for _, n in own).tolist() == quotas.tolist() and own[2][0].tolist() == (own[0][1] + own[1][1]).tolist()
    assert mixing.mix(docs).columns == docs.columns


def test_links_equal_brute_force(docs):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = set(zip(*[w[k:] for k in range(5)])) if len(w) > 4 else {tuple(w)} if w else set()
    near = {i: min([j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])], default=i) for i in sets}
    for settings in ({}, {"common": 1, "block": 2}):  # the second splits every group
        found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, **settings).where("doc_id is not null").collect()}
        assert found == near


def test_packing_holds_each_token_once(docs):
    pieces = packing.pack(docs, WORD_BPE, shard_tokens=5000).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["length"].cumsum() - own["length"] == own["offset"]).all() and own["length"].sum() <= 4096
    assert pieces["length"].sum() == sum(len(x) // 2 for x in TokenCoder(WORD_BPE, 2).encode([r["text"] for r in docs.collect()]))


def test_token_coder_equals_the_tokenizer():
    rng, parts = random.Random(3), ["a", "The", " ", "  ", "\n", "\t", "'s", "ß", "İ", "1", ",.", "<|endoftext|>", "é", "É", "×", "中文", "\xa0", "\u3000", "\0", "\x1c", "\x85", "e\u0301", "'", "'LL", "\u2019", "a" * 30]
    for path in (WORD_BPE, BYTE_BPE):
        coder = TokenCoder(path, pieces=50)
        texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(1500)]
        assert [coder.ids(x).tolist() for k in range(0, 1500, 100) for x in coder.encode(texts[k : k + 100])] == [coder.whole(t) for t in texts]
        assert coder.table.n < 4000  # pieces of older calls are forgotten


def test_huffman_round_trip(docs):
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 10**9])
    lengths = huffman.code_lengths(counts, 5)
    assert lengths.max() == 5 and sum(2.0 ** -lengths[lengths > 0].astype(int)) == 1
    ids = np.random.default_rng(1).integers(1, 11, 5000)
    lengths = huffman.code_lengths(counts)
    data, offsets = huffman.encode(ids, huffman.canonical(lengths)[0], lengths)
    assert (huffman.decode(data, offsets, len(ids), lengths) == ids).all()
    rows = huffman.read_documents(huffman.write_files(docs, BYTE_BPE, file_tokens=500), with_ids=True).toPandas().sort_values("start")
    assert len(rows) == docs.count() and rows["doc_id"].dropna().is_monotonic_increasing
    assert (rows["n_tokens"].cumsum() - rows["n_tokens"] == rows["start"]).all()


def test_separators_across_blocks(spark, tmp_path):
    ids = np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1, 1], "<u2")
    path, out = create(f"file://{tmp_path}", ".bin")
    with out:
        out.write(ids.tobytes())
    files = spark.createDataFrame([(path, ids.nbytes), ("missing", 0)], "path string, bytes long")
    for block in (2, 6, 100):
        rows = separators.count_tokens(files, 9, block_bytes=block).orderBy("document").collect()
        assert [(r["n_tokens"], r["closed"]) for r in rows] == [(3, True), (1, True), (9, True), (2, False)]


def test_salvage_of_a_damaged_archive(tmp_path):
    whole = [warc.record(i, "http://a.example", b"page %d " % i * 30, warc.hashlib.sha256(b"page %d " % i * 30).hexdigest(), None, "now") for i in range(6)]
    members = [gzip.compress(r) for r in whole[:4]] + whole[4:]  # two plain records at the end
    members[1] = members[1][:40] + b"damage" + members[1][46:]  # a member corrupted on purpose
    path, out = create(f"file://{tmp_path}", ".warc.gz")
    with out:
        out.write(b"".join(members))
    size = sum(map(len, members))
    for step in (size, 150):
        rows = [r for start in range(0, size, step) for r in warc.Archive(warc.open_file(path)).rows(start, start + step)]
        assert [r.get("page_id") for r in rows if r["kind"] == "response"] == [0, 2, 3, 4, 5]
        assert [(r["offset"], r["length"]) for r in rows if r["kind"] == "gap"] == [(len(members[0]), len(members[1]))]


def test_digests_of_other_archives():
    def made(kind, content, body, digest):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(body)}"
        return warc.parse(head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    text = b"one\r\n\r\ntwo"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode()
    http, chunked = b"HTTP/1.1 200 OK\r\n\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert made("response", "application/http; msgtype=response", http + text, sha1)["payload"] == text
    assert made("response", "application/http", chunked + b"a\r\none\r\n\r\ntwo\r\n0\r\n\r\n".replace(b"a\r", b"%x\r" % len(text), 1), sha1)
    assert made("conversion", "text/plain", text, "sha256:" + hashlib.sha256(text).hexdigest())["payload"] == text
    assert made("resource", "text/plain", text, "blake9:abc")["payload"] == text
    assert made("resource", "text/plain", text + b"!", sha1) is None


def test_vector_search_finds_and_scores(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 16))
    points[100:160] = points[99]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1001, None), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (None, [1.0] * 16)]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    scores, hits = points @ points.T, 0
    for query, own in found.groupby("query_id"):
        want = [i for i in np.lexsort((np.arange(600), -scores[query].round(9))) if i != query][:20]
        hits += len(set(want) & set(own["vec_id"]))
        assert len(own) == 20 and np.allclose(own.sort_values("rank")["score"], scores[query][own.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 30 * 20


def test_language_uses_all_evidence(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    train, held_out = table.where("doc_id % 2 = 0"), table.where("doc_id % 2 = 1 and n_chars > 50")
    rows = language_id.document_evidence(held_out).withColumn("declared", language_id.F.lit(None).cast("string"))
    found = language_id.identify(rows, language_id.train(train)).join(held_out, language_id.F.col("id") == held_out.doc_id)
    assert found.where("language = lang").count() >= 0.98 * held_out.count()


def test_rare_languages_are_kept(spark):
    rng = random.Random(10)

    def text(parts):
        return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(60))

    # Made-up languages: one common, one with 25 texts in 30,000, and two with too few texts for a model.
    parts = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "ung", "ei", "wor", "dap"], "cc": ["да", "не", "ло", "ви"], "dd": ["ize", "oqu", "vyx", "ubb"]}
    texts = [text(parts["aa"]) for _ in range(300)]
    rows = [(lang, text(parts[lang])) for lang, n in (("bb", 25), ("cc", 3), ("dd", 3)) for _ in range(n)]
    rows += [("ee", texts[0]), ("cc", "%%%% ####")] + [("aa", f"{texts[i % 300]} {i}") for i in range(30_000)]
    table = spark.createDataFrame([(i, t, lang, "host", len(t), None, None) for i, (lang, t) in enumerate(rows)], SCHEMA)
    found = language_id.identify(language_id.document_evidence(table), language_id.train(table)).where("id < 33").orderBy("id").collect()
    assert [r["language"] for r in found] == ["bb"] * 25 + ["cc"] * 3 + ["dd"] * 3 + ["aa", None]
    assert [r["kept"] for r in found] == [True] * 32 + [False]


def test_licence_families_and_unknown(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    notices = [(1, "x\nThis file is licensed under the Apache License, Version 2.0."), (2, "Released under the MIT license."), (3, "plain words"), (4, None)]
    found = license_scan.scan(spark.createDataFrame(notices, "doc_id long, text string"), license_scan.train(table)).collect()
    assert {(r["doc_id"], r["line"], r["family"], r["confirmed"]) for r in found} == {(1, 1, "apache", True), (2, 0, "mit", True)}


def test_frequent_notices_are_found(spark):
    rng = random.Random(8)
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    texts = ["\n".join([prose(rng, 8) for _ in range(20)] + [bsd, mit] * (i % 2)) for i in range(400)]
    model = license_scan.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = license_scan.scan(spark.createDataFrame([(0, f"{bsd}\n{mit}")], "doc_id long, text string"), model).collect()
    assert {r["line"]: r["family"] for r in found} == {0: "bsd", 1: "mit"}


def test_licence_words_in_ordinary_lines_and_frequent_notices(spark):
    rng = random.Random(8)
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    plain = ["MIT researchers {} the river", "Entry is free of charge {} today", "the Apache helicopter {} landed", "a copy of the {} files"]
    texts = ["\n".join([prose(rng, 8) for _ in range(20)] + [plain[i % 4].format(prose(rng, 3))] * (i % 3 == 0) + [bsd, mit] * (i % 2)) for i in range(400)]
    model = license_scan.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    lines = [bsd, mit, "Released under the MIT License.", "This file is subject to the Mozilla Public License, version 2.0."]
    lines += [text.format("kalo") for text in plain]
    found = license_scan.scan(spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string"), model).collect()
    assert {r["line"]: r["family"] for r in found} == {0: "bsd", 1: "mit", 2: "mit", 3: "unknown"}


def test_all_lines_train_the_licence_model(spark):
    rng = random.Random(13)
    # Made-up lines: of 60,000, the 90 with 'mozilla' are too many for a mark, the 30 with 'boost' are few enough.
    texts = [f"{prose(rng, 3)} mozilla\n" * 3 + f"{prose(rng, 3)} boost\n" + "ka lo\n" * 1996 for _ in range(30)]
    seen = []
    for rows in (texts, texts[::-1]):
        model = license_scan.train(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), weight=100)
        seen.append((model.words, model.threshold))
    assert "boost" in seen[0][0] and "mozilla" not in seen[0][0]
    assert seen[0][0] == seen[1][0] and abs(seen[0][1] - seen[1][1]) < 0.001


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    for result in (line_quality.judge(none), mixing.plan_mix(none), jaccard_join.similar_groups(none), packing.pack(none, WORD_BPE)):
        assert result.count() == 0
    assert huffman.read_documents(huffman.write_files(none, BYTE_BPE)).count() == 0
    assert language_id.keep_identified(none).count() == 0


def linked(texts):
    """The least id that links lead to, by comparing all pairs."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    sets = {i: set(zip(*[w[k:] for k in range(5)])) if len(w) > 4 else {tuple(w)} if w else set() for i, w in words.items()}
    root = {i: i for i in sets}
    pairs = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("text", ["a", "a b", "a b c", "a b c d", "", None])
def test_tables_of_one_short_text(spark, text):
    table = spark.createDataFrame([(1, text, None), (2, text, 7)], "doc_id long, text string, dropped int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(table).collect()}
    assert found == linked({1: text, 2: text})
    kept = jaccard_join.one_of_each(table)
    assert kept.columns == table.columns and kept.count() == (1 if text else 2)


def test_chains_and_crowds_of_near_copies(spark):
    rng = random.Random(12)
    base, passage = prose(rng, 60).split(), prose(rng, 30)
    texts = []
    for i in range(60):  # each has one other word changed, so most copies are linked
        copy = list(base)
        copy[rng.randrange(60)] = f"new{i}"
        texts.append(" ".join(copy))
    chain = list(base)
    for k in range(6):  # a chain whose ends are not alike
        chain[10 * k : 10 * k + 2] = [f"link{k}", "x"]
        texts.append(" ".join(chain))
    texts += [f"{passage} {prose(rng, 15)}" for _ in range(40)]  # a passage that many unlike texts quote
    texts += [texts[-1] + " end", texts[-2] + " end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for settings in ({}, {"common": 3, "block": 10}):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(table, **settings).collect()}
        assert found == linked(dict(enumerate(texts)))


def test_growing_tables_are_not_gathered_in_the_driver(spark, monkeypatch):
    plans = []

    def planned(df, name="stage"):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, name)

    monkeypatch.setattr(jaccard_join, "materialize", planned)
    monkeypatch.setattr(components, "materialize", planned)
    texts = [f"{prose(random.Random(i // 2), 30)} end{i % 2}" for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    materialize(jaccard_join.similar_groups(table, common=3, block=10))
    assert "edges" in dict(plans)
    assert [name for name, plan in plans if "Broadcast" in plan] == []


def test_rejected_copies_are_not_gathered_in_the_driver(spark):
    texts = [prose(random.Random(i // 2), 30) for i in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = jaccard_join.one_of_each(table)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 20


def test_shuffles_are_deleted_once_their_table_is_written(spark):
    before, held = spark.conf.get(SHUFFLE_CLEANUP), spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    tables = [materialize(spark.range(1000).repartition(7, "id")) for _ in range(2)]
    n = held.size()
    tables += [materialize(spark.range(1000).repartition(7, "id")) for _ in range(5)]
    assert held.size() <= n and [t.count() for t in tables] == [1000] * 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
