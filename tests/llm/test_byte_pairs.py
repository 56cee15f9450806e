"""Byte-level BPE against a second implementation, on texts made up for the tests."""

import base64
import os
import random

import pytest
import tiktoken

from mixlens.llm.byte_pairs import PATTERN, ByteCoder, BytePairs, decode_ids, encode_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "The", " ", "  ", "\n", "\t", "'s", "'LL", "ß", "İ", "12", ",.", "<|endoftext|>", "é", "É", "×", "中文", "\xa0", "　", "\0", "\x1c", "\x85", "é", "th", "ing", "_" * 9, "a" * 30]


def plain(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_ids_equal_replayed_merges(name):
    path, rng = os.path.join(FOLDER, name), random.Random(5)
    coder, other = ByteCoder(path, pieces=100), plain(path)
    for _ in range(30):
        texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(100)]
        found = coder.encode(texts)
        assert [ids.tolist() for ids in found] == [other.encode_ordinary(t) for t in texts]
        assert [coder.decode(ids) for ids in found] == [t.encode() for t in texts]
    for _ in range(1000):
        word = "".join(rng.choices("aabeinorst", k=rng.randint(1, 60)))
        assert coder.pairs.encode(word.encode()) == other.encode_ordinary(word)


def test_merges_of_equal_rank_go_from_left_to_right():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaa": 257, b"ab": 258, b"aab": 259}
    pairs, other = BytePairs(ranks, memo=2), tiktoken.Encoding("small", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    for n in range(1, 12):
        for end in ("", "b", "ba", "baab"):
            assert pairs.encode(b"a" * n + end.encode()) == other.encode_ordinary("a" * n + end)


def test_tables_round_trip(spark):
    path, rng = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), random.Random(6)
    texts = ["", None, "one", "one", " ".join(rng.choices(["the", "Sea", "naïve", "x1"], k=400_000))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(table, path), path).collect()
    assert sorted((r["doc_id"] or -1, bytes(r["decoded"])) for r in rows) == sorted((-1 if i is None else i or -1, (t or "").encode()) for i, t in [*enumerate(texts), (None, "no id")])
    other = plain(path)
    assert all(r["ids"] == other.encode_ordinary(bytes(r["decoded"]).decode()) for r in rows)
    assert encode_texts(table.limit(0), path).count() == 0
