"""Spelling variants against comparing all words with each other; the words are made up."""

import random

import numpy as np

from mixlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def expected(counts, ratio=10):
    forms, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def test_equals_comparing_all_words(spark):
    rng = random.Random(7)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choices("abcéÿ", k=rng.randint(1, 12)))
        for _ in range(12):  # chains of small changes, with growing counts
            counts[word] = rng.choice([1, 2, 20, 20, 300, 4000, 50_000])
            k = rng.randrange(len(word) + 1)
            word = (word[:k] + rng.choice(["", "a", "b", "é"]) + word[k + rng.randint(0, 1) :])[:14] or "a"
    counts |= {"z" * 3000: 1, "z" * 3001: 10, "𝒳bc": 1, "𝒴bc": 10}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, None) for w in counts] + [(None, 5, "x"), ("nothing", None, "x")]
    table = spark.createDataFrame(rows, "word string, n long, near string")
    assert {tuple(r) for r in spelling.variants(table).collect()} == expected(counts)
    assert spelling.variants(table.limit(0)).count() == 0


def test_pairs_of_a_sorted_list():
    words = sorted(["kitten", "sitten", "kittens", "kittn", "mitten", "kit", "kitten x"])
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    a, b = spelling.near_pairs(letters, np.zeros(len(words)))
    assert {(words[i], words[j]) for i, j in zip(a, b)} == {(v, w) for v in words for w in words if one_edit(v, w)}
    a, _ = spelling.near_pairs(letters, np.arange(len(words)))
    assert not len(a)


def test_words_are_counted_in_small_letters(spark):
    table = spark.createDataFrame([(1, "Übermut, übermut ÜBERMUT übermut1 short"), (2, None), (3, ""), (4, "overall-overall")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.count_words(table).collect()} == {("übermut", 2), ("Übermut", 2), ("overall", 2)}
