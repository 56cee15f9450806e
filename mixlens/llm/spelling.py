"""Groups words with their spelling variants: words that differ in one inserted, deleted or replaced character.

Two such words share two of their three parts, so each word goes to the groups that the pairs of its parts name.
At most a third of a word varies in a group, whose size therefore does not grow with the corpus for ever.

A task sorts the words of its groups and compares them all at once, one column of letters after the other.  Words
with a common prefix share their rows of the edit matrix, of which only the three cells near the diagonal
matter.  A range of the sorted list is left as soon as its prefix is more than one edit away.

A word's *form* is its most frequent variant, if that is ``ratio`` times as frequent as the word, and its *root* is
the last word that forms lead to.  Null words and null counts take no part; the counts of a repeated word are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.tokens import ragged
from mixlens.sources.sinks import materialize

LETTERS = "[A-Za-zÀ-ÿ]"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs: runs of letters, with A to Z in lower case."""
    runs = F.expr(f"regexp_extract_all(text, '{LETTERS}{{{min_length},}}', 0)")
    return frequent(docs.select(F.explode(runs).alias("word")).select(small_letters("word").alias("word")), min_length, min_count)


def small_letters(column: str) -> F.Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frequent(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Counts a column of words."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_pairs(letters: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of words that are one edit apart within their group.

    ``letters`` has a row per word, sorted by group and word, and zeros after a word's end.
    """
    n, width = letters.shape
    lengths = (letters != 0).sum(axis=1)
    differ = letters[1:] != letters[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared = np.concatenate([[-1], np.where(groups[1:] == groups[:-1], shared, -1)])  # with the word before
    starts = np.flatnonzero(shared < 0)
    own = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    # Ones match no letter, before and after the word.
    asked = np.ones((n, width + 4), letters.dtype)
    asked[:, 1 : width + 1] = np.where(letters == 0, 1, letters)
    word, first, last = np.arange(n), starts[own], np.append(starts, n)[own + 1]
    left, middle, right = np.full(n, 2, np.int8), np.zeros(n, np.int8), np.ones(n, np.int8)
    found = []
    for depth in range(width + 1):
        # Each range splits where the letter after its prefix changes.
        cuts = np.flatnonzero(shared <= depth)
        low, high = np.searchsorted(cuts, first), np.searchsorted(cuts, last)
        parent = np.repeat(np.arange(len(word)), high - low)
        child = ragged(low, high - low)
        first, last, word = cuts[child], np.append(cuts, n)[child + 1], word[parent]
        left, middle, right = left[parent], middle[parent], right[parent]
        letter = letters[first, depth] if depth < width else np.zeros(len(first), letters.dtype)
        ended = letter == 0
        gap = lengths[word] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [left, middle, right], 2)
        hits = np.flatnonzero(ended & (edits == 1))
        found.append((np.repeat(word[hits], last[hits] - first[hits]), ragged(first[hits], last[hits] - first[hits])))
        new_left = np.minimum(middle + 1, left + (letter != asked[word, depth]))
        new_middle = np.minimum(np.minimum(right, new_left) + 1, middle + (letter != asked[word, depth + 1]))
        new_right = np.minimum(new_middle + 1, right + (letter != asked[word, depth + 2]))
        on = ~ended & (np.minimum(np.minimum(new_left, new_middle), new_right) <= 1)
        word, first, last, left, middle, right = word[on], first[on], last[on], new_left[on], new_middle[on], new_right[on]
        if not len(word):
            break
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def neighbours(words: DataFrame, chunk: int = 2_000_000) -> DataFrame:
    """``word`` with each ``near`` word and its count ``near_n``; a pair may come more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def compare(table: pa.Table) -> pa.RecordBatch:
            groups = table.column("group").to_numpy()
            same = groups[1:] == groups[:-1]
            met = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))  # others are alone in their group
            table, groups = table.take(met), groups[met]
            if not len(met):
                return pa.RecordBatch.from_pydict({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
            names = np.array(table.column("word").to_pylist())
            a, b = near_pairs(names.view(np.uint32).reshape(len(names), -1), groups)
            column = table.column("word").combine_chunks()
            return pa.RecordBatch.from_arrays([column.take(pa.array(a)), column.take(pa.array(b)), table.column("n").combine_chunks().take(pa.array(b))], names=["word", "near", "near_n"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows * (batch.column("length")[-1].as_py() if batch.num_rows else 0)
            if size > chunk:
                table = pa.Table.from_batches(held)
                groups = table.column("group").to_numpy()
                cut = int(np.flatnonzero(groups != groups[-1])[-1]) + 1 if groups[0] != groups[-1] else 0
                if cut:
                    yield compare(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.num_rows * b.column("length")[-1].as_py() for b in held)
        if held:
            yield compare(pa.Table.from_batches(held))

    # Of two variants, the shorter one's length decides where both are cut into parts.
    m, size = F.col("length"), F.length("word")
    one, two = F.floor(m / 3).cast("int"), F.floor(2 * m / 3).cast("int")
    part = lambda start, length: F.substring(F.col("word"), start, length)
    end = lambda length: F.substring(F.col("word"), size - length + 1, length)
    keys = [F.xxhash64(F.lit(1), m, part(F.lit(1), two)), F.xxhash64(F.lit(2), m, end(m - one)), F.xxhash64(F.lit(3), m, part(F.lit(1), one), end(m - two))]
    lengths = words.withColumn("length", F.explode(F.array(F.length("word") - 1, F.length("word"))))
    grouped = lengths.where("length > 0").select("word", "n", "length", F.explode(F.array(*keys)).alias("group"))
    dealt = grouped.repartition("group").sortWithinPartitions("length", "group", "word")
    return dealt.mapInArrow(run, "word string, near string, near_n long")


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its ``form``, ``root``, count ``n``, number of variants ``n_near`` and the form's count ``form_n``."""
    counted = words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = materialize(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = neighbours(counted).distinct().groupBy("word").agg(F.count("*").alias("n_near"), best)
    chosen = -F.col("best.rank") >= ratio * F.col("n")
    formed = materialize(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n")
        ),
        "word-forms",
    )
    # Counts grow from word to form, so chains are short; each round doubles how far a word has come.
    roots = materialize(formed.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
