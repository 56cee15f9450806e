"""Quality rules: text statistics, and lines that many documents of a host share.

Lines are normalised and hashed together with their host.  A line that more than ``max_share`` of the
host's different texts hold, and more than ``min_documents`` of them, is boilerplate: it is removed
everywhere but in one document.  A document that loses more than ``max_removed`` of its characters is
depleted and rejected.  Copies of one text count once, so copying alone makes no line frequent.

The one document passes the base rules.  It is the one with the smallest id among those that are not
mostly boilerplate.  If there are none, it is the smallest of all, which is then kept for that line.

Null and empty texts have no words and fail the base rules.  A null host is a host of its own.
Repeated rows get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.frames import GAP, WORD, let, meet, with_key, words
from mixlens.sources.sinks import materialize

USED = ("doc_id", "text", "source")


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = let(
        tokens,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        ),
    )

    def covered(positions: Column) -> Column:
        # A repeated window covers three words, or those up to the next repeated window.
        steps = F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(
            ordered,
            lambda s: F.transform(
                F.filter(s, lambda e, k: (e.h == F.get(s, k - 1).h) | (e.h == F.get(s, k + 1).h)), lambda e: e.i
            ),
        )
        return let(F.sort_array(same), covered)

    count = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(F.lit(0)))
    return F.when(F.size(tokens) > 3, count).otherwise(F.lit(0)).cast("long")


def line_key(source: Column, line: Column) -> Column:
    """Hash of a host and a line, without regard to case and the width of gaps.

    Numbers count as equal only in lines that are mostly letters, such as page counters; elsewhere they are data.
    """
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    worded = line.rlike(r"\d") & (2 * letters > F.length(F.regexp_replace(line, r"\s+", "")))
    text = F.when(worded, F.regexp_replace(F.lower(line), r"\d+", "0")).otherwise(F.lower(line))
    return F.xxhash64(source, F.trim(F.regexp_replace(text, r"\s+", " ")))


def measure(docs: DataFrame) -> DataFrame:
    """Text statistics and hashed lines of each row; the texts are read once, here."""
    keyed = with_key(docs.select(*USED), *USED).select("row_key", "doc.*")
    tokens = words(F.col("text"))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    split = keyed.select("row_key", "doc_id", "source", "text", tokens.alias("tokens"), lines.alias("lines"))
    return split.select(
        "row_key",
        "doc_id",
        F.xxhash64("source").alias("host"),
        F.xxhash64("text").alias("text_key"),
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        F.transform(
            "lines", lambda line: F.struct(line_key(F.col("source"), line).alias("key"), F.length(line).alias("chars"))
        ).alias("lines"),
    )


def judge(docs: DataFrame, max_share: float = 0.05, min_documents: int = 5, max_removed: float = 0.5) -> DataFrame:
    """One row per document row: its statistics, ``base_failed``, ``kept`` and the line keys it loses."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line.chars)
    rows = measure(docs).withColumn("row", F.monotonically_increasing_id())
    stats = materialize(rows.withColumn("base_failed", base_failed).withColumn("line_chars", chars), "line-statistics")
    # In smaller hosts, min_documents is the higher limit.
    hosts = stats.groupBy("host").agg((max_share * F.count_distinct("text_key")).alias("most"))
    hosts = materialize(hosts.where(F.col("most") > min_documents), "large-hosts")
    lines = stats.select("row", "host", "text_key", F.explode("lines").alias("line")).select("row", "host", "text_key", "line.*")
    frequent = materialize(
        lines.groupBy("key")
        .agg(F.count_distinct("text_key").alias("documents"), F.min("host").alias("host"))
        .where(F.col("documents") > min_documents)
        .join(hosts, "host", "left")
        .where(F.col("most").isNull() | (F.col("documents") > F.col("most")))
        .select("key"),
        "frequent-lines",
    )
    found = lines.join(frequent, "key").groupBy("row").agg(F.collect_list(F.struct("key", "chars")).alias("shared"))
    shared_chars = F.aggregate("shared", F.lit(0).cast("long"), lambda total, line: total + line.chars)
    carriers = materialize(
        found.join(stats.select("row", "row_key", "doc_id", "base_failed", "line_chars"), "row")
        .withColumn("depleted", shared_chars > max_removed * F.col("line_chars")),
        "shared-lines",
    )
    keepers = (
        carriers.where("not base_failed")
        .select(F.struct("depleted", F.col("doc_id").isNull(), "doc_id", "row_key").alias("keeper"), F.explode("shared.key").alias("key"))
        .groupBy("key")
        .agg(F.min("keeper").alias("keeper"))
        .groupBy(F.col("keeper.row_key").alias("row_key"))
        .agg(F.collect_set("key").alias("held"))
    )
    lost = F.filter("shared", lambda line: F.col("held").isNull() | ~F.array_contains("held", line.key))
    removed = (
        carriers.join(keepers, "row_key", "left")
        .select("row", F.col("held").isNotNull().alias("holds"), lost.alias("lost"))
        .where("size(lost) > 0")
        .select(
            "row",
            "holds",
            F.aggregate("lost", F.lit(0).cast("long"), lambda total, line: total + line.chars).alias("removed_chars"),
            F.array_distinct("lost.key").alias("removed_lines"),
        )
    )
    depleted = F.coalesce(~F.col("holds") & (F.col("removed_chars") > max_removed * F.col("line_chars")), F.lit(False))
    return meet(stats, removed, "row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"),
        F.coalesce("removed_chars", F.lit(0)).cast("long").alias("removed_chars"),
        "row_key",
        "removed_lines",
    )


def clean(docs: DataFrame, **settings) -> DataFrame:
    """The documents that pass, without their frequent lines; ``n_chars`` follows the text."""
    verdicts = materialize(judge(docs, **settings).where(~F.col("kept") | F.col("removed_lines").isNotNull()), "line-verdicts")
    keyed = with_key(docs, *USED)
    passed = meet(keyed, verdicts.where(~F.col("kept")).select("row_key"), "row_key", "left_anti")
    cut = verdicts.where("kept").select("row_key", "removed_lines").dropDuplicates(["row_key"])
    text = F.when(
        F.col("removed_lines").isNotNull(),
        F.array_join(
            F.filter(
                F.split("doc.text", "\n"),
                lambda line: ~F.array_contains("removed_lines", line_key(F.col("doc.source"), line)) | ~line.rlike(WORD),
            ),
            "\n",
        ),
    ).otherwise(F.col("doc.text"))
    new = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return meet(passed, cut, "row_key", "left").select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])
