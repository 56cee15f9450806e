"""Language identification that weighs all evidence about a text by Bayes' rule.

- *Text*: byte trigrams, scored by a model that is trained on texts with a known language.
- *Declared language*: what the markup or the metadata says, weighed by how often it agrees with texts.
- *Address suffix and host*: the languages of the host's other texts.  Hosts with few texts lean on their
  address suffix, and suffixes on the whole corpus.

The counts behind declared languages, suffixes and hosts are grouped aggregations over all rows; a row's own
vote is left out of its host's counts.  A row is ``kept`` if a language is likelier than not and its text
fits that language better than noise.  Null and empty texts have no language and are not kept; missing
evidence of another kind says nothing.

A declared language with too few texts for a model is believed, unless the text fits another language about as
well as that language's own texts do.  Its confidence is the share of other declarations that texts bear out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.frames import with_key, without
from mixlens.sources.sinks import materialize

BUCKETS = 1 << 16
USED = ("doc_id", "text", "lang", "source")


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of all texts, and where each text's begin; every text has at least one."""
    data = [f" {text} \n\n".lower().encode("utf-8", "surrogatepass") for text in texts]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    code = joined[:-2] << np.uint32(16) | joined[1:-1] << np.uint32(8) | joined[2:]
    starts = np.cumsum([0, *map(len, data)])[:-1]
    return (code * np.uint32(2654435761)) >> np.uint32(16), starts


@dataclass(frozen=True)
class TextModel:
    languages: list[str]
    scores: np.ndarray  # log-likelihood of each trigram under each language
    typical: np.ndarray  # mean log-likelihood of a trigram in each language's own texts

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods (texts x languages) and trigram counts; white space alone counts as nothing."""
        found, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        rows, size = [], 0
        for i, text in enumerate(texts):
            if text and not text.isspace():
                rows.append(i)
                size += len(text)
            if rows and (size > 1 << 20 or i == len(texts) - 1):
                codes, starts = grams([texts[k] for k in rows])
                found[rows] = np.add.reduceat(self.scores[codes], starts, axis=0)
                counts[rows] = np.diff(starts, append=len(codes))
                rows, size = [], 0
        return found, counts


def train(labelled: DataFrame, per_language: int = 2000, min_rows: int = 20) -> TextModel:
    """Fit trigram frequencies on about ``per_language`` rows (``text``, ``lang``) of each language.

    The sample is chosen by the texts' hashes.  Labels with fewer than ``min_rows`` rows get no model.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().where(F.col("count") > 0).collect()}
    languages = sorted(k for k, n in sizes.items() if n >= min_rows) or ["und"]
    share = reduce(lambda c, k: c.when(F.col("lang") == k, per_language / sizes.get(k, 1)), languages, F.when(F.lit(False), 0.0))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for k, name in enumerate(languages):
                if (names == name).any():
                    total[k] += np.bincount(grams(texts[names == name].tolist())[0], minlength=BUCKETS)
        k, code = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"k": k, "code": code, "n": total[k, code]})

    counts = np.zeros((BUCKETS, len(languages)))
    # One row for each language and hashed trigram at most.
    found = chosen.mapInArrow(count, "k long, code long, n long").groupBy("k", "code").agg(F.sum("n").alias("n")).toArrow()
    k, code, n = (found.column(c).to_numpy() for c in ("k", "code", "n"))
    counts[code, k] += n
    sizes = np.maximum(counts.sum(axis=0), 1)
    # Unseen trigrams are equally unlikely in all languages, however few texts a language has.
    smooth = counts + 0.5 * sizes / sizes.max()
    scores = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    return TextModel(languages, scores, (counts * scores).sum(axis=0) / sizes)


def identify(rows: DataFrame, model: TextModel, trust: float = 1 / 3, smoothing: float = 10.0, min_confidence: float = 0.5) -> DataFrame:
    """Language, confidence and ``kept`` for rows of ``row_key``, ``id``, ``text``, ``declared``, ``suffix`` and ``host``.

    ``trust`` flattens the text's likelihood, because neighbouring trigrams overlap in two of three bytes.
    """
    names, n = model.languages, len(model.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = model.score(batch.column("text").to_pylist())
            best = found.argmax(axis=1)
            fit = found[np.arange(len(best)), best]
            noise = fit <= -np.log(BUCKETS) * counts
            # Halfway between noise and a language's own texts, a text is taken for another language.
            foreign = fit <= (model.typical[best] - np.log(BUCKETS)) / 2 * counts
            claims = zip(batch.column("declared").to_pylist(), batch.column("text").to_pylist(), foreign.tolist(), strict=True)
            believed = np.array([bool(f and claim and claim not in names and text and any(map(str.isalpha, text))) for claim, text, f in claims], bool)
            kept = [batch.column(c) for c in ("row_key", "id", "declared", "suffix", "host")]
            scores = pa.array((found * trust).tolist(), pa.list_(pa.float64()))
            vote = pa.array(np.where(believed, -2, np.where(noise, -1, best)), pa.int32())
            yield pa.RecordBatch.from_arrays([*kept, scores, vote], names=["row_key", "id", "declared", "suffix", "host", "scores", "vote"])

    types = "row_key long, id long, declared string, suffix string, host string, scores array<double>, vote int"
    read = rows.select("row_key", F.col("id").cast("long"), *[F.col(c).cast("string") for c in ("declared", "suffix", "host")], "text")
    scored = materialize(read.mapInArrow(score, types), "language-scores")

    def votes(column: str) -> DataFrame:
        """How many texts of each value speak each language."""
        tally = F.array(*[F.sum((F.col("vote") == k).cast("double")) for k in range(n)])
        counted = scored.where((F.col("vote") >= 0) & F.col(column).isNotNull()).groupBy(F.col(column).alias(f"{column}_value"))
        return materialize(counted.agg(tally.alias(f"{column}_votes")), f"{column}-languages")

    known = F.array(*map(F.lit, names))
    borne_out = F.avg(F.when(F.array_contains(known, F.col("declared")), (F.get(known, F.col("vote")) == F.col("declared")).cast("double")))
    *total, borne_out = scored.where("vote >= 0").agg(*[F.sum((F.col("vote") == k).cast("double")) for k in range(n)], borne_out).first()
    overall = np.array([(x or 0.0) + 1.0 for x in total])
    base = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])
    for column in ("declared", "suffix", "host"):
        scored = scored.join(votes(column), F.col(column) == F.col(f"{column}_value"), "left").drop(f"{column}_value")

    def shares(counts: str, above: Column) -> Column:
        """Shares of the languages without the row's own vote, drawn towards those of the level above."""
        others = F.transform(F.col(counts), lambda x, k: x - (F.col("vote") == k).cast("double"))
        size = F.aggregate(others, F.lit(0.0), lambda a, x: a + x)
        return F.when(F.col(counts).isNull(), above).otherwise(F.zip_with(others, above, lambda x, p: (x + smoothing * p) / (size + smoothing)))

    scored = scored.withColumn("suffix_prior", shares("suffix_votes", base)).withColumn("prior", shares("host_votes", F.col("suffix_prior")))
    # P(declared | language) is in proportion to P(language | declared) / P(language).
    scored = scored.withColumn("claim", F.zip_with(shares("declared_votes", base), base, lambda p, q: p / q))
    joint = F.zip_with(F.zip_with("scores", "prior", lambda s, p: s + F.log(p)), "claim", lambda s, c: s + F.log(c))
    scored = scored.withColumn("joint", joint).withColumn("top", F.array_max("joint"))
    confidence = 1 / F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    language = F.get(known, (F.array_position("joint", F.col("top")) - 1).cast("int"))
    fits, believed = F.col("vote") >= 0, F.col("vote") == -2
    language = F.when(fits, language).when(believed, F.col("declared"))
    confidence = F.when(fits, confidence).when(believed, F.lit(min_confidence if borne_out is None else float(borne_out)))
    return scored.select(
        "row_key",
        "id",
        language.alias("language"),
        confidence.alias("confidence"),
        "declared",
        F.coalesce(confidence >= min_confidence, F.lit(False)).alias("kept"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents name their language in ``lang`` and their host in ``source``."""
    keyed = with_key(docs.select(*USED), *USED)
    return keyed.select(
        "row_key",
        F.col("doc.doc_id").alias("id"),
        "doc.text",
        F.col("doc.lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"),
        F.col("doc.source").alias("host"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Pages name their language in the markup; the text is what stands between the tags."""
    host = F.lower(F.parse_url("url", F.lit("HOST")))
    return pages.select(
        F.xxhash64("page_id", "url", "html").alias("row_key"),
        F.col("page_id").alias("id"),
        F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear."""
    found = identify(document_evidence(docs), train(docs))
    return without(docs, materialize(found.where("not kept").select("row_key"), "unclear-language"), *USED)
