"""Licence notices in documents, found by a trained paragraph classifier.

A paragraph is a line.  Its features are its words and pairs of words; a logistic regression with a sparse
(L1) penalty gives a probability to each licence family, to other licences (``unknown``) and to ``none``.  The
model is trained on the notices below, on parts of them, and on all lines of the corpus that are no notices.  Many
of these hold words of notices, such as 'free of charge'.  Lines with equal features are one row that weighs as many.  A family is predicted only above a probability that no
more than ``false_alarms`` of such lines reach, measured on the half of them that is held out; the rest is unknown.  A prediction
counts as confirmed if most of the words that mark licences in the paragraph also stand in a notice of its family.

Marks are the words of notices that fewer than one in ``1 / rare`` other lines hold, and a few words that always
count.  Every feature holds one, so a line without marks is ``none`` by the model, and is left out before scoring.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.frames import let
from mixlens.sources.sinks import materialize

# Usual wordings of notices, by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Released under the BSD License.",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU Lesser General Public License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
        "This software is licensed under the terms of the MIT license.",
    ],
    "unknown": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Artistic License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "SPDX-License-Identifier: ISC",
    ],
}
FAMILIES = ["none", *sorted(NOTICES)]
# Lines that hold words of notices and are none; a corpus may have few of them.
ORDINARY = [
    "Researchers at MIT have published a new version of their work.",
    "Admission is free of charge for any person under the age of 12.",
    "The driver lost his licence and may not use the car.",
    "The Apache people live in the southwest.",
    "The House of Commons voted on the terms.",
    "You can use the software on any computer.",
    "The general public may copy the files.",
    "The source of the river is governed by the following conditions.",
]
# Every notice of a named family holds one of these, however common they are in a corpus.
ALWAYS = ["hereby", "licence", "license", "licensed", "redistribution", "spdx"]
NAMES = ["apache", "bsd", "cc", "commons", "eclipse", "gnu", "gpl", "mit", "mozilla", "mpl"]


def spelled(text: str) -> list[str]:
    """The words of a text, as ``terms`` finds them."""
    return re.findall(r"[^\W_]+", text.lower())


TRIPLES = sorted({" ".join(w[i : i + 3]) for texts in NOTICES.values() for w in map(spelled, texts) for i in range(len(w) - 2)})
KNOWN = {word for texts in NOTICES.values() for text in texts for word in spelled(text)}


def terms(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def with_pairs(found: Column) -> Column:
    """Words, and pairs of neighbouring words."""
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(found, F.filter(pairs, lambda p: p.contains(" ")))


def among(words: Iterable[str]) -> Callable[[Column], Column]:
    """Whether a word is one of ``words``, which Spark looks up in a set that it makes once."""
    return lambda word: word.isin(sorted(words))


def resembles_notice(found: Column) -> Column:
    """Whether words share two runs of three with the notices, or speak of a licence and name one."""

    def compare(own: Column) -> Column:
        runs = F.transform(F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(own, i + 1), F.get(own, i + 2)))
        return (F.exists(own, among(ALWAYS)) & F.exists(own, among(NAMES))) | (F.size(F.array_distinct(F.filter(runs, among(TRIPLES)))) > 1)

    return let(found, compare)


def lines_of(docs: DataFrame) -> DataFrame:
    """Each line of each text, numbered from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))


def marked_lines(docs: DataFrame, words: list[str]) -> DataFrame:
    """The lines that hold one of ``words``."""
    marked = docs.where(F.exists(terms(F.col("text")), among(words))).select("doc_id", "text")
    return lines_of(marked).where(F.exists(terms(F.col("paragraph")), among(words)))


class LicenceModel:
    """The fitted classifier, the words that can matter, and the least probability of a prediction."""

    def __init__(self, model: PipelineModel, words: list[str], threshold: float):
        self.model, self.words, self.threshold = model, words, threshold

    def score(self, paragraphs: DataFrame) -> DataFrame:
        return self.classify(paragraphs.withColumn("terms", with_pairs(terms(F.col("paragraph"))))).drop("terms")

    def classify(self, rows: DataFrame) -> DataFrame:
        """The likeliest family of each row's ``terms``, and its probability."""
        scored = self.model.transform(rows)
        chance = vector_to_array("probability")
        best = F.array_max(F.slice(chance, 2, len(FAMILIES) - 1))
        family = F.get(F.array(*map(F.lit, FAMILIES)), (F.array_position(chance, best) - 1).cast("int"))
        return scored.select(*rows.columns, family.alias("family"), best.alias("probability"))


def train(docs: DataFrame, weight: int = 20_000, rare: float = 0.001, false_alarms: float = 0.0005) -> LicenceModel:
    """Fit the classifier on the notices and on all other lines of the corpus.

    However large the corpus is, its lines together weigh as much as ``weight`` lines, and those with marks five times
    their share, so that the notices keep their influence.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(k, text) for k, texts in NOTICES.items() for text in texts], "family string, paragraph string")

    def known_words(own: Column) -> Column:
        """Each word of a line that notices use, once, and an empty one for the line itself."""
        return F.when((F.size(own) > 0) & ~resembles_notice(own), F.concat(F.array(F.lit("")), F.array_distinct(F.filter(own, among(KNOWN)))))

    # Words of the notices above: some hundred at most.
    counts = lines_of(docs).select(F.explode(let(terms(F.col("paragraph")), known_words)).alias("word")).groupBy("word").count()
    count = {r["word"]: r["count"] for r in counts.collect()}
    n_lines = max(1, count.get("", 0))
    words = sorted({word for word in KNOWN if count.get(word, 0) <= rare * n_lines} | set(ALWAYS))
    grams = notices.select(F.explode(with_pairs(terms(F.col("paragraph")))).alias("term")).distinct().collect()
    vocabulary = sorted({r["term"] for r in grams if set(r["term"].split(" ")) & set(words)})
    lines = marked_lines(docs, words).select(terms(F.col("paragraph")).alias("words")).where(~resembles_notice(F.col("words")))
    features = F.array_sort(F.array_distinct(F.filter(with_pairs(F.col("words")), among(vocabulary))))
    fit_on = F.pmod(F.xxhash64("words"), F.lit(2)) == 0
    lines = lines.groupBy(features.alias("terms"), fit_on.alias("fit_on")).agg(F.count("*").alias("n"))
    marked = materialize(lines, "marked-lines")
    n_others = n_lines - (marked.agg(F.sum("n")).first()[0] or 0)
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
    # Every notice, and each half of it, stands for its family; other lines, with marks and without, stand for none.
    found = terms(F.col("paragraph"))
    half = F.ceil(F.size(found) / 2).cast("int")
    parts = F.array(found, F.slice(found, F.lit(1), half), F.slice(found, half, half + 1))
    label = reduce(lambda c, k: c.when(F.col("family") == k, FAMILIES.index(k)), NOTICES, F.when(F.lit(False), 0)).cast("double")
    ordinary = spark.createDataFrame([(spelled(text),) for text in ORDINARY], "words array<string>")
    examples = notices.select(label.alias("label"), F.explode(parts).alias("words")).union(ordinary.select(F.lit(0.0), "words"))
    # Lines without marks have no features, so one row stands for them all; half of them, as of the others.
    others = spark.createDataFrame([(0.0, [], n_others / 2 * min(1.0, weight / n_lines))], "label double, terms array<string>, weight double")
    rows = (
        examples.select("label", with_pairs(F.col("words")).alias("terms"), F.lit(1.0).alias("weight"))
        .union(others)
        .union(marked.where("fit_on").select(F.lit(0.0), "terms", F.col("n") * min(1.0, 5 * weight / n_lines)))
    )
    regression = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=1.0, maxIter=60, weightCol="weight")
    fitted = LicenceModel(Pipeline(stages=[counter, regression]).fit(materialize(rows, "licence-training")), words, 0.5)
    # Probabilities are counted in steps of 1/10,000, so the table of them stays small.
    held_out = fitted.classify(marked.where("not fit_on")).where("family != 'unknown'")
    steps = held_out.groupBy(F.ceil(10_000 * F.col("probability")).alias("step")).agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    left = false_alarms * sum(r["n"] for r in steps)
    for r in steps:
        left -= r["n"]
        if left < 0:
            fitted.threshold = max(0.5, r["step"] / 10_000)
            break
    return fitted


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """The paragraphs that hold a licence notice or something like it.

    ``family`` is ``unknown`` where licence words occur but no family is likely enough.  Null texts and ids
    do no harm: the first hold no lines, the second stay null.
    """
    marks = F.array(*map(F.lit, model.words))
    paragraphs = marked_lines(docs, model.words)
    own = F.array_intersect(terms(F.col("paragraph")), marks)
    scored = model.score(paragraphs).withColumn("marks", own)
    templates = {k: sorted({w for text in v for w in spelled(text)}) for k, v in NOTICES.items() if k != "unknown"}
    template = reduce(lambda c, k: c.when(F.col("family") == k, F.array(*map(F.lit, templates[k]))), templates, F.when(F.lit(False), F.array(F.lit(""))))
    overlap = F.size(F.array_intersect("marks", template)) / F.size("marks")
    sure = F.col("probability") > model.threshold
    licence = F.array_contains(F.transform("marks", lambda w: w.rlike("^(licen[cs]e|spdx|copyright|redistribution)")), True)
    return scored.where(sure | licence | resembles_notice(terms(F.col("paragraph")))).select(
        "doc_id",
        "line",
        F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
        "probability",
        (sure & (overlap > 0.5)).alias("confirmed"),
        "paragraph",
    )
