"""Licence statements, found by their rarest words and checked word by word."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SCORE = 0.8


class Template(NamedTuple):
    """A licence statement and the phrase in it that no variant may lack."""

    label: str
    statement: str
    phrase: str


#: Short phrases, found wherever they stand.
PHRASES = (Template("cc-by", "cc by", "cc by"), Template("gpl", "general public license", "general public license"),
           Template("reserved", "all rights reserved", "all rights reserved"))
#: Usual sentences that grant or name a licence; other wordings of them count from MIN_SCORE on.
STATEMENTS = (
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3",
             "general public license version 3"),
    Template("gpl-2.0", "this work is licensed under the gnu general public license version 2",
             "general public license version 2"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
)


def _words(text: str) -> list[str]:
    return [w for w in re.split(WORD_BREAKS, text.lower()) if w]


def word_weights(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every word in the templates, over all rows of ``docs.words``.

    The result is as large as the templates' vocabulary, whatever the corpus.
    """
    vocabulary = sorted({w for t in templates for w in _words(t.statement)})
    found = F.array_distinct(F.filter("_words", lambda w: w.isin(*vocabulary)))
    counts = docs.select(F.explode(F.array_append(found, F.lit(""))).alias("w")).groupBy("w").count()
    df = {r["w"]: r["count"] for r in counts.collect()}
    total = df.get("", 0)
    return {w: math.log((total + 1) / (df.get(w, 0) + 0.5)) + 1e-6 for w in vocabulary}


def _literal(templates: tuple[Template, ...], weights: dict[str, float]) -> tuple[Column, list[str]]:
    """The templates as an array of structs, one for each of their two rarest words, and those words."""
    rows, rare = [], set()
    for t in templates:
        words, phrase = _words(t.statement), _words(t.phrase)
        inside = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        for at in sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))[:2]:
            rare.add(words[at])
            rows.append(F.struct(
                F.lit(t.label).alias("label"), F.lit(words[at]).alias("rare"), F.lit(at).alias("at"),
                F.array(*map(F.lit, words)).alias("_words"), F.array(*[F.lit(weights[w]) for w in words]).alias("weights"),
                F.array(*map(F.lit, phrase)).alias("phrase"), F.lit(inside).alias("inside")))
    return F.array(*rows), sorted(rare)


def find_licences(docs: DataFrame, text: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  statements: tuple[Template, ...] = STATEMENTS) -> DataFrame:
    """Add ``n_words`` and ``matches``: an array of (label, start, length, score, base) per document.

    Each template is indexed under its two words with the highest inverse document frequency in
    this corpus. Where a document has such a word, the template is laid over the text so that both
    words meet; the score is the weight of all its words found at their places, as a share of the
    template's weight. A match needs a score of ``MIN_SCORE`` and the template's phrase in full.
    ``start`` is a word position from 0; ``base`` marks the short phrases.

    A null text has no words. Columns of ``docs`` stay; those named like a result are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "matches")]
    split = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), WORD_BREAKS), "")
    docs = docs.select(*columns, split.alias("_words"))
    templates, rare = _literal(phrases + statements, word_weights(docs, phrases + statements))
    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(*rare), i)), lambda i: i.isNotNull())

    def laid(i: Column, t: Column) -> Column:
        start = i - t["at"]
        same = F.zip_with(F.sequence(F.lit(0), F.size(t["_words"]) - 1), t["weights"], lambda k, weight: F.when(
            (start + k >= 0) & F.coalesce(F.get("_words", start + k) == F.get(t["_words"], k), F.lit(False)),
            weight).otherwise(0.0))
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
        has_phrase = (start + t["inside"] >= 0) & (
            F.slice("_words", F.greatest(start + t["inside"] + 1, F.lit(1)), F.size(t["phrase"])) == t["phrase"])
        score = F.round(total(same) / total(t["weights"]), 6)
        return F.when(has_phrase, F.struct(
            t["label"].alias("label"), start.cast("long").alias("start"), F.size(t["_words"]).alias("length"),
            score.alias("score"), (F.size(t["_words"]) == F.size(t["phrase"])).alias("base")))

    there = lambda i: F.transform(F.filter("_templates", lambda t: t["rare"] == F.get("_words", i)), lambda t: laid(i, t))
    found = F.filter(F.flatten(F.transform("_places", there)), lambda m: m["score"] >= MIN_SCORE)
    return (docs.withColumn("_places", places).withColumn("_templates", templates)
            .select(*columns, F.size("_words").cast("long").alias("n_words"), F.array_distinct(found).alias("matches")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and statements of every document."""
    found = find_licences(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["start"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
