"""Quality rules that compare each document with the usual text of its language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The most frequent words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Shorter texts are not judged by their histograms: few words make any histogram uneven.
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.25


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum, each count raised by a small amount so that none is 0."""
    return F.transform(counts, lambda x: (x + 0.01) / (_total(counts) + 0.01 * F.size(counts)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of positive shares, from 0 to 1."""
    half = lambda a, b: a * F.log2(2 * a / (a + b)) / 2
    return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a)))))


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
            .withColumn("_words", F.array_remove(F.split("_text", SPACE_RUN), "")))


def _with_histograms(docs: DataFrame, lang: str) -> DataFrame:
    """Add the language's key, the character-class histogram and the common-word histogram."""
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern))
    docs = (docs.withColumn("_lang", F.when(F.col(lang).isin(*COMMON_WORDS), F.col(lang)).otherwise("other"))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", count(r"[#*$%&|<>]").cast("long"))
            .withColumn("_upper", count("[A-Z]")).withColumn("_digits", count("[0-9]"))
            .withColumn("_marks", count(r"[!-\"'-),-/:;=?@\[-`{}~]"))
            .withColumn("_common", F.coalesce(F.element_at(lists, F.col("_lang")), F.array().cast("array<string>")))
            .withColumn("_hits", F.filter("_words", lambda w: F.array_contains("_common", w))))
    others = F.col("word_chars") - F.col("n_symbols") - F.col("_upper") - F.col("_digits") - F.col("_marks")
    classes = [F.char_length("_text") - F.col("word_chars"), F.col("_upper"), F.col("_digits"), F.col("_marks"),
               F.col("n_symbols"), others]
    words = F.transform("_common", lambda c: F.size(F.filter("_hits", lambda h: h == c)).cast("double"))
    return docs.withColumn("_classes", F.array(*[c.cast("double") for c in classes])).withColumn(
        "_frequent", F.concat(words, F.array((F.col("n_words") - F.size("_hits")).cast("double"))))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Mean character-class and common-word shares of each language over all its documents.

    One row for each language with a word list and one for all other texts.
    """
    docs = _with_histograms(_with_words(docs, text), lang).where(F.col("n_words") >= MIN_JUDGED_WORDS)
    mean = lambda column, n: F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(n)])
    most = max(map(len, COMMON_WORDS.values())) + 1
    shares = docs.select("_lang", _shares(F.col("_classes")).alias("c"), _shares(F.col("_frequent")).alias("w"))
    return shares.groupBy("_lang").agg(
        mean("c", 6).alias("_usual_classes"),
        F.filter(mean("w", most), lambda x: x.isNotNull()).alias("_usual_words"))


def _with_repetition(docs: DataFrame) -> DataFrame:
    """Count repeated lines, and the words that lie in a five-word window found more than once."""
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("_words") < 5, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - 4, F.lit(1))),
        lambda i: F.xxhash64(F.slice("_words", i, 5))))
    none = F.array().cast("array<int>")
    docs = (docs.withColumn("_lines", lines)
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_windows", windows)
            .withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
            .withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(
                F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))))
    beside = lambda i: F.get("_sorted", i)["h"]
    twice = F.filter("_sorted", lambda x, i: (x["h"] == beside(i - 1)) | (x["h"] == beside(i + 1)))
    docs = docs.withColumn("_starts", F.when(F.col("_repeats"), F.sort_array(F.transform(twice, lambda x: x["i"])))
                           .otherwise(none))
    covered = F.transform("_starts", lambda s, k: F.least(
        F.lit(5), F.coalesce(F.get("_starts", k + 1) - s, F.lit(5))))
    return docs.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda a, x: a + x).cast("long"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add quality counts, distances to the language's usual text, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over a fifth of its words
    in repeated five-word windows. Any other document of at least ``MIN_JUDGED_WORDS`` words is
    dropped when the Jensen-Shannon distance of its character classes or of its common words to
    its language's reference exceeds the limit. References are means over all documents.

    A null text counts as empty; a null or unlisted language is compared with all such texts.
    Columns of ``docs`` stay; those named like a result are replaced.
    """
    usual = F.broadcast(language_references(docs, text, lang))  # a row for each word list and one more
    columns = [c for c in docs.columns if c not in RESULTS]
    rows = _with_repetition(_with_histograms(_with_words(docs, text), lang)).join(usual, "_lang", "left")
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    long = F.col("n_words") >= MIN_JUDGED_WORDS
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows
            .withColumn("character_distance", F.when(long, jensen_shannon(_shares(F.col("_classes")), F.col("_usual_classes"))))
            .withColumn("word_distance", F.when(long, jensen_shannon(_shares(F.col("_frequent")), F.col("_usual_words"))))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
            # As a generated row, the results are computed once: a later filter on them stays above this
            # step, where pushed down it would repeat every expression for each column that uses it.
            .select(*columns, F.inline(F.array(F.struct(*RESULTS)))))


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance",
           "word_distance", "base_failed", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")).drop("text", "lang")
