"""Quality rules: does a document look like its language?

Ordinary prose of one language has a stable mix of character classes (letters,
capitals, digits, punctuation, symbols) and a stable share of its commonest
words.  Tables, shouting, symbol noise and keyword lists do not.  Each
document's two histograms are compared with those of all documents of its
language by Jensen-Shannon distance, which lies between 0 and 1.  A short text
has noisy histograms, so its distance counts only from a minimum length on.  The
commonest words are learned from the documents, so any language has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.common import shared_lookup, words
from eddyflow.sources.tables import read_table

#: How many of the commonest words of a language its word histogram has.
COMMON_WORDS = 8
#: Regular expressions of the character classes; what is in none forms the last one.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{L}", r"\p{N}", r"[.,;:'\"()!?-]", r"[#*$%&|<>]")


def _matches(text: Column, kind: str) -> Column:
    """How many characters of the text are of a class."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, f"{kind}+", ""))


def common_words(docs: DataFrame, min_words: int = 50, count: int = COMMON_WORDS) -> DataFrame:
    """The words that stand in most documents of each ``lang``: ``lang`` and ``common``, an array.

    Texts of fewer than ``min_words`` words are not counted, and a word counts once
    a document, so a text that repeats itself has no more weight than others.
    Ties go to the first word by code point.  A null ``lang`` is a group of its own.
    """
    found = F.array_distinct(words(F.lower("text")))
    counts = (
        docs.select("lang", F.explode(F.when(F.size(words(F.col("text"))) >= min_words, found)).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return (
        counts.withColumn("rank", rank).where(F.col("rank") <= count)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("common"))
    )


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs twice or more.

    Windows are sorted by hash and position, which makes equal ones neighbours.
    """
    hashed = df.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.expr(
        """CASE WHEN n_words < 4 THEN cast(array() AS array<struct<h: bigint, i: int>>) ELSE
             transform(slice(_h, 1, n_words - 2), (h, i) ->
               named_struct('h', xxhash64(h, _h[i + 1], _h[i + 2]), 'i', i)) END"""
    )
    ordered = hashed.withColumn("_w", F.sort_array(windows))
    places = F.expr(
        """array_sort(array_distinct(flatten(zip_with(
             slice(_w, 1, greatest(size(_w) - 1, 0)), slice(_w, 2, greatest(size(_w) - 1, 0)),
             (a, b) -> CASE WHEN a.h = b.h THEN array(a.i, b.i) ELSE cast(array() AS array<int>) END))))"""
    )
    # Windows overlap: each adds as many words as the next one starts behind it, three at most.
    covered = F.expr(
        """CASE WHEN size(_p) = 0 THEN 0L ELSE 3L + aggregate(
             zip_with(slice(_p, 1, size(_p) - 1), slice(_p, 2, size(_p) - 1), (a, b) -> least(b - a, 3)),
             0L, (s, x) -> s + x) END"""
    )
    return ordered.withColumn("_p", places).withColumn("n_repeat_words", covered).drop("_h", "_w", "_p")


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Count what the rules need, one row per document.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, and the histograms ``chars`` and
    ``common`` as arrays of counts.  The argument ``common`` comes from
    :func:`common_words`, checkpointed.  A null text counts as empty; a null
    language forms a group of its own.
    """
    docs = docs.select("doc_id", "lang", "text")
    docs = docs.join(shared_lookup(common), docs["lang"].eqNullSafe(common["lang"]), "left").drop(common["lang"])
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id", "lang", text.alias("text"), words(text).alias("_words"),
        F.coalesce("common", F.array().cast("array<string>")).alias("_common"), words(F.lower(text)).alias("_lower"),
    ).withColumns({"n_words": F.size("_words"), "_lines": lines})
    counted = _repeated_words(split).withColumns({
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "_classes": F.array(*(_matches(F.col("text"), k) for k in CHARACTER_CLASSES)),
        "_hits": F.transform("_common", lambda w: F.col("n_words") - F.size(F.array_remove("_lower", w))),
    })
    upper, letters, digits, points, symbols = (F.col("_classes")[i] for i in range(5))
    rest = F.col("word_chars") - letters - digits - points - symbols
    other = F.col("n_words") - F.aggregate("_hits", F.lit(0), lambda a, b: a + b)
    return counted.select(
        "doc_id", "lang",
        *(F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars")),
        symbols.cast("bigint").alias("n_symbols"),
        *(F.col(c).cast("bigint").alias(c) for c in ("n_dup_lines", "n_repeat_words")),
        F.array(upper, letters - upper, digits, points, symbols, F.greatest(rest, F.lit(0))).cast("array<double>").alias("chars"),
        F.concat("_hits", F.array(other)).cast("array<double>").alias("common"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares."""
    half = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, (a + b) / 2) + half(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
    max_char_distance: float = 0.2, min_char_words: int = 50,
    max_word_distance: float = 0.25, min_common_words: int = 200,
) -> DataFrame:
    """Judge every document; returns its measures, distances and verdict.

    ``base_failed`` is true for texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated windows.  ``kept``
    is false for those, and for texts too far from their language: in characters
    from ``min_char_words`` words on, in common words from ``min_common_words`` on.  The references are the
    median shares over all documents of a language that pass the base rules.  Empty
    and null texts fail the base rules; an empty table gives no rows; columns
    other than ``doc_id``, ``text`` and ``lang`` are not read.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measure(docs, common_words(docs, min_words).checkpoint()).withColumns({
        "base_failed": failed, "chars": _shares(F.col("chars")), "common": _shares(F.col("common")),
    }).checkpoint()
    middle = lambda name, n: F.array(
        *(F.percentile_approx(F.try_element_at(name, F.lit(i + 1)), 0.5, 1000) for i in range(n))
    )
    reference = (
        measured.where(~F.col("base_failed")).groupBy("lang")
        .agg(middle("chars", len(CHARACTER_CLASSES) + 1).alias("ref_chars"),
             middle("common", COMMON_WORDS + 1).alias("ref_common"))
        .withColumns({
            "ref_chars": _shares(F.col("ref_chars")),
            "ref_common": _shares(F.filter("ref_common", lambda x: x.isNotNull())),
        })
        .checkpoint()
    )
    compared = measured.join(
        shared_lookup(reference), measured["lang"].eqNullSafe(reference["lang"]), "left"
    ).drop(reference["lang"]).withColumns({
        "char_distance": js_distance(F.col("chars"), F.col("ref_chars")),
        "word_distance": js_distance(F.col("common"), F.col("ref_common")),
    })
    unlike = ((F.col("n_words") >= min_char_words) & (F.col("char_distance") > max_char_distance)) | (
        (F.col("n_words") >= min_common_words) & (F.col("word_distance") > max_word_distance)
    )
    return compared.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "char_distance", "word_distance", "lang",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"))
