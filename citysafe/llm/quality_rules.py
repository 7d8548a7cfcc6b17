"""Quality rules on text statistics, built from DataFrame functions only.

Base rules reject texts that are too short or repeat themselves. The rest is
judged by its distribution: a histogram of character classes and one of the
language's most common words are compared with those of the whole language by
Jensen-Shannon distance (0: equal, 1: nothing in common). A text that is far
from its language in either is rejected. How far texts usually lie from their
language's common words depends on the language and the corpus, so that limit
comes from the distances themselves: a high quantile of those of the language,
plus a margin. Distances of short texts say little, so texts under a minimum
length pass and do not count for the limit.

Texts are read twice: once for the common words, and once for everything that is
counted per text. References and distances come from the stored counts.

Defined results: a null text has no words and fails the base rules; a missing
language is the same as an empty one; an empty table gives an empty result.
Columns besides ``doc_id``, ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citysafe.session import scratch_path
from citysafe.sources.tables import read_table

BLANKS = r" \t-\r"  # in a pattern's brackets, like the classes below
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COMMON_WORDS = 12  # per language
COMMON_LENGTH = 5  # letters; the most common words of a language are short
MAX_CHARACTER_DISTANCE = 0.3
WORD_QUANTILE = 0.8  # poor texts may be a fifth of a language before they raise its limit
WORD_MARGIN = 0.15
MIN_CHARACTERS = 200  # for comparing characters
MIN_DISTANCE_WORDS = 60  # for comparing words

#: Character classes of the histogram after lower-case letters; all other characters are the last class.
CLASSES = ("A-Z", "0-9", r".,;:!?'\"()\-", SYMBOLS)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though ``use`` refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column | str, characters: str) -> Column:
    return F.regexp_replace(text, f"[{characters}]+", "")


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, f"[{BLANKS}]+"), "")


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows that occur at least twice in the text."""
    count = F.size(words) - WINDOW_WORDS + 1
    windows = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(
            F.get(places, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ordered, lambda s: F.filter(s, lambda x, i: 
                     F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Most texts repeat no window, which takes no sort to see.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(places, covered))

    return F.when(count < 2, F.lit(0)).otherwise(_let(windows, repeats))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and the histogram ``characters``."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    # Most characters are lower-case letters; what is left without them is short to count.
    counted = docs.select("*", _words("text").alias("words"), _without("text", f"a-z{BLANKS}").alias("rest"),
                          _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    counted = counted.select("*", F.length(F.array_join("words", "")).alias("word_chars"),
                             *[(F.length("rest") - F.length(_without("rest", c))).alias(f"class_{i}") for i, c in enumerate(CLASSES)])
    known = [f"class_{i}" for i in range(len(CLASSES))]
    characters = F.array(F.col("word_chars") - F.length("rest"), *known, F.length("rest") - sum(map(F.col, known)))
    return counted.select(*docs.columns, F.size("words").alias("n_words"), "word_chars",
                          F.col(known[CLASSES.index(SYMBOLS)]).alias("n_symbols"), "n_dup_lines",
                          _repeated_words(F.col("words")).alias("n_repeat_words"), characters.alias("characters"))


def _total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("double"), lambda a, x: a + x)


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between a histogram of counts and shares that sum to one; 1 if there are no counts."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    parts = _let(_total(counts), lambda t: F.aggregate(F.zip_with(counts, reference, lambda c, q: part(c / t, q)),
                                              F.lit(0).cast("double"), lambda a, x: a + x))
    return F.when(_total(counts) > 0, F.sqrt(F.greatest(F.lit(0.0), parts / 2))).otherwise(1.0)


def common_words(docs: DataFrame) -> DataFrame:
    """The most common short words, ``common``, of each ``lang``."""
    words = docs.select("lang", F.explode(_words(F.lower("text"))).alias("word")).where(F.length("word") <= COMMON_LENGTH)
    ranked = words.groupBy("lang", "word").count().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
    return ranked.where(F.col("place") <= COMMON_WORDS).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("place", "word"))).alias("top")).select("lang", F.col("top.word").alias("common"))


def _occurrences(words: Column) -> Column:
    """How often each of ``words`` occurs in the text."""
    # Two blanks between words give each word blanks of its own, so that neighbours can both be found.
    padded = F.regexp_replace(F.concat(F.lit(" "), F.lower("text"), F.lit(" ")), f"[{BLANKS}]+", "  ")
    return _let(F.struct(padded.alias("text"), F.length(padded).alias("length")), lambda whole: F.transform(words, lambda w: (
        (whole["length"] - F.length(F.replace(whole["text"], F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2))))


def language_references(rows: DataFrame) -> DataFrame:
    """Per language: the shares of its character classes, and of its common words and all others, over all counted texts."""
    def sums(column: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(column, i)).cast("double") for i in range(size)])

    summed = rows.groupBy("lang").agg(sums("characters", len(CLASSES) + 2).alias("characters"),
                                      F.filter(sums("common_counts", COMMON_WORDS), lambda x: x.isNotNull()).alias("common"),
                                      F.sum("n_words").alias("n_words"))
    everything = F.greatest(F.lit(1.0), _total("characters"))
    shares = F.transform("common", lambda c: c / F.col("n_words"))
    return summed.select("lang", F.transform("characters", lambda c: c / everything).alias("character_shares"), F.when(
        F.size("common") > 0, F.concat(shares, F.array(1 - _total(shares)))).alias("word_shares"))


def judge_rules(docs: DataFrame) -> DataFrame:
    """Statistics, both distances, ``base_failed`` and ``kept`` for every document."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    # One row per language.
    counted = text_statistics(docs.join(F.broadcast(common_words(docs)), "lang", "left"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    path = scratch_path(spark, "rule-statistics")
    counted.select("doc_id", "lang", *(F.col(c).cast("long").alias(c) for c in counts), "characters",
                   _occurrences(F.col("common")).alias("common_counts")).write.parquet(path)
    rows = spark.read.parquet(path)
    word_counts = F.concat("common_counts", F.array(F.col("n_words") - _total("common_counts")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = rows.join(F.broadcast(language_references(rows)), "lang", "left").select(
        "doc_id", "lang", *counts, failed.alias("base_failed"),
        _distance(F.col("characters"), F.col("character_shares")).alias("character_distance"),
        _distance(word_counts, F.col("word_shares")).alias("word_distance"))
    comparable = ~F.col("base_failed") & (F.col("n_words") >= MIN_DISTANCE_WORDS)
    limits = rows.where(comparable).groupBy("lang").agg(
        (F.percentile_approx("word_distance", WORD_QUANTILE, 10_000) + WORD_MARGIN).alias("max_word_distance"))
    far = (((F.col("word_chars") >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE))
           | (comparable & (F.col("word_distance") > F.col("max_word_distance"))))
    return rows.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance", "word_distance")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and rule verdict of every document."""
    return judge_rules(read_table(spark, tables_dir, "documents"))
