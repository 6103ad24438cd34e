"""Quality rules for texts: a table of thresholds compiled into one projection.

Everything is counted with Spark's own functions over the whole text. A rule
bounds one ratio; a text that leaves any bound fails that rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
STOP_WORDS = tuple(
    "the of and to in is it that for was on are as with by this be at or from "
    "der die das und ist von zu mit den ein eine auf für nicht "
    "le la les de des et un une du que est pour dans en par sur "
    "el los las y se por con del al".split())
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

# Rule: lowest and highest accepted value; None leaves that side open.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "repeated_word_share": (None, 0.5),
    "mean_word_length": (3.0, 10.0),
    "symbols_per_word": (None, 0.1),
    "marks_per_word": (None, 0.3),
    "stop_word_share": (0.05, None),
    "repeated_line_share": (None, 0.4),
}


def _count_repeats(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside three-word windows that occur twice or more in one text.

    Each window's hash carries its position in the lowest bits, so that sorting
    makes equal windows neighbours, and a long text costs n log n. Neighbours'
    words are compared as well.
    """
    def same(other: str) -> str:
        there, here = f"cast(get(keys, {other}) & mask as int)", "cast(k & mask as int)"
        words = " and ".join(f"words[{here} + {j}] = words[{there} + {j}]" for j in range(3))
        return f"(shiftright(k, bits) = shiftright(get(keys, {other}), bits) and {words})"

    rows = rows.withColumn("bits", F.expr("cast(ceil(log2(size(words) + 1)) as int)"))
    rows = rows.withColumn("mask", F.expr("shiftleft(1L, bits) - 1")).withColumn("keys", F.expr(
        "sort_array(if(size(words) < 3, cast(array() as array<bigint>), transform(sequence(0, size(words) - 3), "
        "i -> shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))"))
    rows = rows.withColumn("starts", F.expr(
        f"sort_array(transform(filter(keys, (k, i) -> (i > 0 and {same('i - 1')}) or "
        f"(i < size(keys) - 1 and {same('i + 1')})), k -> cast(k & mask as int)))"))
    return rows.withColumn("n_repeat_words", F.expr(
        "if(size(starts) = 0, 0L, 3L + aggregate(zip_with(slice(starts, 1, size(starts) - 1), "
        "slice(starts, 2, size(starts)), (a, b) -> cast(least(3, b - a) as bigint)), 0L, (s, x) -> s + x))"))


def measure(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, `row` (the input row) and the counts that the rules need, for each row; a null text has none of anything."""
    rows = docs.select(F.col(key).alias("key"), F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", f"[{SPACE}]+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    return _count_repeats(rows).select(
        F.col("key").alias(key), "row",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("text", F.lit("[!?]")).cast("bigint").alias("n_marks"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words")


def ratios() -> dict[str, Column]:
    """What each rule looks at, over the columns of `measure`; null where there is nothing to divide by."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "n_words": F.col("n_words").cast("double"),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
    }


def judge(docs: DataFrame, thresholds: dict = THRESHOLDS, text: str = "text", key: str = "doc_id",
          lang: str = "lang") -> DataFrame:
    """The counts of `measure`, `failed` (the names of the rules that a text breaks) and `kept`.

    The stop-word rule holds only for texts whose `lang` is one of STOP_WORD_LANGUAGES, as
    others have no list; without such a column it holds for all texts.
    A text without words fails n_words alone, its ratios being undefined. Repeated
    rows and null keys are judged like any others.
    """
    value, failed = ratios(), []
    for rule, (low, high) in thresholds.items():
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value[rule] < low)
        if high is not None:
            outside = outside | (value[rule] > high)
        if rule == "stop_word_share" and lang in docs.columns:
            language = F.lower(F.regexp_extract(F.col("row")[lang], "^[A-Za-z]*", 0))
            outside = outside & F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(False))
        failed.append(F.when(outside, F.lit(rule)))
    rows = measure(docs, text, key).withColumn("failed", F.array_compact(F.array(*failed)))
    return rows.withColumn("kept", F.size("failed") == 0)


def accepted(docs: DataFrame, thresholds: dict = THRESHOLDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of `docs`, with all their columns, that break no rule.

    A plain filter on `kept` would be moved below the counts and work them out
    again for every use; a generated row is filtered where it is.
    """
    judged = judge(docs, thresholds, text, key)
    rows = judged.select(F.explode_outer(F.when(F.col("kept"), F.array("row"))).alias("row"))
    return rows.where("row is not null").select("row.*")
