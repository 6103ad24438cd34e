"""Finding benchmark passages in documents by winnowing.

Every window of consecutive word-gram hashes keeps its smallest hash as a
fingerprint. Two texts that share `span` words share a whole window and so at
least one fingerprint. Fingerprints of the benchmark are joined with those of
the documents; a hit is then extended to the passages of `span` words around
it, and those are compared word for word. All of it runs on Spark's functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.joins import join_counted, written
from blotter.llm.texts import lower_ascii

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_IN_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Room for the position of any word that a string can hold; the rest of a window's key is hash.
POSITION_BITS = 30


def words_of(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII; A-Z in lower case."""
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(lower_ascii(text))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), NO_WORD), "")


def _fingerprints(rows: DataFrame, span: int, around: bool) -> DataFrame:
    """One row for each fingerprint in `words`: span, mark and, with `around`, the words near it and their place.

    Of equal hashes in a window the leftmost counts, in documents and benchmark alike.
    """
    gram = (span + 1) // 2
    window = span - gram + 1
    hashed = ", ".join(f"get(words, i + {j})" for j in range(gram))
    place = f"cast(k & {(1 << POSITION_BITS) - 1} as int)"
    keys = rows.withColumn("keys", F.expr(
        f"if(size(words) < {span}, null, transform(sequence(0, greatest(size(words) - {gram}, 0)), i -> "
        f"(xxhash64({hashed}) & {-1 << POSITION_BITS}) | i))"))
    keys = keys.withColumn("keys", F.expr(
        f"transform(array_distinct(transform(sequence(1, greatest(size(keys) - {window - 1}, 1)), i -> "
        f"array_min(slice(keys, i, {window})))), k -> {place})"))
    hashed = hashed.replace("i +", "p +")
    near = (f", 'start', greatest(p - {window - 1}, 0), 'near', slice(words, greatest(p - {window - 1}, 0) + 1, "
            f"p - greatest(p - {window - 1}, 0) + {span})") if around else ""
    # explode_outer, as Spark would otherwise make all marks once more to see whether there are any.
    found = keys.withColumn("f", F.expr(f"explode_outer(transform(keys, p -> named_struct('mark', xxhash64({hashed}){near})))"))
    return found.select(*[c for c in rows.columns if c != "words"], F.lit(span).alias("span"), "f.*").where("mark is not null")


def _passages(rows: DataFrame, words: str, start: str, span: str = "span") -> DataFrame:
    """One row for each passage of `span` words in the array `words`: its place and its words as one string."""
    return rows.withColumn("p", F.expr(
        f"explode(transform(sequence(0, greatest(size({words}) - {span}, 0)), i -> named_struct("
        f"'at', {start} + i, 'passage', array_join(slice({words}, i + 1, {span}), ' '))))")).select(
        *[c for c in rows.columns if c != words], "p.*")


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The rows' identity (key and a hash of the text, as keys may repeat) and their text."""
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))


def overlaps(docs: DataFrame, benchmark: DataFrame, span: int = 10, text: str = "text", key: str = "doc_id",
             item: str = "item_id") -> DataFrame:
    """(key, copy, n_hit, items) of the rows of `docs` that hold a benchmark passage; `copy` is the text's hash."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where(
        F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(span)))
    items, _ = written(items)
    read = _keyed(docs, text, key).select("key", "copy", words_of(F.col("text")).alias("words"))
    hits = read.select("key", "copy", F.lit(span).alias("span"), F.lit(0).alias("start"), F.col("words").alias("near")).limit(0)
    for n in sorted(row[0] for row in items.select("span").distinct().collect()):
        marks = _fingerprints(items.where(F.col("span") == n).select("words"), n, False).distinct()
        near = join_counted(_fingerprints(read, n, True), marks.select("mark"), "mark", "left_semi")
        hits = hits.union(near.select("key", "copy", "span", "start", "near"))
    known = _passages(items, "words", "0").groupBy("span", "passage").agg(F.sort_array(F.collect_set("item")).alias("ids"))
    found = join_counted(_passages(hits, "near", "start"), known, ["span", "passage"])
    found = found.groupBy("key", "copy").agg(
        F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("span")).alias("stop")))).alias("parts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
    return found.select("key", "copy", F.expr(
        "aggregate(parts, named_struct('n', 0L, 'upto', 0), (s, x) -> named_struct("
        "'n', s.n + greatest(0, x.stop - greatest(x.at, s.upto)), 'upto', greatest(s.upto, x.stop))).n").alias("n_hit"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, text: str = "text", key: str = "doc_id",
                  item: str = "item_id") -> DataFrame:
    """For each row of `docs`: `key`, n_words, n_hit (words inside a benchmark passage) and items (sorted ids).

    A passage is `span` consecutive words of an item, or a shorter item's whole
    text. Null and empty texts have no words and no hits; neither does an empty
    benchmark give any. Items without an id mark words but are not listed.
    Repeated rows each get their result.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_IN_ANY_CASE)), F.lit(0)).cast("bigint")
    counted = _keyed(docs, text, key).select("key", "copy", n_words.alias("n_words"))
    found = overlaps(docs, benchmark, span, text, key, item).withColumnsRenamed({"key": "k", "copy": "c"})
    return counted.join(found, F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c")), "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, span: int = 10, text: str = "text", key: str = "doc_id",
                      item: str = "item_id") -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no benchmark passage."""
    found, few = written(overlaps(docs, benchmark, span, text, key, item).select(F.col("key").alias("k"), F.col("copy").alias("c")))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.struct("*").alias("row"))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c"))
    return rows.join(F.broadcast(found) if few else found, same, "left_anti").select("row.*")
