"""Benchmark passages in documents, found by winnowed fingerprints.

Of every ten words in a row, the least hash of the five-word runs among them is
a fingerprint. Equal passages have equal fingerprints, so a document that shares
ten words with the benchmark shares a fingerprint too, while most runs of words are
never looked up. Each fingerprint found is then extended to the passages around it, which
are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, lower_ascii, same, saved

#: Runs of ASCII letters, digits and everything beyond ASCII. The other characters are listed one by one,
#: since Java looks such a list up in a table; ranges are tried one after another, which takes several times as long.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
#: Words in a row that make a passage; shorter benchmark items are a passage as a whole.
PASSAGE = 10
_GRAM = 5


def _split(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def words(text: Column | str) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    return _split(lower_ascii(F.col(text) if isinstance(text, str) else text))


def _starts(size: Column, length: int) -> Column:
    """0, 1, … for each run of ``length`` items in an array of a size; empty if it has fewer."""
    return F.when(size >= length, F.sequence(F.lit(0), size - length)).otherwise(F.array().cast("array<int>"))


def _near(values: str, place: Column, offsets: range) -> list[Column]:
    return [F.get(F.col(values), place + k) for k in offsets]


def _fingerprints(texts: DataFrame, lengths: list[int], *columns: str) -> DataFrame:
    """The fingerprints of ``words`` for passages of each length: ``length``, ``place`` and ``hash``.

    Passages shorter than PASSAGE are their own fingerprints, so all runs of as many words count.
    """
    short = [n for n in lengths if n < PASSAGE]
    window = PASSAGE - _GRAM + 1
    hashed = texts.select(*columns, F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))
    grams = hashed.withColumn(
        "grams", F.transform(_starts(F.size("hashed"), _GRAM), lambda i: F.xxhash64(*_near("hashed", i, range(_GRAM))))
    )
    least = grams.withColumn(
        "least", F.transform(_starts(F.size("grams"), window), lambda i: F.least(*_near("grams", i, range(window))))
    )
    # a run is chosen if it is the least of any passage that it lies in
    chosen = F.filter(
        _starts(F.size("grams"), 1),
        lambda i: F.get("grams", i) == F.greatest(*_near("least", i, range(1 - window, 1))),
    )
    kinds = [F.transform(chosen, lambda i: _fingerprint(PASSAGE, i, F.get("grams", i)))]
    for n in short:
        kinds.append(_runs(n))
    # inline_outer, since for inline Spark would filter by the arrays' size first and so work them out twice
    found = least.select(*columns, F.concat(*kinds).alias("all")).select(*columns, F.inline_outer("all"))
    return found.where("hash is not null")


def _fingerprint(length: int, place: Column, value: Column) -> Column:
    return F.struct(F.lit(length).alias("length"), place.alias("place"), value.alias("hash"))


def _runs(length: int) -> Column:
    return F.transform(
        _starts(F.size("hashed"), length),
        lambda i: _fingerprint(length, i, F.xxhash64(*_near("hashed", i, range(length)))),
    )


def _passages(starts: Column, length: Column) -> Column:
    """The passages of ``words`` at these places."""

    def passage(i: Column) -> Column:
        # word by word: slice would copy the whole text's words for each passage
        return F.concat_ws(" ", *(F.when(length > k, F.get("words", i + k)) for k in range(PASSAGE)))

    return F.transform(starts, lambda i: F.struct(i.alias("place"), passage(i).alias("passage")))


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """The distinct passages of each item: item_id, length in words, passage."""
    texts = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    texts = texts.withColumn("length", F.least(F.size("words"), F.lit(PASSAGE)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    found = texts.select("item_id", "length", _passages(starts, F.col("length")).alias("found"))
    return found.select("item_id", "length", F.inline("found")).drop("place").distinct()


def contaminated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Every place where a document has one of the ``benchmark_passages``.

    Returns doc_id, mark, length, place (words before it) and passage. ``mark`` is a hash
    of the text, which tells documents apart that share an id; rows with equal id
    and text count as one.
    """
    row = ["doc_id", "mark"]
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    lengths = [r.length for r in passages.select("length").distinct().collect()]
    own = passages.select(F.col("length").alias("own"), F.split("passage", " ").alias("words"))
    known = _fingerprints(own, lengths, "own").where("own = length").select("length", "hash").distinct()
    hits = (
        _fingerprints(marked.select(*row, words("text").alias("words")), lengths, *row)
        .join(saved(known, "benchmark-fingerprints"), ["length", "hash"])
        .groupBy(*row, "length")
        .agg(F.collect_set("place").alias("places"))
    )
    hits = saved(hits, "fingerprint-hits").withColumnsRenamed({"doc_id": "_doc_id", "mark": "_mark"})
    texts = marked.join(hits, same(F.col("doc_id"), F.col("_doc_id")) & same(F.col("mark"), F.col("_mark")))
    texts = texts.select(*row, "length", "places", words("text").alias("words"))
    # a fingerprint lies anywhere in its passage, a short passage is its own
    before = F.when(F.col("length") == PASSAGE, PASSAGE - _GRAM).otherwise(0)
    last = F.size("words") - F.col("length")
    around = F.transform("places", lambda p: F.sequence(F.greatest(p - before, F.lit(0)), F.least(p, last)))
    near = texts.select(*row, "length", _passages(F.array_distinct(F.flatten(around)), F.col("length")).alias("near"))
    near = near.select(*row, "length", F.inline_outer("near")).where("place is not null")
    return near.join(passages.select("passage").distinct(), "passage", "left_semi").distinct()


def _covered(spans: Column) -> Column:
    """How many words lie in any of the spans (place, length)."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("until"))

    def add(so_far: Column, span: Column) -> Column:
        end = span["place"] + span["length"]
        new = F.greatest(end - F.greatest(span["place"], so_far["until"]), F.lit(0))
        return F.struct(
            (so_far["covered"] + new).alias("covered"), F.greatest(end, so_far["until"]).alias("until")
        )

    return F.aggregate(F.sort_array(spans), start, add, lambda total: total["covered"].cast("long"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Returns one row for each document: doc_id, n_words, n_hit (words inside any shared
    passage), items (the ids of the items with such passages, as sorted texts)
    and contaminated (whether any word is hit).

    A passage is ten words in a row, or a whole item of fewer; case (A-Z) and everything between
    words doesn't matter. Null and empty texts have no words and are never
    hit. Items without words match nothing; items without an id are found but not
    listed; items that share an id count as one.
    """
    row = ["doc_id", "mark"]
    passages = saved(benchmark_passages(benchmark), "benchmark-passages")
    found = saved(contaminated_passages(docs, passages), "contaminated-passages")
    covered = found.groupBy(*row).agg(_covered(F.collect_list(F.struct("place", "length"))).alias("n_hit"))
    items = (
        found.select(*row, "passage").distinct()
        .join(passages.select("passage", F.col("item_id").cast("string").alias("item")), "passage")
        .groupBy(*row)
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    ids = {"doc_id": "_doc_id", "mark": "_mark"}
    hit = same(F.col("doc_id"), F.col("_doc_id")) & same(F.col("mark"), F.col("_mark"))
    summary = covered.join(items.withColumnsRenamed(ids), hit).drop(*ids.values())
    n_words = F.size(_split(F.col("text"))).cast("long")  # case doesn't change their number
    counted = docs.select("doc_id", F.xxhash64("text").alias("mark"), n_words.alias("n_words"))
    return counted.join(summary.withColumnsRenamed(ids), hit, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contamination_query(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table; the items as a count and a digest of their ids."""
    found = contamination(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
