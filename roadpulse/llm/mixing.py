"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of a source, document after document, are cut into blocks. Every
output shard gets a multinomial share of each source's slots; a slot's block
comes from a pseudorandom permutation of the source's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SPACE, WORD, documents, order_ranges, same, saved

BLOCK_WORDS = 256
MOST_REPEATS = 3
OUTPUT_SHARDS = 64
_ROUNDS = 24


def permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1 that depends on ``key``, computed at one index.

    Each round pairs every index with its mirror image about a random point and
    swaps the two if a hash of the larger one says so.
    """

    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.xxhash64(key, step, F.lit("point")), size) - x
        other = F.when(other < 0, other + size).otherwise(other)
        return F.when(F.pmod(F.xxhash64(key, step, F.greatest(x, other)), F.lit(2)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def laid_out(rows: DataFrame) -> DataFrame:
    """Adds ``start``, where a row's words begin in its source, and ``_row``, which tells equal rows apart.

    ``rows`` has doc_id, source and size. A source is cut into ranges of a hash,
    whose totals are summed up first, so that one large source takes many tasks.
    """
    rows = rows.withColumn("_order", F.xxhash64("doc_id", "size")).withColumn("_range", order_ranges(F.col("_order")))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum")).select(
        F.col("source").alias("_source"), F.col("_range").alias("_part"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy("source", "_range").orderBy("_order", "doc_id", "size")
    until = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_end", F.sum("size").over(until))
        .withColumn("_row", F.row_number().over(inside))
        .join(offsets, same(F.col("source"), F.col("_source")) & (F.col("_range") == F.col("_part")))
        .withColumn("start", F.col("_before") + F.col("_end") - F.col("size"))
        .drop("_order", "_source", "_part", "_before", "_end")
    )


def source_targets(sizes: DataFrame, weights: Column, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row a source (source, source_size): its share by weight of all words.

    No target exceeds ``most`` times its source's size; what is over goes to the
    other sources by weight. Sources fill up in the order of their size for each
    unit of weight, so one running sum finds which do: a source is full if the
    level that the rest would share lies above its own.
    """
    rows = sizes.withColumn("_weight", weights.cast("double")).withColumn(
        "_full_at", most * F.col("source_size") / F.col("_weight")
    )
    order = Window.orderBy("_full_at", "source")
    total = F.sum("source_size").over(Window.partitionBy())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) / F.sum("_weight").over(rest)
    rows = rows.withColumn("_level", level).withColumn("_open", F.col("_full_at") >= F.col("_level"))
    # the level at which the first source isn't full holds for all after it
    shared = F.min_by("_level", F.struct("_full_at", "source")).over(Window.partitionBy("_open"))
    return rows.withColumn(
        "target", F.when(F.col("_open"), shared * F.col("_weight")).otherwise((most * F.col("source_size")).cast("double"))
    ).drop("_weight", "_full_at", "_level", "_open")


def slots(targets: DataFrame, block: int, shards: int, seed: int) -> DataFrame:
    """One row for each block that the mix takes: source, block, take (words of it), shard.

    Whole passes over a source come first (``pass`` from 0), then a part of one.
    The part takes whole blocks in permuted order and cuts the last, so that a
    source gives exactly its target, rounded. A shard's number of slots of each
    source is a multinomial draw given the source's total.
    """
    # with a number of its own, the exchange isn't merged into one task for having few rows before they are spelt out
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = F.col("source_size")
    wanted = F.round("target").cast("long")
    plan = (
        targets.where("source_size > 0")
        .withColumn("_full", F.floor(words / block))
        .withColumn("_blocks", F.ceil(words / block))
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.floor(wanted / words))))
        .withColumn("_left", F.least(words, wanted - F.col("_pass") * words))
        .where("_left > 0")
        # long sources are spelt out in pieces, so that no row grows with the source
        .withColumn("_count", F.ceil(F.col("_left") / block))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("_count") - 1) / 4096))))
        .repartition(tasks, "source", "_pass", "_piece")
        .withColumn(
            "_slot",
            F.explode(F.sequence(F.col("_piece") * 4096, F.least(F.col("_piece") * 4096 + 4096, F.col("_count")) - 1)),
        )
    )
    key = F.xxhash64(F.lit(seed), "source", "_pass")
    index = F.when(
        F.col("_slot") < F.col("_full"), permuted(F.col("_slot"), F.col("_full"), key)
    ).otherwise(F.col("_slot"))
    return plan.select(
        "source",
        F.col("_pass").alias("pass"),
        index.alias("block"),
        F.least(F.lit(block), F.col("_left") - F.col("_slot") * block).alias("take"),
        F.pmod(F.xxhash64(key, "_slot", F.lit("shard")), F.lit(shards)).cast("int").alias("shard"),
    )


def mix(
    rows: DataFrame, block: int = BLOCK_WORDS, most: int = MOST_REPEATS, shards: int = OUTPUT_SHARDS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents the mix takes.

    ``rows`` needs doc_id, source and size (words) and may have more. Sources in code-point order,
    null last, weigh 1, 2, 3, 1, 2, 3 ... Returns the placed rows (with ``start``,
    ``_range`` and ``_row``, source_size and target) and the pieces taken: the
    key source, _range, _row of a row, ``first`` word in the document, ``taken``
    words, ``pass`` and ``shard``. The same rows give the same mix. Documents
    without words are in no piece; without any words all targets are 0.
    """
    placed = saved(laid_out(rows), "mix-rows")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    targets = saved(source_targets(sizes.withColumn("_place", place), F.col("_place") % 3 + 1, most), "mix-targets")
    # the slots grow with the words, though they come from one row a source: never broadcast them
    chosen = slots(targets, block, shards, seed).withColumnRenamed("source", "_source").hint("merge")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = placed.where("size > 0").withColumn("_block", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("_block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("_block") * block + F.col("take"))
    taken = (
        pieces.join(chosen, same(F.col("source"), F.col("_source")) & (F.col("_block") == F.col("block")))
        .withColumn("taken", end - begin)
        .where("taken > 0")
        .select("source", "_range", "_row", (begin - F.col("start")).alias("first"), "taken", "pass", "shard")
    )
    by_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    placed = placed.join(by_source, same(F.col("source"), F.col("_source"))).drop("_source")
    return placed, taken


def word_count(text: Column) -> Column:
    """Words of a text; none if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_taken(placed: DataFrame, taken: DataFrame) -> DataFrame:
    """The result of ``mix`` with one row for each placed row: ``taken`` words in all, and ``shards``.

    ``shards`` lists the output shards that take words of the row, in order, each
    with their number; it is empty for a row that the mix leaves out.
    """
    row = ["source", "_range", "_row"]
    # both sums need the pieces of a row in one place, so they are moved once; a row has one entry a shard at most
    by_shard = taken.repartition(*row).groupBy(*row, "shard").agg(F.sum("taken").alias("taken"))
    sums = by_shard.groupBy(*row).agg(
        F.sum("taken").alias("taken"), F.array_sort(F.collect_list(F.struct("shard", "taken"))).alias("shards")
    ).withColumnsRenamed({"source": "_source", "_range": "_part", "_row": "_at"})
    found = same(F.col("source"), F.col("_source")) & (F.col("_range") == F.col("_part")) & (F.col("_row") == F.col("_at"))
    none = F.expr("cast(array() as array<struct<shard:int,taken:bigint>>)")
    return placed.join(sums, found, "left").select(
        *placed.columns, F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.coalesce("shards", none).alias("shards")
    )


def mix_query(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each row of the whole ``documents`` table, and for which shards."""
    rows = documents(spark, tables).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return words_taken(*mix(rows)).select("doc_id", "size", "source_size", "target", "taken", "shards")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each piece taken becomes a row with the piece's own text.

    Returns the columns of ``docs`` (doc_id, text, lang, source, n_chars at
    least); neighbouring blocks of a document that come in one pass are joined,
    so a document that is taken whole stays whole. White space between words is
    kept. Documents without words are not in the mix. As a document stays whole,
    the shards of its blocks play no part here.
    """
    columns = docs.columns
    # the number of a row in the stored table tells rows with equal ids apart
    numbered = docs.withColumns({"_size": word_count(F.col("text")), "_id": F.monotonically_increasing_id()})
    sized = saved(numbered, "mix-documents")
    rows = sized.select("doc_id", "source", F.col("_size").alias("size"), F.col("_id").alias("_doc"))
    placed, taken = mix(rows)
    runs = Window.partitionBy("source", "_range", "_row", "pass").orderBy("first")
    fresh = F.coalesce(F.col("first") != F.lag(F.col("first") + F.col("taken")).over(runs), F.lit(True))
    spans = (
        taken.withColumn("_run", F.sum(fresh.cast("int")).over(runs))
        .groupBy("source", "_range", "_row", "pass", "_run")
        .agg(F.min("first").alias("_first"), F.sum("taken").alias("_taken"))
        .withColumnsRenamed({"source": "_source", "_range": "_part", "_row": "_at"})
    )
    found = same(F.col("source"), F.col("_source")) & (F.col("_range") == F.col("_part")) & (F.col("_row") == F.col("_at"))
    chosen = placed.join(spans, found).select("_doc", "_first", "_taken")
    parts = F.regexp_extract_all(F.col("text"), F.lit(f"{WORD}(?:{SPACE})?"), F.lit(0))
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(parts, F.col("_first") + 1, F.col("_taken")), "")
    )
    mixed = sized.join(chosen, F.col("_id") == F.col("_doc"))
    return mixed.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(
        *[F.col(f"`{c}`") for c in columns]
    )
