"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the input tables, and returns a
DataFrame; ``run`` writes each step's result and reads it again, so that a step
starts from stored rows. All steps but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import common, line_dedup, mixing, near_dedup, packing, toxicity


def _renamed(docs: DataFrame, *names: str, back: bool = False) -> DataFrame:
    """The documents' own columns of these names under others, or back, so that an operator's results don't replace them."""
    pairs = {name: f"own {name}" for name in names}
    return docs.withColumnsRenamed({new: old for old, new in pairs.items()} if back else pairs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    own = _renamed(docs, "score")
    clean = toxicity.score(own, model, keep=tuple(own.columns)).where(F.col("score") < toxicity.REJECT)
    return _renamed(clean.drop("score"), "score", back=True)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    added = ("n_lines", "n_dropped")
    kept = _renamed(line_dedup.drop_repeated_lines(_renamed(docs, *added)).drop(*added), *added, back=True)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, common.same(F.col("doc_id"), F.col("_kept")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix of sources by weight: documents, and parts of documents, as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents, each piece with its sequence and its place there."""
    pieces = packing.token_pieces(docs, packing.tokenizer_file(), with_ids=True)
    pieces = common.saved(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # only lengths decide the places, so the ids are joined to them last and shuffled once
    return packing.pack(pieces.drop("ids")).join(pieces.select("row", "ids"), "row").drop("row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = common.documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = common.saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
