"""Quality rules, applied as a cascade that tries first what rejects most for its cost."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, documents, saved

SAMPLE = 2000
WINDOW = 5
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def occurrences(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters a text has."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five that the text has twice or more, the first time included.

    Each run's hash is joined with its position in one number. In sorted order
    equal runs are neighbours; their words are compared too. What the repeated
    runs cover follows from the distances between their positions.
    """

    def positions(order: Column, mask: Column) -> Column:
        def again(k: Column) -> Column:
            a, b = F.get(order, k - 1), F.get(order, k)
            return (a.bitwiseOR(mask) == b.bitwiseOR(mask)) & (
                F.slice(words, a.bitwiseAND(mask).cast("int") + 1, WINDOW)
                == F.slice(words, b.bitwiseAND(mask).cast("int") + 1, WINDOW)
            )

        found = F.filter(F.sequence(F.lit(1), F.size(order) - 1), again)
        both = F.flatten(F.transform(found, lambda k: F.array(F.get(order, k - 1), F.get(order, k))))
        return F.sort_array(F.array_distinct(F.transform(both, lambda x: x.bitwiseAND(mask))))

    def covered(at: Column) -> Column:
        gaps = F.transform(
            F.sequence(F.lit(1), F.size(at) - 1), lambda k: F.least(F.lit(WINDOW).cast("long"), F.get(at, k) - F.get(at, k - 1))
        )
        more = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)
        return F.when(F.size(at) == 0, F.lit(0).cast("long")).when(F.size(at) == 1, F.lit(WINDOW).cast("long")).otherwise(more + WINDOW)

    def runs(mask: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")),
        )
        return _let(F.sort_array(hashes), lambda order: _let(positions(order, mask), covered))

    # as many low bits as a position needs
    mask = F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(F.size(words)))).cast("long") - 1
    return F.when(F.size(words) > WINDOW, _let(mask, runs)).otherwise(F.lit(0).cast("long"))


def measured(docs: DataFrame) -> DataFrame:
    """Adds the counts that quality rules use: n_words, word_chars, n_symbols, n_lines_with_words, n_dup_lines, n_repeat_words.

    A null text counts as empty. Input columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    line_counts = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines_with_words"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    own = ["n_words", "word_chars", "n_symbols", "n_lines_with_words", "n_dup_lines", "n_repeat_words"]
    return (
        docs.drop(*own)
        .withColumns({"_counts": counts, "_lines": line_counts, "n_symbols": occurrences(text, _SYMBOLS)})
        .withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "word_chars", "n_repeat_words")})
        .withColumns({c: F.col(f"_lines.{c}") for c in ("n_lines_with_words", "n_dup_lines")})
        .drop("_counts", "_lines")
    )


def rules() -> dict[str, Column]:
    """Rules on a measured document; each is true for a text to reject."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") > 0.4 * words,
        "exclamations": occurrences(F.coalesce("text", F.lit("")), "!") > 0.5 * words,
        "word_length": (F.col("word_chars") > 25 * words) | (F.col("word_chars") < 1.5 * words),
        "repeated_lines": F.col("n_dup_lines") > 0.2 * F.col("n_lines_with_words"),
    }


def cheapest_first(docs: DataFrame, checks: dict[str, Column], sample: int = SAMPLE) -> list[str]:
    """The rules' names by rows rejected for each second, measured on up to ``sample`` rows.

    The order changes the work, never the verdict.
    """
    rows = saved(docs.limit(sample), "rule-sample")
    rates = {}
    for name, check in checks.items():
        began = time.monotonic()
        rejected = rows.where(check).count()
        rates[name] = rejected / (time.monotonic() - began)
    return sorted(rates, key=lambda name: -rates[name])


def cascade(checks: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a row, or null; later rules aren't evaluated for it."""
    first = F
    for name in order:
        first = first.when(checks[name], F.lit(name))
    return first.otherwise(F.lit(None).cast("string")) if order else F.lit(None).cast("string")


def quality_query(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for each row of the whole ``documents`` table.

    Texts of fewer than 10 words, or with over 20 % of their words in repeated
    runs, are rejected outright; the others pass through the cascade.
    """
    docs = documents(spark, tables).select("doc_id", "text")
    checks = rules()
    order = cheapest_first(measured(docs.limit(SAMPLE)), checks)
    rows = measured(docs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(cascade(checks, order).isNull()).alias("kept"),
    )
