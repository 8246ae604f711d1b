"""Secrets in texts: known forms, and strings that a battery of randomness tests takes for random."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, saved

#: Known forms in the order in which spans at one place are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Runs that may be random strings.
RUN = "[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = [_DIGITS + "abcdef", _DIGITS + _SMALL, _DIGITS + _SMALL.upper(), _DIGITS + _SMALL.upper() + _SMALL + "+/_-"]
#: 95 % of random strings stay below this sum of three squared normal deviates.
CUTOFF = 7.81
FALSE_SHARE = 0.05

#: Ordinary strings: letters in per mille of English text, none under 5 so that other languages fit too, and
#: a change between capitals, small letters, digits and signs after one character in five.
_LETTERS = dict(zip(_SMALL, (82, 15, 28, 43, 127, 22, 20, 61, 70, 5, 8, 40, 24, 67, 75, 19, 5, 60, 63, 91, 28, 10, 24, 5, 20, 5), strict=True))
_CHARACTERS = _DIGITS + _SMALL + "+/_-"
_LOGS = [
    math.log(_LETTERS[c] / sum(_LETTERS.values()) if c in _LETTERS else 1 / 10 if c in _DIGITS else 1 / 4) for c in _CHARACTERS
]
_KIND_RUN = "[0-9]+|[A-Z]+|[a-z]+|[+/_-]+"
_STAY, _CHANGE = math.log(0.8), math.log(0.2 / 3)
#: Strings less likely than this power of 1/e to be ordinary count as equal.
_MOST = 99


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def _parts(items: Column) -> Column:
    """An array of n items cut into about sqrt(n) arrays of as many; empty if there are none."""

    def cut(x: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(x))).cast("int")
        return F.when(F.size(x) > 0, F.transform(F.sequence(F.lit(1), F.size(x), width), lambda at: F.slice(x, at, width)))

    return F.coalesce(_let(items, cut), F.array())


def _apart(items: Column, others: Column) -> Column:
    """The spans of ``items`` that overlap none of ``others``.

    The others are looked at in parts, each only if the stretch from its first
    start to its last end overlaps, so that a text with many spans of both takes
    far less than their product.
    """

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    parts = F.transform(
        _parts(others),
        lambda p: F.struct(
            F.array_min(F.transform(p, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(p, lambda s: s["end"])).alias("end"),
            p.alias("spans"),
        ),
    )
    return _let(
        parts,
        lambda known: F.filter(
            items, lambda r: ~F.exists(known, lambda p: overlap(p, r) & F.exists(p["spans"], lambda s: overlap(s, r)))
        ),
    )


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """All matches as structs of start, end (code points, end exclusive), kind place and text.

    Matches whose ``group`` has under ``least`` characters are dropped. Positions
    follow from the lengths of the matches and of what lies between them.
    """

    def place(found: Column, between: Column) -> Column:
        def step(done: Column, k: Column) -> Column:
            start = done["at"] + F.length(F.get(between, k))
            end = start + F.length(F.get(found, k))
            one = F.struct(
                start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), F.get(found, k).alias("text")
            )
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

        def part(done: Column, ks: Column) -> Column:
            start = F.struct(done["at"].alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))
            return F.aggregate(
                ks, start, step, lambda x: F.struct(x["at"].alias("at"), F.concat(done["parts"], F.array(x["spans"])).alias("parts"))
            )

        # adding to an array copies it, so the spans are gathered in parts
        none = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPANS}>)").alias("parts"))
        placed = F.aggregate(_parts(F.sequence(F.lit(0), F.size(found) - 1)), none, part, lambda done: F.flatten(done["parts"]))
        if least:
            placed = F.filter(placed, lambda s: F.length(F.regexp_extract(s["text"], pattern, group)) >= least)
        return F.when(F.size(found) > 0, placed)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # split once for each text, not once for each match
    placed = _let(found, lambda x: F.when(F.size(x) > 0, _let(F.split(text, pattern), lambda between: place(x, between))))
    return F.coalesce(placed, F.expr(f"cast(array() as {_SPANS})"))


_SPANS = "array<struct<start:int,end:int,kind:int,text:string>>"


def _alphabet(token: Column) -> Column:
    """The alphabet that a string's characters suggest."""
    return (
        F.when(token.rlike("^[0-9a-f]+$"), _ALPHABETS[0])
        .when(token.rlike("^[0-9a-z]+$"), _ALPHABETS[1])
        .when(token.rlike("^[0-9A-Z]+$"), _ALPHABETS[2])
        .otherwise(_ALPHABETS[3])
    )


def strangeness(token: Column) -> Column:
    """The whole number s for which an ordinary string looks as random as this one with a chance of exp(-s) at most.

    An ordinary string is x times likelier as a random one than as an ordinary
    one with a chance of 1/x at most, whatever its length; the choice among the
    alphabets makes that 4/x.
    """
    logs = F.array(*map(F.lit, _LOGS))
    letters = F.aggregate(
        F.split(F.lower(token), ""), F.lit(0.0), lambda t, c: t + F.get(logs, F.position(c, F.lit(_CHARACTERS)) - 1)
    )
    changes = F.size(F.regexp_extract_all(token, F.lit(_KIND_RUN), F.lit(0))) - 1
    ordinary = letters + changes * _CHANGE + (F.length(token) - 1 - changes) * _STAY
    random = -F.length(token) * F.log(F.length(_alphabet(token)).cast("double"))
    return F.greatest(F.lit(0), F.least(F.lit(_MOST), F.floor(random - ordinary - math.log(len(_ALPHABETS))).cast("int")))


def randomness(token: Column) -> Column:
    """How far a string is from a uniformly random one over the alphabet that its characters suggest.

    The sum of three squared deviates: pairs of equal characters (the
    chi-squared statistic of the alphabet's uniformity), runs in the lower and
    upper half of the alphabet, and correlation of neighbours.
    """
    def tests(codes: Column, size: Column) -> Column:
        n = F.size(codes).cast("double")
        k = size.cast("double")
        zero = F.lit(0.0)
        equal = F.aggregate(
            F.array_distinct(codes), zero, lambda t, c: t + F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2))
        ) - n
        pairs = n * (n - 1)
        uniform = (equal - pairs / k) / F.sqrt(2 * pairs / k * (1 - 1 / k))
        later = F.sequence(F.lit(1), F.size(codes) - 1)
        high = [lambda i: F.get(codes, i) * 2 >= size, lambda i: F.get(codes, i - 1) * 2 >= size]
        changes = F.size(F.filter(later, lambda i: high[0](i) != high[1](i))).cast("double")
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        products = F.aggregate(later, zero, lambda t, i: t + (F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle))
        serial = products / spread / F.sqrt(n - 1)
        return uniform * uniform + runs * runs + serial * serial

    def coded(letters: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.position(c, letters) - 1)
        return _let(codes, lambda x: tests(x, F.length(letters)))

    return _let(_alphabet(token), coded)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the found spans of each document, in order: those of known forms, and random strings.

    ``found`` and ``random`` are arrays of start, end, kind (place in KINDS) and
    text. A null or empty text has none. A random string has a letter, passes
    the tests and lies in no span of a known form. Each string has its own chance
    of being an ordinary one; over all strings, the least likely are reported as
    far as no more than a twentieth of the finds is expected to be false.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.expr(f"cast(array() as {_SPANS})")
    # the plain tests are quick and rule out most texts
    assign = F.when(F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")), spans(text, ASSIGN, "assign", 1, 6)).otherwise(none)
    access = F.when(F.contains(text, F.lit("AKIA")), spans(text, ACCESS, "access")).otherwise(none)
    runs = F.when(text.rlike(RUN), spans(text, RUN, "random")).otherwise(none)
    rows = docs.select("doc_id", "text", assign.alias("_assign"), access.alias("_access"), runs.alias("_runs"))
    # a long hex string lies in a run of 20 characters or more
    hexes = F.when(F.size("_runs") > 0, spans(text, HEX, "hex")).otherwise(none)
    known = F.concat("_assign", "_access", hexes)
    rows = rows.select("doc_id", known.alias("found"), "_runs")
    tested = F.transform(
        _apart(F.col("_runs"), F.col("found")),
        lambda r: F.struct(
            r.alias("span"),
            F.when(r["text"].rlike("[A-Za-z]") & (randomness(r["text"]) <= CUTOFF), strangeness(r["text"])).otherwise(0).alias("strange"),
        ),
    )
    rows = saved(rows.select("doc_id", "found", tested.alias("tested")), "secret-spans")

    counts = rows.select(F.explode("tested.strange").alias("strange")).groupBy("strange").count().collect()  # 100 rows at most
    total, finds, least = sum(r["count"] for r in counts), 0, _MOST + 1
    for strange, n in sorted(((r["strange"], r["count"]) for r in counts), reverse=True):
        finds += n
        if math.exp(-strange) * total <= FALSE_SHARE * finds:
            least = strange
    random = F.filter("tested", lambda t: t["strange"] >= least)
    return rows.select("doc_id", "found", F.transform(random, lambda t: t["span"]).alias("random"))


def written(found: Column) -> Column:
    """Spans as kind:start:end by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secrets_query(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each row of the whole ``documents`` table, as counts and spans without their text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return find_secrets(documents(spark, tables)).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(written(F.col("found")), 256).alias("base_sha256"),
        written(F.concat("found", "random")).alias("spans"),
    )
