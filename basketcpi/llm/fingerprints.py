"""Document fingerprints by consistent weighted sampling, with Spark expressions only.

A text's terms are its word shingles, weighted by how often they occur. For
each position of the fingerprint, gamma and uniform variables drawn from a hash
of the term turn its weight into a sample value, and the term with the smallest
value is the sample (Ioffe, 2010). Two texts agree at a position with a
probability equal to the generalised Jaccard similarity of their weighted terms.

The two gamma variables are drawn as sums of exponential ones, chosen so that a
term that occurs once has a plain exponential value. Values are compared by
their place in that distribution, which for such a term is its hash itself, so
only repeated terms cost logarithms.

A sample is determined by its value, so each position is a plain minimum that
Spark aggregates before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
POSITIONS = 32
UNIT = float(1 << 53)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body's lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def weighted_shingles(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``(term, weight)`` of each distinct word shingle, in lower case.

    A text of fewer words is one shingle, and so is an empty one.
    """

    def terms(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (words - 1), F.lit(1)))
        return F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, words))))

    def weighted(ordered: Column) -> Column:
        # The last place of each run of equal terms.
        ends = F.filter(
            F.sequence(F.lit(0), F.size(ordered) - 1),
            lambda i: (i == F.size(ordered) - 1) | (F.get(ordered, i) != F.get(ordered, i + 1)),
        )
        return _let(ends, lambda ends: F.transform(ends, lambda e, j: F.struct(
            F.get(ordered, e).alias("term"),
            (e - F.when(j == 0, F.lit(-1)).otherwise(F.get(ends, j - 1))).alias("weight"),
        )))

    return _let(_let(F.split(F.trim(F.lower(text)), r"\s+"), terms), weighted)


def _drawn(term: Column, position: Column) -> Column:
    """A number from 0 to 2^53: the value of a term that occurs once."""
    return F.shiftrightunsigned(F.xxhash64(term, 2 * position), 11)


def repeated_value(term: Column, weight: Column, position: Column) -> Column:
    """The value, from 0 to 2^53, by which a term of any weight competes for a position.

    With r and c the gamma variables and beta the uniform one, the value stands
    for c * exp(-r * (t - beta + 1)), where t = floor(log(weight) / r + beta).
    Here c = once + more and r = early + late, all four exponential, early being
    log(c / once) and beta = late / r. For t = 0 that leaves ``once``.
    """

    def value(v: Column) -> Column:
        c = v["once"] + v["more"]
        return _let(F.log(c / v["once"]) + v["late"], lambda r: _let(
            F.floor((F.log(weight) + v["late"]) / r),
            lambda t: F.when(t == 0, v["drawn"]).otherwise(
                F.floor(-F.expm1(-c * F.exp(v["late"] - r * (t + 1))) * UNIT)
            ),
        ))

    def exponential(bits: Column) -> Column:
        return -F.log((bits + 0.5) / float(1 << 32))

    return _let(F.struct(_drawn(term, position).alias("drawn"), F.xxhash64(term, 2 * position + 1).alias("other")),
                lambda h: _let(F.struct(
                    h["drawn"].alias("drawn"), (-F.log1p(-(h["drawn"] + 0.5) / UNIT)).alias("once"),
                    exponential(h["other"].bitwiseAND(F.lit((1 << 32) - 1))).alias("more"),
                    exponential(F.shiftrightunsigned(h["other"], 32)).alias("late"),
                ), value))


def fingerprints(texts: DataFrame, text: str = "text", positions: int = POSITIONS) -> DataFrame:
    """``texts`` with the column ``text`` replaced by ``samples``, an array of its samples.

    The other columns must tell rows apart; equal rows become one. A null text
    is an empty one.
    """
    keys = [c for c in texts.columns if c != text]
    terms = texts.select(*keys, F.explode(weighted_shingles(F.coalesce(text, F.lit("")))).alias("_t"))
    term, weight = F.col("_t.term"), F.col("_t.weight")
    values = F.transform(F.sequence(F.lit(0), F.lit(positions - 1)), lambda k: repeated_value(term, weight, k))
    terms = terms.select(*keys, term.alias("_term"), F.when(weight > 1, values).alias("_values"))
    least = [
        F.min(F.coalesce(F.get("_values", F.lit(k)), _drawn(F.col("_term"), F.lit(k)))).alias(f"_s{k}")
        for k in range(positions)
    ]
    samples = F.array(*(F.col(f"_s{k}") for k in range(positions)))
    return terms.groupBy(*keys).agg(*least).select(*keys, samples.alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits for each position."""
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(F.hash(s)), 16, "0").substr(9, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of positions that agree, which estimates generalised Jaccard similarity."""
    return F.size(F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda z: z["a"] == z["b"])) / F.size(a)
