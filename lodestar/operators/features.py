"""Feature building: deterministic splits, word counts, TF-IDF and category codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import nonempty_tokens
from lodestar.operators.ordering import with_position

SPLIT_BUCKETS = 10_000
HOT_TERM_SHARE = 0.01  # at most 100 x (distinct terms per document) terms are broadcast


def split_side(key, train_share: float, seed: int = 42, train: str = "train", test: str = "test") -> Column:
    """'train' or 'test' from a hash of the key and seed alone.

    The side does not depend on partitioning or row order, so a re-run (or a recovered
    task) gives the same split.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < int(round(train_share * SPLIT_BUCKETS)), F.lit(train)).otherwise(F.lit(test))


FIB_MODULUS = 1 << 31
FIB_MULTIPLIER = 1327217885  # round(2^31 / golden ratio), odd


def spread_split_side(key, train_share: float, seed: int = 42, train: str = "train",
                      test: str = "test") -> Column:
    """'train' or 'test' for integer keys by Fibonacci hashing of the key and seed.

    Like ``split_side`` it depends on the key and seed alone, but the fractional
    parts of ``key / golden ratio`` fill [0, 1) evenly, so any run of consecutive ids
    splits very close to ``train_share`` even on small tables.
    """
    k = F.col(key) if isinstance(key, str) else key
    mixed = F.pmod(F.pmod(k.cast("bigint") + F.lit(seed), F.lit(FIB_MODULUS)) * F.lit(FIB_MULTIPLIER), F.lit(FIB_MODULUS))
    return F.when(mixed < F.lit(int(round(train_share * FIB_MODULUS))), F.lit(train)).otherwise(F.lit(test))


def word_count(df: DataFrame, column: str, sep: str = " ") -> DataFrame:
    """Count every non-empty token, case-sensitively (map-side combined before the shuffle)."""
    return (df.select(F.explode(nonempty_tokens(column, sep)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def term_weights(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """tf · ln((m + 1) / (df + 1)) for every (document, term).

    Terms are the lower-cased text split on whitespace.  The document frequency is
    joined back on the term, with very common terms split off to a broadcast join.
    """
    m = docs.count()
    terms = docs.select(id_col, F.explode(F.filter(F.split(F.lower(text_col), r"\s+"), lambda t: t != "")).alias("term"))
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # Terms in more than HOT_TERM_SHARE of the documents would pile up in one partition of
    # the join; their few frequencies are broadcast instead, and only the rest shuffle.
    hot = F.broadcast(doc_freq.where(F.col("df") > max(1, int(m * HOT_TERM_SHARE))))
    tagged = tf.join(hot, "term", "left")
    cold = tagged.where(F.col("df").isNull()).drop("df").join(doc_freq, "term")
    joined = tagged.where(F.col("df").isNotNull()).unionByName(cold)
    return joined.select(id_col, "term", "tf",
                         (F.col("tf") * F.log(F.lit(float(m + 1)) / (F.col("df") + 1))).alias("weight"))


def category_codes(df: DataFrame, columns: Sequence[str], first_position: int) -> DataFrame:
    """Consecutive codes for every distinct (position, value), ordered by position then value.

    A null value is a value of its own and sorts first.  Numbering is distributed.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(first_position + i).alias("position"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)
    ]))).distinct()
    coded = with_position(pairs, [F.asc_nulls_first("position"), F.asc_nulls_first("value")], name="code", start=0)
    return coded.select(F.col("position").cast("int"), "value", "code")
