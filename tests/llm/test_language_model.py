"""The n-gram model against a plain version that reads one word after another."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.llm import language_model
from lodestar.llm.language_model import Smoothing, score


def plain_scores(texts, learnt, how):
    tokens = [(t or "").lower().split() + [None] for t in texts]
    grams = Counter(tuple(t[i - n : i]) for t, k in zip(tokens, learnt) if k for n in range(1, how.order + 1) for i in range(n, len(t) + 1))
    single = {g: c for g, c in grams.items() if len(g) == 1}
    total = sum(single.values())

    def chance(context, word):
        if not context:
            return (grams[(word,)] + how.unseen) / (total + how.unseen * (len(single) + 1))
        seen = grams[context]
        if not seen:
            return chance(context[1:], word)
        weight = how.weights[len(context) - 1] * seen**how.growth
        return (grams[(*context, word)] + weight * chance(context[1:], word)) / (seen + weight)

    out = []
    for t in tokens:
        steps = [math.log10(chance(tuple(t[max(0, i - how.order + 1) : i]), w)) for i, w in enumerate(t)]
        out.append((len(t), sum((w,) in single for w in t), total, sum(math.log10(chance((), w)) for w in t), sum(steps)))
    return out


@pytest.mark.parametrize("how", [Smoothing(), Smoothing(1), Smoothing(2, (3.0,), 0.0), Smoothing(4, (9.0, 2.0, 1.0), 0.5)])
def test_scores_equal_a_plain_model(spark, monkeypatch, how):
    monkeypatch.setattr(language_model, "LANE", 7)
    draw = random.Random(4)
    texts = [None, "", " \t", "A a A", "é É\x0bnever", "a b c " * 30, "a b c " * 30] + [
        " ".join(draw.choice("abcdefgh") for _ in range(draw.randrange(40))) for _ in range(80)]
    rows = [(None if i == 3 else i // 2, t, i % 5 != 4, "k", "v", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, key string, value string, block int")
    found = score(docs, F.when(F.col("known"), True), how=how).collect()
    wanted = plain_scores(texts, [r[2] for r in rows], how)
    order = lambda r: (r[0] is not None, r[0], r[1:])
    close = lambda row: tuple(round(x, 6) if isinstance(x, float) else x for x in row)
    assert sorted(map(close, found), key=order) == sorted((close((r[0], r[2], *w)) for r, w in zip(rows, wanted)), key=order)


def test_an_empty_table_stays_empty(spark):
    assert score(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []


def test_no_text_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
