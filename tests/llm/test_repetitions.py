"""Runs of repeated words against a search of every period."""

import random

from lodestar.llm.repetitions import find_repetitions


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > begin and end - begin + period >= max(12, 2 * period):
                found.setdefault((begin, end - begin + period), period)
            begin = end + 1
    return sorted((begin, period, length) for (begin, length), period in found.items())


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    """Random texts with repeated endings, made up for the test."""
    draw = random.Random(5)
    texts = [None, "", " ", "a " * 11, "a " * 12, "a b " * 6, "A a " * 7, "long " * 5000, " ".join(map(str, range(700))) + " " + " ".join(map(str, range(700)))]
    for _ in range(600):
        letters = draw.choice(["ab", "abc", "abcdefgh"])
        words = [draw.choice(letters) for _ in range(draw.randrange(1, 120))]
        for _ in range(draw.randrange(3)):
            words += (words[-draw.randrange(1, 40) :] * draw.randrange(1, 6))[: draw.randrange(1, 150)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, key string, runs int")
    found = {r["doc_id"]: r for r in find_repetitions(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 1, 5000)] if i == 7 else plain_runs(words)
        repeated = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 12), (1, "a " * 12), (1, "a " * 12), (1, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["runs"]), r["collapsed"]) for r in find_repetitions(docs).collect()) == [
        (0, 1, "a"), (1, 0, ""), (1, 1, "a"), (1, 1, "a")]
    assert find_repetitions(docs.limit(0)).collect() == []
