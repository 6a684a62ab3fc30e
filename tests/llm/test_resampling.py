"""Importance resampling against a plain version, and its hash functions against the usual libraries."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from lodestar.llm.resampling import NgramTable, Slices, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def byte_strings():
    draw = random.Random(1)
    strings = [draw.randbytes(draw.choice([0, 1, 3, 4, 5, 8, 12, 31, 32, 33, 64, 70, 300])) for _ in range(2000)]
    lengths = np.array([len(s) for s in strings])
    return strings, np.frombuffer(b"".join(strings), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def test_hashes_equal_those_of_the_libraries():
    strings, raw, starts, lengths = byte_strings()
    assert Slices(raw).xxhash64(starts, lengths).tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    assert Slices(raw).crc32(starts, lengths).tolist() == [zlib.crc32(s) for s in strings]


def test_strings_with_equal_hashes_get_slots_of_their_own(monkeypatch):
    strings, raw, starts, lengths = byte_strings()
    monkeypatch.setattr(Slices, "xxhash64", lambda self, starts, lengths: np.full(len(starts), 7, dtype=np.uint64))
    table = NgramTable(Slices(raw), starts[:300], lengths[:300], 1000)
    assert len({(s, slot) for s, slot in zip(strings, table.slots.tolist())}) == len(set(strings[:300])) == len(set(table.slots.tolist()))
    assert table.count[table.slots].tolist() == [strings[:300].count(s) for s in strings[:300]]


def plain_resample(rows, target, percent, fewest, buckets):
    def features(text):
        words = WORD.findall((text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    described = [(key, *features(text)) for key, text in rows]
    corpus, wanted = Counter(b for _, _, f in described for b in f), Counter(b for text in target for b in features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out = []
    for key, words, found in described:
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append((words, (key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
    able = sorted((r for words, r in out if words >= fewest), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r, drawn.get(r[0]) if words >= fewest else None) for words, r in out]


def test_draw_equals_a_plain_version(spark):
    draw = random.Random(8)
    texts = [None, "", "--", "Ab1 é日本x " * 9, "a-b a_b A.B", "w" * 5000, "same text " * 20, "same text " * 20] + [
        "".join(draw.choice("abAB1é -.\t\n") for _ in range(draw.randrange(300))) for _ in range(300)]
    rows = [(None if i == 3 else i, t) for i, t in enumerate(texts)]
    target = [None, "ab ab 1 é a b", "same text " * 3]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, rank int, key string, words int")
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, fewest_words=5, buckets=97)
    order = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_resample(rows, target, 30, 5, 97), key=order)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
    one = spark.createDataFrame([(1, "a b c " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, none, percent=100).collect()] == [1]
