"""Each operator against a plain version, on small rows that include odd ones."""

import base64
import hashlib
import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lodestar.llm import ann, bpe, jaccard, language, packing, quotations, sharding, topk, toxicity, warc

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "a", "don't  stop\n\n 'street' 12ab", "é日本 🎉 x", "<|endoftext|>", "ab" * 3000, " \t\n", "the the the " * 400]
DOCS = "doc_id long, text string, key string, value string"


def docs_of(spark, texts):
    """Documents with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "k", "v") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def plain_codec():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_rank_file(RANKS).splitlines())}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_gives_the_public_librarys_ids_and_decodes_them(spark, plain_codec):
    random.seed(3)
    texts = ODD_TEXTS + ["".join(random.choice("aab 'snt\trevl.-1é日 ") for _ in range(60)) for _ in range(200)]
    encoded = bpe.encode(docs_of(spark, texts), RANKS)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert ids == {i: plain_codec.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["decoded"]) for r in bpe.decode(encoded, RANKS).collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_packing_fills_sequences_and_keeps_every_token(spark, plain_codec):
    pieces = packing.pack(docs_of(spark, ODD_TEXTS), RANKS, length=64).collect()
    found, line = defaultdict(list), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(found[p["doc_id"]]) and p["length"] * 4 == len(p["ids"])
        found[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert found == {i: [*plain_codec.encode_ordinary(t or ""), 1] for i, t in enumerate(ODD_TEXTS)}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == line[p["sequence_id"]]
        line[p["sequence_id"]] += p["length"]
    assert sorted(line.values())[1:] == [64] * (len(line) - 1)


def test_hilbert_neighbours_touch():
    points = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(packing.hilbert_index(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def vector_rows(spark):
    values = np.random.default_rng(1).standard_normal((300, 8)).round(2)
    values[40:60] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(300, None), (301, []), (302, [None] * 8), (303, [float("nan")] * 8), (304, [1.0] * 3), (305, [float("inf")] + [0.0] * 7)]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("k", [4, 500])
def test_exact_top_k_equals_brute_force(spark, k):
    values, df = vector_rows(spark)
    got = defaultdict(list)
    for r in topk.exact_top_k(df, lambda key: key % 50 == 0, k).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(values * 256).astype(np.int64)
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        assert got[query] == sorted(((i, int(s)) for i, s in enumerate(scores) if i != query), key=lambda x: (-x[1], x[0]))[:k]


def test_exact_top_k_with_large_components(spark):
    """One vector with components of a billion, among others of any size, by Python's unbounded integers."""
    draw = random.Random(9)
    rows = [[draw.choice([-1, 1]) * draw.random() * 10 ** draw.randrange(5) for _ in range(6)] for _ in range(60)]
    rows[7] = [1e9, -1e9, 3e8, 0.0, 1e9, -5.5]
    found = defaultdict(list)
    for r in topk.exact_top_k(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), lambda key: key < 10, 5).collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = [[math.floor(256 * x) for x in row] for row in rows]
    for query in range(10):
        scores = [(i, sum(x * y for x, y in zip(row, whole[query]))) for i, row in enumerate(whole) if i != query]
        assert sorted(found[query], key=lambda x: (-x[1], x[0])) == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]


def test_neighbours_reach_recall_with_exact_scores(spark):
    values, df = vector_rows(spark)
    got = defaultdict(list)
    for r in ann.nearest(df, lambda key: key % 20 == 0, 10).orderBy("query_id", "rank").collect():
        assert r["vec_id"] != r["query_id"] and r["score"] == pytest.approx(values[r["vec_id"]] @ values[r["query_id"]], abs=1e-12)
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query in range(0, 300, 20):
        scores = values @ values[query]
        hits += len(set(got[query]) & set([i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]))
    assert hits >= 0.9 * 10 * 15


@pytest.mark.parametrize("longest", [1e3, 1e20, 1e200])
def test_one_long_vector_leaves_the_other_neighbours(spark, longest):
    values = np.random.default_rng(2).standard_normal((2_000, 16))
    values /= np.linalg.norm(values, axis=1)[:, None]
    values[7] *= longest
    values[9] /= longest
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in ann.nearest(df, lambda key: key % 20 == 9, 10, probe=1.0).collect():
        got[r["query_id"]].add(r["vec_id"])
    wanted = {q: set([i for i in np.argsort(-(values @ values[q])) if i != q][:10]) for q in range(9, 2_000, 20)}
    assert sum(len(got[q] & wanted[q]) for q in wanted) >= 0.95 * 10 * len(wanted)
    assert all((7 in got[q]) == (7 in wanted[q]) for q in wanted)


def test_vectors_of_each_length_find_their_own_kind(spark):
    values = np.random.default_rng(3).standard_normal((50, 6)).round(2)
    rows = [(i, v[: 4 if i % 5 == 0 else 6].tolist()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for found in (topk.exact_top_k(df, lambda key: key < 6, 3), ann.nearest(df, lambda key: key < 6, 3, probe=1.0)):
        pairs = [(r["query_id"], r["vec_id"]) for r in found.collect()]
        assert sorted(q for q, _ in pairs) == sorted([*range(6)] * 3)
        assert all((q % 5 == 0) == (v % 5 == 0) for q, v in pairs)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_groups_equal_brute_force(spark):
    random.seed(5)
    texts = [None, "", "  ", "one two", "One  TWO", "one two three", *ODD_TEXTS]
    for size in [5, 6, 8, 9, 12, 20, 40, 90, 200]:
        for _ in range(4):
            base = [f"w{random.randrange(10**6)}" for _ in range(size)]
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3):
                copy = base[: random.randint(max(1, size - 2), size)]
                for _ in range(edits * size // 60 + (edits > 1)):
                    copy[random.randrange(len(copy))] = "changed"
                texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_groups(docs_of(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("tile_rows", [jaccard.TILE_ROWS, 20])
def test_jaccard_groups_many_texts_near_the_limit(spark, monkeypatch, tile_rows):
    """Copies of one text, changed so much that about half of their pairs are linked, and one that none is linked to."""
    monkeypatch.setattr(jaccard, "TILE_ROWS", tile_rows)
    draw = random.Random(7)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(draw.choice("xyz") + str(i) if draw.random() < share else w for w in base)
             for i, share in enumerate([0.015] * 60 + [0.03] * 60 + [0.05] * 60)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(docs_of(spark, texts)).collect()}
    assert got == dict(enumerate(group)) and 2 < len(set(group)) < len(texts) - 50


def test_jaccard_links_texts_without_a_key(spark):
    """Two texts that only a third one, whose key is null, holds together."""
    words = [f"w{i}" for i in range(60)]
    change = lambda at: " ".join("other" if i == at else w for i, w in enumerate(words))
    df = spark.createDataFrame([(1, change(20)), (None, change(None)), (2, change(40))], "doc_id long, text string")
    rows = jaccard.similar_groups(df).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 1), (1, 1), (2, 1)]


def test_toxicity_ignores_which_group_is_mentioned(spark):
    """Made-up labelled sentences in which one group happens to occur in toxic texts only."""
    random.seed(2)
    filler = ["garden", "river", "window", "music", "morning", "paper", "market", "bridge"]
    rows = []
    for i in range(400):
        words = random.sample(filler, 4)
        if i % 4 == 0:
            words += ["idiot"] * (i % 8 == 0) + ["moron"] * (i % 8 != 0) + ["muslims"] * (i % 3 > 0)
        elif i % 3 == 0:
            words.append("people")
        random.shuffle(words)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = ["muslims river music", "idiot window paper", "river music", ""]
    fair = toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic"), fairness=30.0).scores(texts)
    plain = toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic"), fairness=0.0).scores(texts)
    assert fair[0] < 0.3 < fair[1] and fair[2] < 0.3 and fair[3] < 0.3
    assert fair[0] - fair[2] < plain[0] - plain[2]
    empty = toxicity.fit(df.drop("toxic").limit(0), df.select("doc_id", "toxic").limit(0))
    assert toxicity.score(docs_of(spark, ODD_TEXTS), empty).count() == len(ODD_TEXTS)


def test_language_accuracy_on_held_out_documents(spark, medium):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.document_languages_query(spark, medium).where("held_out").collect()
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_language_of_texts_without_letters_or_model(spark):
    df = docs_of(spark, [None, "", "12 !", "hello"]).withColumn("lang", F.lit(None).cast("string"))
    assert language.fit(df) is None
    assert {r["lang_pred"] for r in language.identify(df, None).collect()} == {"und"}
    model = language.fit(df.withColumn("lang", F.lit("en")))
    assert [r["lang_pred"] for r in language.identify(df, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_shards_move_only_where_weights_change(spark):
    tree = sharding.even_tree(2, 2, 2)
    heavier = [sharding.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in tree]
    df = spark.range(4000).withColumn("slot", F.lit("old")).select(
        F.col("id").alias("doc_id"), "slot", sharding.shard_of(F.col("id"), heavier).alias("heavier"),
        sharding.shard_of(F.col("id"), sharding.with_own_region(tree)).alias("grown"))
    rows = sharding.assign_shards(df, tree).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 8)
        # Within a region or rack whose own weight rose, rows may only come in or go to the heavier shard's side.
        assert r["heavier"] == r["shard"] or r["heavier"] in (0, 1, 2, 3)
    assert all(sorted(s) == list(range(len(s))) and 400 < len(s) < 600 for s in slots.values()) and len(slots) == 8


def test_archives_hold_every_page_once_and_skip_payloads(spark, tmp_path):
    pages = [(1, "http://a/x\ny", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://b/2", "x\r\n\r\ny" * 9000), (5, "http://c", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_pages(df, str(tmp_path / "all"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {
        "<urn:page:1>": "response", "<urn:page:2>": "revisit", "<urn:page:3>": "response", "<urn:page:4>": "response", "<urn:page:5>": "revisit"}
    assert bytes(rows["<urn:page:4>"]["payload"]).decode() == pages[3][2] and rows["<urn:page:2>"]["refers_to"] == "<urn:page:1>"
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert rows["<urn:page:2>"]["payload_digest"] == f"sha1:{digest}" and rows["<urn:page:1>"]["target_uri"] == "http://a/x%0Ay"
    some = warc.read_archives(spark, str(tmp_path / "all"), payload=False).where("record_type = 'response' and target_uri like 'http://b/%'")
    assert {(r["record_id"], r["payload"]) for r in some.collect()} == {("<urn:page:3>", None), ("<urn:page:4>", None)}


def test_archives_of_other_writers(spark, tmp_path):
    import gzip

    record = warc.to_record({"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>"}, b"plain \x00 bytes")
    (tmp_path / "a.warc").write_bytes(record * 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record) * 3)
    assert [bytes(r["payload"]) for r in warc.read_archives(spark, str(tmp_path)).collect()] == [b"plain \x00 bytes"] * 5


def test_quotes_link_answers_and_disappear(spark):
    """A made-up mail thread."""
    thread = [
        (1, 1, "Shall we meet\non Monday?\n\nBring the plan."), (2, 2, "Ann wrote:\n> shall we meet on\n> Monday?\nYes."),
        (3, 3, ">> Shall we meet on Monday?\n> Yes.\n\nFine with me."), (4, 4, "> Never sent by anyone\n\nHello?"), (5, 5, None),
        (6, None, "> Yes.\nToo early to quote this"), (7, 7, "> Bring the plan.\nWhich one?"), (7, 7, "> Bring the plan.\nWhich one?")]
    df = spark.createDataFrame(thread, "message_id long, sent long, text string")
    rows = {r["message_id"]: (r["conversation_id"], r["turn"], r["reply_to"], r["text"]) for r in quotations.conversations(df).collect()}
    assert rows == {
        1: (1, 0, None, "Shall we meet\non Monday?\n\nBring the plan."), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "Fine with me."), 4: (4, 0, None, "Hello?"),
        5: (5, 0, None, ""), 6: (6, 0, None, "Too early to quote this"), 7: (1, 3, 1, "Which one?")}


def test_quoted_lines_of_a_longer_passage_find_it(spark):
    """A made-up thread: a whole passage counts before single lines, though it is nested deeper and came later."""
    thread = [(1, "First line\nSecond line\nThird line"), (2, "> Second line\nWhy?"), (3, "> Third line\n> Never written\nWhat?"),
              (4, "Something whole"), (5, "> First line\n>> something  WHOLE\nBoth."), (6, "Second line"), (7, "> Second line\nAgain")]
    df = spark.createDataFrame([(k, k, t) for k, t in thread], "message_id long, sent long, text string")
    rows = {r["message_id"]: (r["reply_to"], r["text"]) for r in quotations.conversations(df).collect()}
    assert rows == {1: (None, thread[0][1]), 2: (1, "Why?"), 3: (1, "What?"), 4: (None, "Something whole"), 5: (4, "Both."),
                    6: (None, "Second line"), 7: (6, "Again")}


def test_empty_tables_give_empty_results(spark):
    docs = docs_of(spark, []).withColumn("lang", F.lit("en"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (bpe.encode(docs, RANKS), packing.pack(docs, RANKS), jaccard.similar_groups(docs), language.identify(docs, language.fit(docs)),
                   sharding.assign_shards(docs, sharding.even_tree(1, 1, 2)), topk.exact_top_k(vectors, lambda k: k > 0, 3),
                   ann.nearest(vectors, lambda k: k > 0, 3), quotations.conversations(docs, key="doc_id", order="doc_id")):
        assert result.count() == 0
