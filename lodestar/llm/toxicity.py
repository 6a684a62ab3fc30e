"""Toxicity scores from a linear classifier that doesn't react to mere mentions of groups.

The features are whether a text holds certain words or word beginnings, found by comparing
labelled texts. While the weights are fitted, identity terms in the labelled texts are swapped for
others of their kind, and every change of the score that a swap causes is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import HashTable, mix64, powers64, starts_of, text_chunks
from lodestar.llm.bpe import LETTER, character_classes
from lodestar.session import run_dir
from lodestar.tables import read_table

#: Words for groups of people; each line holds words that can take one another's place.
IDENTITY_TERMS = (
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("people", "men", "women", "girls", "boys"),
    ("person", "man", "woman", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european", "american"),
    ("people", "immigrants", "refugees", "foreigners", "natives"),
    ("old", "young", "disabled", "blind", "deaf"),
)
BEGINNINGS = (4, 5, 6)


def word_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words and word beginnings of each text, and the texts' row numbers."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    letter = character_classes()[codes] == LETTER
    starts = np.flatnonzero(letter & np.concatenate([[True], ~letter[:-1]])[: len(letter)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    stops = np.flatnonzero(letter & np.concatenate([~letter[1:], [True]])) + 1
    lengths = stops - starts
    values = mix64(codes) | np.uint64(1)
    longest = powers64(int(lengths.max()), 0x2545F4914F6CDD1D)
    owner = np.searchsorted(ends, starts, side="right")
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    values = np.where(letter, values * longest[np.minimum(place, len(longest) - 1)], np.uint64(0))
    out, rows = [mix64(np.add.reduceat(values, starts))], [owner]
    beginning = np.zeros(len(starts), dtype=np.uint64)
    for j in range(max(BEGINNINGS)):
        beginning += np.where(j < lengths, values[np.minimum(starts + j, len(values) - 1)], np.uint64(0))
        if j + 1 in BEGINNINGS:
            longer = lengths > j + 1
            out.append(mix64(beginning[longer] + np.uint64(j + 1)))
            rows.append(owner[longer])
    return np.concatenate(out) | np.uint64(1), np.concatenate(rows)


def _present(texts: Sequence[str], table: HashTable) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text row and known feature."""
    hashes, rows = word_features(texts)
    known = table.get(hashes)
    both = np.unique((rows[known >= 0] << 32) + known[known >= 0])
    return both >> 32, both & 0xFFFFFFFF


def swap_terms(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """Replace every identity term by the next one of its line (the last by the first)."""
    following = {}
    for line in terms:
        for word, other in zip(line, [*line[1:], line[0]]):
            following.setdefault(word, other)
    return re.sub(r"[^\W\d_]+", lambda m: following.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        table = HashTable(max(1, len(self.features)))
        table.put(self.features, np.arange(len(self.features), dtype=np.int32))
        return self._scores(texts, table)

    def _scores(self, texts: Sequence[str], table: HashTable) -> np.ndarray:
        row, feature = _present(texts, table)
        total = self.bias + np.bincount(row, weights=self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit_weights(rows: list[tuple[np.ndarray, np.ndarray | None]], labels: np.ndarray, importance: np.ndarray, features: int,
                 fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression plus ``fairness`` times the squared change of the log-odds by each swap."""
    sizes = np.array([len(r) for r, _ in rows])
    index, owner = np.concatenate([r for r, _ in rows]).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)
    swaps = [(np.setdiff1d(s, r), np.setdiff1d(r, s)) for r, s in rows if s is not None]
    swaps = [(a, b) for a, b in swaps if len(a) + len(b)]
    moved = np.concatenate([np.concatenate(x) for x in swaps]).astype(np.int64) if swaps else np.zeros(0, dtype=np.int64)
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in swaps]) if swaps else np.zeros(0)
    pair = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps])
    weights, bias = np.zeros(features), -2.0
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(owner, weights=weights[index], minlength=len(rows))
        error = importance * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        slope = np.bincount(index, weights=error[owner], minlength=features) + 1e-4 * weights
        if swaps:
            change = np.bincount(pair, weights=sign * weights[moved], minlength=len(swaps))
            slope += fairness / len(swaps) * np.bincount(moved, weights=sign * change[pair], minlength=features)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows_per_class: int = 4_000, most_features: int = 2_048, fairness: float = 1.0,
        terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled texts of either class, picked by a hash of the key.

    ``labels`` holds ``key`` and ``label`` (1 toxic, 0 not; rows with a null are ignored). Features are
    words and beginnings that at least five of these texts hold and whose share differs clearly
    between the classes. Without usable labels of both classes every text scores 0.5 or less.
    """
    spark = docs.sparkSession
    usable = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where("key is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -3.0)
    clean, toxic = (usable.where(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(rows_per_class) for c in (0, 1))
    picked = clean.union(toxic)
    folder = run_dir(spark, "toxicity")
    docs.select(docs[key].alias("key"), docs[text].alias("value")).join(F.broadcast(picked), "key").select("label", "value").write.parquet(folder)
    sample = spark.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "value", 20_000_000):
            hashes, rows = word_features(texts)
            order = np.lexsort((hashes, rows))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            found, which = np.unique(hashes[new], return_inverse=True)
            toxic = part.column(0).to_numpy()[rows[new]]
            counts = np.bincount(which * 2 + toxic, minlength=2 * len(found)).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                             names=["feature", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean_texts, toxic_texts = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    share = (F.col("clean") + F.col("toxic") + 1) / (clean_texts + toxic_texts + 2)
    contrast = (F.col("toxic") / toxic_texts - F.col("clean") / clean_texts) / F.sqrt(
        share * (1 - share) * (1 / clean_texts + 1 / toxic_texts))
    chosen = (sample.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 5")
              .select("feature", F.abs(contrast).alias("contrast")).where("contrast > 2")
              .orderBy(F.desc("contrast"), "feature").limit(most_features).collect())
    features = np.array([r["feature"] for r in chosen], dtype=np.int64).view(np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(max(1, len(features)))
        table.put(features, np.arange(len(features), dtype=np.int32))
        for part, texts in text_chunks(batches, "value"):
            swapped = [swap_terms(t, terms) for t in texts]
            (row, own), (other_row, other) = _present(texts, table), _present(swapped, table)
            both = []
            for i, (a, b) in enumerate(zip(texts, swapped)):
                both.append((own[slice(*np.searchsorted(row, [i, i + 1]))],
                             None if a == b else other[slice(*np.searchsorted(other_row, [i, i + 1]))]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([x for x, _ in both], pa.list_(pa.int64())), pa.array([y for _, y in both], pa.list_(pa.int64()))],
                names=["label", "present", "swapped"])

    rows = sample.mapInArrow(describe, "label int, present array<bigint>, swapped array<bigint>").toArrow()
    values = rows["label"].to_numpy()
    # The sample has as many texts of either class; their importance restores the true shares.
    importance = np.where(values == 1, totals[1] / toxic_texts, totals[0] / clean_texts) / (totals[0] + totals[1])
    both = [(np.array(a, dtype=np.int64), None if b is None else np.array(b, dtype=np.int64))
            for a, b in zip(rows["present"].to_pylist(), rows["swapped"].to_pylist())]
    if not both:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -3.0)
    return ToxicityModel(features, *_fit_weights(both, values, importance, len(features), fairness))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row: 0 to 1, higher for texts that are likelier toxic.

    Whole texts count. Null and empty texts get the score of a text without any feature.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(max(1, len(model.features)))
        table.put(model.features, np.arange(len(model.features), dtype=np.int32))
        for part, texts in text_chunks(batches, "value"):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model._scores(texts, table))], names=["key", "score"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("value"))
    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``; no row moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(max(1, len(model.features)))
        table.put(model.features, np.arange(len(model.features), dtype=np.int32))
        for part, texts in text_chunks(batches, text):
            yield part.filter(pa.array(model._scores(texts, table) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id"):
    """Whether a row is kept from fitting: a quarter of all keys by their CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxic_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; 0.3 and above counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
