"""Log-probabilities of texts under an n-gram model of the corpus, in the form of a backoff automaton.

A state is an n-gram that the corpus holds. Its arcs lead to the n-grams that continue it, each with the
smoothed probability of the next word; its failure arc forgets the first word, at a price. A text is read
once from left to right, carrying the state and adding up the logarithms on the way.

The model grows with the corpus, so no task ever holds all of it. Texts are dealt into blocks, and each block
asks only for its own n-grams: their hashes go to the tasks that count them, sorted, and the counts come
back in the same order. From them every block builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import mix64, starts_of, text_chunks
from lodestar.llm.words import find_words
from lodestar.tables import read_table

BLOCK_BYTES = 11_000_000
LOOKUPS_PER_TASK = 8_000_000
LANE = 1_024
_END = np.uint64(0x9D39247E33776D41)


@dataclass(frozen=True)
class Smoothing:
    """Probability of a word after a context seen n times: ``(count + weight * shorter) / (n + weight)``.

    ``shorter`` is its probability after the context without its first word. ``weight`` is one of ``weights``, for contexts
    of one word, two and so on, times ``n ** growth``, as common contexts are followed by more different words.
    Without any context the probability is ``(count + unseen) / (tokens + unseen * (words + 1))``, which leaves room for
    one unknown word.
    """

    order: int = 3
    weights: tuple[float, ...] = (20.0, 5.0)
    growth: float = 0.7
    unseen: float = 0.1

    def weight(self, context: int, seen: np.ndarray) -> np.ndarray:
        """For contexts of ``context`` words that were seen so often."""
        return self.weights[context - 1] * np.maximum(seen, 1) ** self.growth


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's lower-cased words and one end mark, and how many each text has."""
    words = find_words(texts)
    return np.insert(words.hashes(), np.cumsum(words.counts), _END), words.counts + 1


def ngram_keys(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """56-bit hashes of the n-grams that end at each token; row n - 1 has those of n tokens, 0 where there is none."""
    place = np.arange(len(tokens)) - np.repeat(starts_of(lengths), lengths)
    keys = np.zeros((order, len(tokens)), dtype=np.uint64)
    before = np.zeros(len(tokens), dtype=np.uint64)
    for n in range(order):
        full = mix64(before * np.uint64(0xD6E8FEB86659FD93) + tokens + np.uint64(n))
        keys[n] = np.where(place >= n, (full >> np.uint64(8)) | np.uint64(1), np.uint64(0))
        before[1:] = full[:-1]
    return keys


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed planes of bytes: the high bytes of small numbers take almost no room."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


@dataclass
class Automaton:
    """The states that a block of texts can reach; state 0 is the empty context."""

    arc: np.ndarray  # log10 of the smoothed probability of a state's last word after the words before it
    failure: np.ndarray  # log10 of the price for forgetting a state's first word
    seen: np.ndarray

    @classmethod
    def build(cls, nodes: np.ndarray, counts: np.ndarray, tokens: int, words: int, how: Smoothing) -> Automaton:
        """From the state number (0: none) that ends at each token for each length, and the states' counts."""
        chance = np.zeros(len(counts))
        for n in range(how.order):
            at = np.flatnonzero(nodes[n])
            own, first = np.unique(nodes[n][at], return_index=True)
            at = at[first]
            if n:
                context, shorter = nodes[n - 1][at - 1], nodes[n - 1][at]
                weight = how.weight(n, counts[context])
                chance[own] = (counts[own] + weight * chance[shorter]) / (counts[context] + weight)
            else:
                chance[own] = (counts[own] + how.unseen) / (tokens + how.unseen * (words + 1))
        price = np.zeros(len(counts))
        for n in range(1, how.order):
            own = np.unique(nodes[n - 1])
            weight = how.weight(n, counts[own])
            price[own] = np.log10(weight / (counts[own] + weight))
        with np.errstate(divide="ignore"):
            return cls(np.log10(chance), price, counts > 0)

    def read(self, nodes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 of each text's probability.

        All texts are read side by side. A long one is cut into lanes, and a lane first walks the few words
        before it, which lead to the state that the lane before it ends in.
        """
        order = len(nodes)
        lanes = -(-lengths // LANE)
        text = np.repeat(np.arange(len(lengths)), lanes)
        nth = np.arange(len(text)) - np.repeat(starts_of(lanes), lanes)
        begin = starts_of(lengths)[text] + nth * LANE
        end = np.minimum(begin + LANE, np.cumsum(lengths)[text])
        walk = np.where(nth > 0, begin - (order - 1), begin)
        longest_first = np.argsort(walk - end, kind="stable")
        text, begin, end, walk = (x[longest_first] for x in (text, begin, end, walk))
        spans = end - walk
        total, held = np.zeros(len(text)), np.zeros(len(text), dtype=np.int64)
        for step in range(int(spans.max(initial=0))):
            live = int(np.searchsorted(-spans, -step, side="left"))
            at, context = walk[:live] + step, held[:live]
            gained = np.zeros(live)
            node = nodes[context, at]
            lost = np.flatnonzero(~self.seen[node] & (context > 0))
            while len(lost):
                gained[lost] += self.failure[nodes[context[lost] - 1, at[lost] - 1]]
                context[lost] -= 1
                node[lost] = nodes[context[lost], at[lost]]
                lost = lost[~self.seen[node[lost]] & (context[lost] > 0)]
            total[:live] += np.where(at >= begin[:live], gained + self.arc[node], 0.0)
            held[:live] = np.where(self.seen[node], np.minimum(context + 1, order - 1), 0)
        return np.bincount(text, weights=total, minlength=len(lengths))


def _corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Tokens and distinct tokens of the texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for _, texts in text_chunks(batches, "value"):
            kept.append(tokens_of(texts)[0])
            if sum(map(len, kept)) > 6_000_000:
                yield flush()
        if kept:
            yield flush()

    counts = docs.select("value").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    row = counts.agg(F.sum("n"), F.count("*")).first()
    return row[0] or 0, row[1]


def score(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", how: Smoothing = Smoothing()) -> DataFrame:
    """Score every text with a model of the rows for which ``learn`` is true (null counts as false).

    Returns for each row: ``key``, ``learnt`` (whether the model knows it), ``n_tokens`` (words and one end
    mark), ``n_known`` (those that the model has seen), ``train_tokens``, ``base_score`` (log10 of the
    probability by single tokens alone) and ``score`` (by the automaton). Words are runs without ASCII white space,
    and A to Z count as a to z. A null text counts as empty and has one token, the end. Repeated rows are scored,
    and learnt, as often as they occur. Rows that repeat both key and text share a block.
    """
    spark = df.sparkSession
    docs = df.select(df[key].alias("key"), F.coalesce(df[text], F.lit("")).alias("value"), F.coalesce(learn, F.lit(False)).alias("learn"))
    tokens, words = _corpus_size(docs.where("learn"))
    size = docs.agg(F.sum(F.octet_length("value") + 1)).first()[0] or 0
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(shuffle, -(-size // BLOCK_BYTES))
    ranges = max(shuffle, size * how.order // 6 // LOOKUPS_PER_TASK)
    order = how.order
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key", "value"), F.lit(blocks)))

    def ask(rows: pa.Table) -> pa.Table:
        sequence, lengths = tokens_of(rows["value"].to_pylist())
        keys = ngram_keys(sequence, lengths, order)
        learnt = np.repeat(rows["learn"].to_numpy(), lengths)
        distinct, which = np.unique(keys[keys > 0], return_inverse=True)
        counts = np.bincount(which, weights=np.broadcast_to(learnt, keys.shape)[keys > 0], minlength=len(distinct)).astype(np.int64)
        cuts = np.searchsorted(_range_of(distinct, ranges), np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[r], cuts[r + 1]) for r in full]
        return pa.table({"range": pa.array(full.astype(np.int32)), "block": pa.array(np.full(len(full), rows["block"][0].as_py())),
                         "keys": pa.array([_packed(np.diff(distinct[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                         "counts": pa.array([_packed(counts[p]) for p in parts], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        if not asked:
            return
        keys = [np.cumsum(_unpacked(row[2])) for row in asked]
        ends = np.cumsum([len(k) for k in keys])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=np.concatenate([_unpacked(row[3]) for row in asked]), minlength=len(distinct))
        found = np.split(totals[which].astype(np.uint64), ends[:-1])
        for begin in range(0, len(asked), 64):
            some = slice(begin, begin + 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in asked[some]], pa.int32()), pa.array([r[1] for r in asked[some]], pa.int64()),
                 pa.array([_packed(f) for f in found[some]], pa.binary())], names=["range", "block", "counts"])

    def solve(rows: pa.Table, answers: pa.Table) -> pa.Table:
        sequence, lengths = tokens_of(rows["value"].to_pylist())
        keys = ngram_keys(sequence, lengths, order)
        which = np.unique(keys[keys > 0], return_inverse=True)[1]
        nodes = np.zeros(keys.shape, dtype=np.int64)
        nodes[keys > 0] = which + 1
        found = [_unpacked(c.as_py()) for c in answers.sort_by("range")["counts"]]
        counts = np.concatenate([np.zeros(1), *found])
        text = np.repeat(np.arange(len(lengths)), lengths)
        single = counts[nodes[0]]
        base = np.log10((single + how.unseen) / (tokens + how.unseen * (words + 1)))
        scores = Automaton.build(nodes, counts, tokens, words, how).read(nodes, lengths)
        return pa.table({"key": rows["key"], "learnt": rows["learn"], "n_tokens": pa.array(lengths),
                         "n_known": pa.array(np.bincount(text, weights=single > 0, minlength=len(lengths)).astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(lengths), tokens)),
                         "base_score": pa.array(np.bincount(text, weights=base, minlength=len(lengths))), "score": pa.array(scores)})

    asked = docs.groupBy("block").applyInArrow(ask, "range int, block long, keys binary, counts binary")
    answers = asked.repartitionById(ranges, F.col("range")).mapInArrow(answer, "range int, block long, counts binary")
    kind = docs.schema["key"].dataType.simpleString()
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        solve, f"key {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("key", key)


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The task, out of ``ranges``, that counts a 56-bit key; it rises with the key."""
    return ((keys >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def document_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt from nine tenths of them, picked by a checksum of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score(docs, ~held_out).select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                         "base_score", "score")
