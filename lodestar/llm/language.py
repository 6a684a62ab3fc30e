"""Language identification in two steps: the language family first, then the language within it.

Both steps use one-versus-one linear support vector machines on shares of letter trigrams. As the
models are linear, a text's margin is the mean weight of its trigrams, so scoring needs no
vector per text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import text_chunks
from lodestar.llm.bpe import LETTER, character_classes
from lodestar.llm.toxicity import held_out
from lodestar.operators.ordering import top_k_per_group
from lodestar.session import run_dir
from lodestar.tables import read_table

#: ISO 639-1 codes by family; a code that isn't here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
}
UNKNOWN = "und"
TRIGRAM_BITS = 12
PARTS = 32


def trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter of the lower-cased texts (all other characters count as a
    gap), and the row number of each."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(character_classes()[codes] == LETTER, codes, np.uint32(0))
    middle = np.flatnonzero(codes)
    hashes = codes[middle - 1] * np.uint32(0x9E3779B1) + codes[middle] * np.uint32(0x85EBCA77) + codes[middle + 1] * np.uint32(0xC2B2AE3D)
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    return hashes >> np.uint32(32 - TRIGRAM_BITS), np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), middle, side="right")


def linear_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Weights and bias of a soft-margin linear SVM, by coordinate ascent on the dual."""
    y = np.where(positive, 1.0, -1.0)
    x = np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    inner = (x @ x.T).astype(np.float64)
    alpha, margin = np.zeros(len(x)), np.zeros(len(x))
    shuffle = np.random.default_rng(7)
    for _ in range(rounds):
        for i in shuffle.permutation(len(x)):
            new = min(cost, max(0.0, alpha[i] + (1 - y[i] * margin[i]) / inner[i, i]))
            if new != alpha[i]:
                margin += (new - alpha[i]) * y[i] * inner[i]
                alpha[i] = new
    weights = (alpha * y).astype(np.float32) @ x
    return weights[:-1], float(weights[-1])


@dataclass
class Choice:
    """One-versus-one machines between options: machine m decides for ``pairs[m][0]`` if its margin is positive."""

    options: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> Choice:
        options = sorted(set(names.tolist()))
        pairs = [(a, b) for a in range(len(options)) for b in range(a + 1, len(options))]
        machines = []
        for a, b in pairs:
            rows = np.isin(names, [options[a], options[b]])
            machines.append(linear_svm(x[rows], names[rows] == options[a]))
        return cls(options, pairs, np.array([w for w, _ in machines], dtype=np.float32).reshape(-1, 1 << TRIGRAM_BITS),
                   np.array([b for _, b in machines]))

    def decide(self, grams: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The option with the most won pairs for each text, and how clearly it won (0 to 1)."""
        count = len(sizes)
        if not self.pairs:
            return np.zeros(count, dtype=np.int64), np.ones(count)
        votes, support = np.zeros((count, len(self.options))), np.zeros((count, len(self.options)))
        for (a, b), weights, bias in zip(self.pairs, self.weights, self.biases):
            margin = SCALE * np.bincount(rows, weights=weights[grams], minlength=count) / np.maximum(1, sizes) + bias
            sure = 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
            votes[:, a] += margin > 0
            votes[:, b] += margin <= 0
            support[:, a] += sure
            support[:, b] += 1 - sure
        best = (votes + support / (len(self.options) + 1)).argmax(axis=1)
        return best, support[np.arange(count), best] / max(1, len(self.options) - 1)


#: Trigram shares are small numbers; this brings them near 1 for the machines.
SCALE = 30.0


@dataclass
class LanguageModel:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        grams, rows = trigrams(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        family, clear = self.families.decide(grams, rows, sizes)
        for k, name in enumerate(self.families.options):
            mine = (family == k) & (sizes > 0)
            if mine.any():
                inside = mine[rows]
                place = np.cumsum(mine) - 1
                language, sure = self.languages[name].decide(grams[inside], place[rows[inside]], sizes[mine])
                names[mine] = np.array(self.languages[name].options, dtype=object)[language]
                scores[mine] = clear[mine] * sure
        return names, scores


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows_per_language: int = 500,
        families: Mapping[str, Sequence[str]] = FAMILIES) -> LanguageModel | None:
    """Fit on at most ``rows_per_language`` texts of each language, picked by a hash of the key.

    Rows without language or letters are ignored; None if nothing is left.
    """
    spark = docs.sparkSession
    keyed = docs.select(docs[key].alias("key"), docs[language].alias("name"), docs[text].alias("value"))
    named = keyed.where("key is not null and name is not null and value is not null")
    # Ranked in parts first, so that the task of a common language gets a fixed number of rows.
    order, part = [F.xxhash64("key"), F.col("key")], F.pmod(F.xxhash64("key", F.lit("part")), F.lit(PARTS)).alias("part")
    best = top_k_per_group(named.select("key", "name", part).distinct(), ["name", "part"], order, rows_per_language).select("key", "name")
    picked = top_k_per_group(best, ["name"], order, rows_per_language).select("key")
    folder = run_dir(spark, "language")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "value"):
            grams, rows = trigrams(texts)
            counts = np.bincount((rows << TRIGRAM_BITS) + grams, minlength=len(texts) << TRIGRAM_BITS).reshape(len(texts), -1)
            shares = (SCALE * counts / np.maximum(1, counts.sum(axis=1))[:, None]).astype(np.float16)
            keep = np.flatnonzero(counts.any(axis=1))
            yield pa.RecordBatch.from_arrays([part.column(1).take(pa.array(keep)), pa.array([shares[i].tobytes() for i in keep], pa.binary())],
                                             names=["name", "shares"])

    # One row for each picked key, however often it occurs.
    named.join(F.broadcast(picked.distinct()), "key").dropDuplicates(["key"]).select("key", "name", "value").mapInArrow(describe, "name string, shares binary").write.parquet(folder)
    family_of = {code: family for family, codes in families.items() for code in codes}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column(0).to_pylist(), b"".join(batch.column(1).to_pylist())) for batch in batches if batch.num_rows]
        if not parts:
            return
        names = np.array([name for some, _ in parts for name in some], dtype=object)
        x = np.frombuffer(b"".join(shares for _, shares in parts), dtype=np.float16).reshape(len(names), -1).astype(np.float32)
        family = np.array([family_of.get(name, name) for name in names], dtype=object)
        model = LanguageModel(Choice.fit(x, family), {f: Choice.fit(x[family == f], names[family == f]) for f in set(family.tolist())})
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # The bounded sample fits one task, which spares the driver.
    fitted = spark.read.parquet(folder).repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else None


def identify(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every text without a model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "value"):
            names, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["key", "lang_pred", "score"])

    source = docs.select(docs[key].alias("key"), docs[text].alias("value"))
    return source.mapInArrow(run, f"key {source.schema['key'].dataType.simpleString()}, lang_pred string, score double"
                             ).withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang") -> DataFrame:
    """The rows, with all their columns, whose text is in some language; where ``language`` is null, it gets the one found.

    A text without a letter is in none. Without a model all others stay as they are. No row moves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, text):
            if model:
                names = model.predict(texts)[0]
                kept, place = names != UNKNOWN, part.schema.get_field_index(language)
                named = pc.coalesce(part.column(place), pa.array(names, pa.string()))
                part = part.set_column(place, part.schema.field(place), named)
            else:
                kept = np.bincount(trigrams(texts)[1], minlength=len(texts)) > 0
            yield part.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def document_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the rows that name theirs."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
