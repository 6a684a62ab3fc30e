"""Pack documents into fixed-length token sequences along a space-filling curve.

Each document gets a hashed vector of its tokens, projected to three dimensions. The place of
that point on a Hilbert curve orders the documents, so similar ones become neighbours. All
tokens in this order form one long line, which is cut every ``length`` tokens: every sequence
but the last is full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import mix64, text_chunks
from lodestar.llm.bpe import codec_of, read_rank_file
from lodestar.session import run_dir
from lodestar.tables import read_table

AXES, AXIS_BITS, HASHED = 3, 6, 256
TOKENS_PER_TASK = 8_000_000
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (rows) whose coordinates have ``bits`` bits each."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of the cells, from the largest down
        low = q - 1
        for i in range(axes):
            high = (x[i] & q) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
        q >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def _tokenise(df: DataFrame, ranks, end_id: int, key: str, text: str) -> DataFrame:
    """``key, tokens, ids, x0, x1, x2``: ids end with the end mark, in 16 bits where they fit."""
    axes = np.random.default_rng(7).standard_normal((HASHED, AXES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(ranks.value)
        wide = len(codec.token_lengths) > 1 << 16
        cells = (mix64(np.arange(1, len(codec.token_lengths) + 1)) % np.uint64(HASHED)).astype(np.int64)
        for part, texts in text_chunks(batches, "value"):
            ids, counts = codec.encode(texts)
            owner = np.repeat(np.arange(len(texts)), counts)
            vectors = np.sqrt(np.bincount(owner * HASHED + cells[ids], minlength=len(texts) * HASHED).reshape(len(texts), HASHED))
            points = (vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1))[:, None]) @ axes
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            size = 4 if wide else 2
            raw, ends = ids.astype(f"<u{size}").tobytes(), np.concatenate([[0], np.cumsum(counts)]) * size
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
                 *[pa.array(points[:, i]) for i in range(AXES)]], names=["key", "tokens", "ids", *[f"x{i}" for i in range(AXES)]])

    source = df.select(df[key].alias("key"), df[text].alias("value"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, tokens long, ids binary, " + ", ".join(f"x{i} double" for i in range(AXES)))


def pack(df: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text"
         ) -> DataFrame:
    """Cut documents into pieces that fill sequences of ``length`` tokens.

    Returns one row for each piece: the document's key, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence). A document is its text's ids and ``end_id``, so a null or
    empty text has one token. Repeated rows are packed as often as they occur. The tokens are
    written once to the shared work folder and shuffled once; the driver only sees quantiles and one
    token count for each task.
    """
    spark = df.sparkSession
    ranks = spark.sparkContext.broadcast(read_rank_file(rank_file))
    folder = run_dir(spark, "packing")
    _tokenise(df, ranks, end_id, key, text).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    kind = tokens.schema["key"].dataType.simpleString()
    total = tokens.agg(F.sum("tokens")).first()[0]
    if total is None:
        return spark.createDataFrame([], f"key {kind}, {PIECES}").withColumnRenamed("key", key)
    cells = 1 << AXIS_BITS
    edges = tokens.approxQuantile([f"x{i}" for i in range(AXES)], [i / cells for i in range(1, cells)], 0.25 / cells)

    def place_of(*points: pd.Series) -> pd.Series:
        cell = np.column_stack([np.searchsorted(e, p.to_numpy(), side="right") for e, p in zip(edges, points)])
        return pd.Series(hilbert_index(cell, AXIS_BITS).astype(np.float64))

    # Equal places are spread by the key's hash, so copies of one document can't crowd one task.
    spread = F.shiftrightunsigned(F.xxhash64("key"), 32) / float(1 << 32)
    placed = tokens.withColumn("place", F.pandas_udf(place_of, "double")(*[F.col(f"x{i}") for i in range(AXES)]) + spread)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TOKENS_PER_TASK))
    cuts = sorted(set(placed.approxQuantile("place", [i / tasks for i in range(1, tasks)], 0.1 / tasks))) if tasks > 1 else []
    ordered = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="task").transform(
        placed.select("key", "tokens", "ids", "place")).withColumn("task", F.col("task").cast("int"))
    counts = np.zeros(len(cuts) + 1, dtype=np.int64)
    for row in ordered.groupBy("task").agg(F.sum("tokens").alias("tokens")).collect():
        counts[row["task"]] = row["tokens"]
    first = np.cumsum(counts) - counts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        size = 4 if len(codec_of(ranks.value).token_lengths) > 1 << 16 else 2
        for batch in batches:
            for begin in range(0, batch.num_rows, 1_000):
                part = batch.slice(begin, 1_000)
                tokens = part.column(1).to_numpy()
                at = int(first[part.column(3)[0].as_py()]) if at is None else at
                starts = at + np.cumsum(tokens) - tokens
                at += int(tokens.sum())
                pieces = (starts + tokens - 1) // length - starts // length + 1
                row = np.repeat(np.arange(len(tokens)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = starts[row] // length + nth
                begins = np.maximum(sequence * length, starts[row])
                ends = np.minimum((sequence + 1) * length, (starts + tokens)[row])
                offsets = begins - starts[row]
                raw = [np.frombuffer(x, dtype=f"<u{size}").astype("<u4").tobytes() for x in part.column(2).to_pylist()]
                ids = [raw[r][4 * a : 4 * b] for r, a, b in zip(row, offsets, offsets + ends - begins)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(offsets), pa.array(ends - begins), pa.array(ids, pa.binary()),
                     pa.array(tokens[row]), pa.array(sequence), pa.array(begins - sequence * length)],
                    names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (ordered.repartitionById(len(cuts) + 1, F.col("task")).sortWithinPartitions("place", "key")
            .select("key", "tokens", "ids", "task").mapInArrow(cut, f"key {kind}, {PIECES}").withColumnRenamed("key", key))


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and give a checksum of each piece.

    The rank file is ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Sequences of 2048 tokens from documents, each piece with a CRC-32 in place of its ids."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
