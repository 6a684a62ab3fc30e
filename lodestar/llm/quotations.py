"""Rebuild conversations from messages that quote one another, and take the quotes out.

Quoted lines start with ``>``, once for each level. Each quoted passage is normalised and hashed, and
the hashes are joined to the passages that messages hold as text of their own. What a message
quotes tells what it answers, and the answers form conversations. Who quotes only some lines of a passage
is found by these lines, which are hashed as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import with_position
from lodestar.session import ensure_checkpoint_dir, run_dir

MARK = re.compile(r"[ \t]*>(?:[ \t]?>)*")
#: The line that mail programs put above a quote.
ATTRIBUTION = re.compile(r".{0,200}\b(?:wrote|schrieb|écrit|escribió)\s*:\s*$")


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text without quotes, and its passages: (quote level, text), level 0 being its own.

    A passage is a run of lines of one level without an empty line between them. A line that only
    announces the quote below it belongs to neither.
    """
    passages: list[tuple[int, list[str]]] = []
    own: list[str] = []
    before = None
    for line in text.splitlines():
        mark = MARK.match(line)
        level = mark[0].count(">") if mark else 0
        rest = line[mark.end() :].removeprefix(" ") if mark else line
        if level and not (before or 0) and own and ATTRIBUTION.match(own[-1]):
            own.pop()
            passages[-1][1].pop()
        if not level:
            own.append(line)
        if not rest.strip():
            before = None if level == 0 else before
            passages.append((level, []))
            continue
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(rest)
        before = level
    return "\n".join(own).strip(), [(level, "\n".join(lines)) for level, lines in passages if lines]


def passage_hash(passage: str) -> int:
    """A 64-bit hash that ignores letter case and how white space is laid out."""
    return int.from_bytes(hashlib.blake2b(" ".join(passage.casefold().split()).encode(), digest_size=8).digest(), "little", signed=True)


def passage_hashes(passages: list[tuple[int, str]]) -> list[dict]:
    """Level, hash and length of each passage, and of each line of those with several (``line`` is then true)."""
    out = {}
    for level, passage in passages:
        lines = passage.split("\n")
        for part, line in [(passage, False), *((x, True) for x in lines if len(lines) > 1)]:
            found = {"level": level, "line": line, "hash": passage_hash(part), "length": len(part)}
            out.setdefault((level, line, found["hash"]), found)
    return list(out.values())


def conversations(df: DataFrame, key: str = "message_id", order: str = "sent", text: str = "text", scope: str | None = None) -> DataFrame:
    """One row for each message: ``key, conversation_id, turn, reply_to, text`` (without quotes).

    A quoted passage comes from the earliest message (by ``order``, then ``key``) of the same ``scope``, such
    as a mailing list, that holds it as its own. A message answers the source of its least nested, then
    longest passage with an earlier source. If no whole passage has one, single lines count, in the same
    order; without any source it begins a conversation, which bears its key. Turns count from 0 in sending order, so an answer follows what it answers. A null text is
    empty, a null order comes first, and of rows with the same key one is kept. Null keys are ignored.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.select(df[key].alias("key"), df[order].alias("sent"), (df[scope] if scope else F.lit(0)).cast("string").alias("scope"),
                     df[text].alias("value")).where("key is not null")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_message(t or "") for t in batch.column(3).to_pylist()]
            passages = [passage_hashes(found) for _, found in parsed]
            kind = pa.list_(pa.struct([("level", pa.int32()), ("line", pa.bool_()), ("hash", pa.int64()), ("length", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([own for own, _ in parsed], pa.string()), pa.array(passages, kind)],
                                             names=["key", "sent", "scope", "own", "passages"])

    folder = run_dir(spark, "quotations")
    rows.dropDuplicates(["key"]).mapInArrow(
        parse, f"key {kinds['key']}, sent {kinds['sent']}, scope string, own string, passages array<struct<level:int,line:boolean,hash:bigint,length:int>>"
    ).write.parquet(folder)
    messages = spark.read.parquet(folder)
    passages = messages.select("key", "sent", "scope", F.explode("passages").alias("p")).select("key", "sent", "scope", "p.*")
    sender = F.struct("sent", "key")
    sources = passages.where("level = 0").groupBy("scope", "hash").agg(F.min(F.when(~F.col("line"), sender)).alias("whole"),
                                                                       F.min(sender).alias("part"))
    whole = F.coalesce(~F.col("line") & (F.col("whole") < sender), F.lit(False))
    quoted = passages.where("level > 0").join(sources.where("scope is not null"), ["scope", "hash"]).withColumns(
        {"source": F.when(whole, F.col("whole")).otherwise(F.col("part")), "partial": ~whole}).where(F.col("source") < sender)
    links = quoted.groupBy("key").agg(F.min(F.struct("partial", "level", (-F.col("length")).alias("length"), "source")).alias("best")).select(
        "key", F.col("best.source.key").alias("reply_to"))
    # Follow the answers to their beginning, twice as far each time; those that have arrived stay out of the joins.
    ahead = links.select("key", F.col("reply_to").alias("root"), F.lit(False).alias("arrived")).checkpoint()
    while not ahead.where("not arrived").isEmpty():
        further = ahead.select(F.col("key").alias("root"), F.col("root").alias("next"), F.col("arrived").alias("next_arrived"))
        moved = ahead.where("not arrived").join(further, "root", "left").select(
            "key", F.coalesce("next", "root").alias("root"), F.coalesce("next_arrived", F.lit(True)).alias("arrived"))
        ahead = ahead.where("arrived").unionByName(moved).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    ahead = ahead.drop("arrived")
    joined = messages.select("key", "sent", "own").join(links, "key", "left").join(ahead, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    placed = with_position(joined, [F.col("root"), F.col("sent"), F.col("key")], name="place", start=0)
    begins = placed.groupBy("root").agg(F.min("place").alias("begin"))
    return placed.join(begins, "root").select(
        F.col("key").alias(key), F.col("root").alias("conversation_id"), (F.col("place") - F.col("begin")).alias("turn"), "reply_to",
        F.col("own").alias(text))
