"""Exact Jaccard join of documents on their word shingles, down to connected groups.

Two sets of sizes a and b whose similarity is at least s differ in at most
``(a + b) * (1 - s) / (1 + s)`` elements. So the universe of shingle hashes is cut into segments,
as many as suit a band of set sizes; similar sets differ in few segments, and among enough
non-empty segments of a set one must lie unchanged in the other.

* Allocation by cost: a set indexes only as many of its segments as this argument needs, those with
  the rarest contents first. All sets follow one order, from a count of the contents over all
  documents, so contents that very many documents share (licences, boilerplate) are left out.
* Where some set of a band has too few non-empty segments, which happens to very short texts, the
  band also indexes the one-deletion neighbourhood of each segment, which finds segments that
  differ in one element. If even that can't suffice, each shingle is a segment of its own.

Sets that share an index entry are candidates. Each is checked against one member of its entry
first; what that leaves apart is compared with all others of the entry, by exact lower bounds of
the difference, and every link is verified on whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.arrays import gather_runs, mix64, powers64, starts_of, text_chunks
from lodestar.llm.components import connected_components
from lodestar.session import run_dir
from lodestar.tables import read_table

COUNTER_BITS = 20
#: Cells of the map of a set, which counts its elements by hash (up to 255 in a cell). The counts of two
#: maps differ by no more in total than the sets differ in elements.
MAP_CELLS = 1024
ENTRIES_PER_TASK = 4_000_000
TILE_ROWS = 2_048
#: Of the entries that hold a set, this many with the smallest names go along with it.
FIRST_ENTRIES = 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.where(_SPACE, np.uint64(0), mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1))


@dataclass(frozen=True)
class Likeness:
    """Sets are linked if ``whole * intersection >= part * union``."""

    part: int = 75
    whole: int = 100

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Largest symmetric difference of linked sets whose sizes add up to ``sizes``."""
        return sizes * (self.whole - self.part) // (self.whole + self.part)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.whole // self.part


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles, end to end, and how many each text has.

    Words are runs without ASCII white space; A to Z count as a to z. A text with fewer than ``words``
    words has one shingle, its whole sequence, and a text without words has none.
    """
    raw = np.frombuffer("\n".join(texts).encode().lower() + b"\n", dtype=np.uint8)
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    solid = ~_SPACE[raw]
    starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    reach = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, reach)
    values = _BYTE_VALUES[raw[starts[0] :]] * powers64(int(reach.max()), 0x2545F4914F6CDD1D)[place]
    hashes = mix64(np.add.reduceat(values, starts - starts[0]))
    owner = np.searchsorted(text_ends, starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)[owner]
    at = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    for j, power in enumerate(powers64(words, 0xD6E8FEB86659FD93)):
        total += np.where(at + j < ends, padded[j : j + len(hashes)] * power, np.uint64(0))
    full = (at + words <= ends) | ((counts[owner] < words) & (at == ends - counts[owner]))
    shingles, owner = mix64(total[full] + np.minimum(counts[owner[full]], words).astype(np.uint64)), owner[full]
    sizes = np.bincount(owner, minlength=len(texts))
    for begin, size in zip(starts_of(sizes), sizes):
        shingles[begin : begin + size].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(texts))


def set_names(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, equal for equal sets; 0 for an empty one."""
    out = np.zeros(len(sizes), dtype=np.uint64)
    some = sizes > 0
    if some.any():
        sums = np.add.reduceat(mix64(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts_of(sizes)[some])
        out[some] = mix64(sums + sizes[some].astype(np.uint64)) | np.uint64(1)
    return out.view(np.int64)


def count_maps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cells = np.bincount(owner * MAP_CELLS + (shingles % np.uint64(MAP_CELLS)).astype(np.int64), minlength=len(sizes) * MAP_CELLS)
    return np.minimum(cells, 255).astype(np.uint8).reshape(len(sizes), MAP_CELLS)


@dataclass
class Segments:
    """Contents of non-empty segments for some sets under the schemes they take part in."""

    owner: np.ndarray  # row of the set
    scheme: np.ndarray
    content: np.ndarray
    needed: np.ndarray  # segments that must be indexed, for the set and scheme of each segment
    group: np.ndarray  # number of the pair of set and scheme
    size: np.ndarray
    neighbours: np.ndarray | None = None  # contents without one element, with their group and scheme
    neighbour_of: np.ndarray | None = None


def cut_into_segments(shingles: np.ndarray, sizes: np.ndarray, like: Likeness, finest: int = 0, deletions: int = 0) -> Segments:
    """Segments of each set for the band of its own size, and for the next if a partner may lie there.

    Band b holds sizes from 2**b and has 2**(b + 1) segments; a set bit b of ``finest`` makes every
    shingle its own segment there, one of ``deletions`` adds one-deletion neighbourhoods.
    """
    rows = np.flatnonzero(sizes > 0)
    band = np.frexp(sizes[rows].astype(np.float64))[1] - 1
    above = like.largest_partner(sizes[rows]) >= 1 << (band + 1)
    row, band = np.concatenate([rows, rows[above]]), np.concatenate([band, band[above] + 1])
    count = sizes[row]
    partner = np.minimum(like.largest_partner(count), (1 << (band + 1)) - 1)
    needed = like.most_different(count + partner) + 1
    elements = gather_runs(shingles, starts_of(sizes)[row], count)
    group = np.repeat(np.arange(len(row)), count)
    shift = np.where((finest >> band) & 1, 0, 63 - band).astype(np.uint64)
    segment = elements >> shift[group]
    new = np.ones(len(elements), dtype=bool)
    new[1:] = (segment[1:] != segment[:-1]) | (group[1:] != group[:-1])
    starts = np.flatnonzero(new)
    mixed = mix64(elements)
    salt = mix64(band.astype(np.uint64) + np.uint64(77))
    sums = np.add.reduceat(mixed, starts) if len(starts) else mixed
    owner_group = group[starts]
    lengths = np.diff(starts, append=len(elements))
    out = Segments(row[owner_group], band[owner_group], mix64(sums ^ salt[owner_group]), needed[owner_group], owner_group, lengths)
    wide = np.repeat(((deletions >> out.scheme) & 1).astype(bool) & (lengths > 1), lengths)
    if wide.any():
        inside = np.repeat(np.arange(len(starts)), lengths)[wide]
        out.neighbours, out.neighbour_of = mix64((sums[inside] - mixed[wide]) ^ salt[owner_group[inside]]), inside
    return out


def _counter(content: np.ndarray) -> np.ndarray:
    return (content >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _describe(docs: DataFrame, like: Likeness, words: int) -> DataFrame:
    """One row for each document; and one for each task, with its counts of segment contents and the
    bands (as bits) in which some set has too few segments, without and with neighbourhoods."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        few = fewer = 0
        kind = None
        for part, texts in text_chunks(batches, "value"):
            kind = part.column(0).type
            shingles, sizes = shingle_sets(texts, words)
            names = set_names(shingles, sizes)
            maps = count_maps(shingles, sizes)
            found = cut_into_segments(shingles, sizes, like)
            if len(found.owner):
                counts += np.bincount(_counter(found.content), minlength=len(counts)).astype(np.uint32)
                first = np.flatnonzero(np.diff(found.group, prepend=-1))
                plain = np.add.reduceat(np.ones(len(found.group), dtype=np.int64), first) < found.needed[first]
                both = np.add.reduceat(np.minimum(found.size, 2), first) < found.needed[first]
                few |= sum(1 << int(b) for b in np.unique(found.scheme[first][plain]))
                fewer |= sum(1 << int(b) for b in np.unique(found.scheme[first][both]))
            empty = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(names), pa.array([m.tobytes() for m in maps], pa.binary()), empty, empty,
                 pa.nulls(len(sizes), pa.binary())], names=_DESCRIBED)
        if kind is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([few]),
                 pa.array([fewer]), pa.array([counts.tobytes()], pa.binary())], names=_DESCRIBED)

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, size long, name long, map binary, few long, fewer long, counts binary")


_DESCRIBED = ["key", "size", "name", "map", "few", "fewer", "counts"]


def _cost_levels(described: DataFrame) -> np.ndarray:
    """For each counter the logarithm of its count over all documents, in fine steps.

    Counters are shared by many contents, but those with a frequent one among them stand out, and a set
    needs only about half of its segments.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_buffer(), dtype=np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(counts.as_buffer(), dtype=np.int64) for batch in batches for counts in batch.column(0))
        levels = (64 * np.log2(1 + total / max(1.0, total.mean()))).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([levels.tobytes()], pa.binary())], names=["levels"])

    # Eight tasks add up all counts, and one their eight sums.
    sums = described.where("counts is not null").select("counts").repartition(8).mapInArrow(add, "counts binary")
    return np.frombuffer(sums.repartition(1).mapInArrow(finish, "levels binary").first()["levels"], dtype=np.uint16)


def _index(docs: DataFrame, like: Likeness, words: int, levels, finest: int, deletions: int, tasks: int) -> DataFrame:
    """Index entries in blocks: task, 32-bit hashes of segment contents, and the sets that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = levels.value
        seen: set[int] = set()
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            content, name = (np.concatenate(x) for x in zip(*kept))
            kept.clear()
            task = (content >> np.uint64(32)) % np.uint64(tasks)
            order = np.argsort(task.astype(np.uint16 if tasks < 1 << 16 else np.uint32), kind="stable")
            names, which = np.unique(name[order], return_inverse=True)
            content, which = content[order].astype(np.uint32), which.astype(np.uint32)
            cuts = np.searchsorted(task[order], np.arange(tasks + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            blocks = []
            for k in full:
                here = which[cuts[k] : cuts[k + 1]]
                own, here = np.unique(here, return_inverse=True)
                blocks.append((content[cuts[k] : cuts[k + 1]].tobytes(), names[own].tobytes(),
                               here.astype(np.uint16 if len(own) < 1 << 16 else np.uint32).tobytes()))
            columns = list(zip(*blocks))
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]],
                                              names=["task", "contents", "names", "which"])

        for _, texts in text_chunks(batches, "value"):
            shingles, sizes = shingle_sets(texts, words)
            names = set_names(shingles, sizes)
            fresh = np.zeros(len(names), dtype=bool)
            for i, name in enumerate(names.tolist()):
                if name not in seen:
                    seen.add(name)
                    fresh[i] = True
            shingles = shingles[np.repeat(fresh, sizes)]
            sizes, names = sizes[fresh], names[fresh]
            found = cut_into_segments(shingles, sizes, like, finest, deletions)
            if not len(found.owner):
                continue
            order = np.lexsort((found.content, cost[_counter(found.content)], found.group))
            place = np.arange(len(order)) - np.searchsorted(found.group, found.group)
            chosen = order[(place < found.needed) | ((deletions >> found.scheme) & 1).astype(bool)]
            kept.append((found.content[chosen], names[found.owner[chosen]]))
            if found.neighbours is not None:
                kept.append((found.neighbours, names[found.owner[found.neighbour_of]]))
            if sum(len(c) for c, _ in kept) > 1_000_000:
                yield flush()
        if kept:
            yield flush()

    return docs.select("value").mapInArrow(run, "task int, contents binary, names binary, which binary")


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _match(index: DataFrame, tasks: int) -> DataFrame:
    """``entry, a, b``: each set of an entry beside the entry's smallest (entry null); and, for entries
    of three sets or more, their members (b null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents, names = [], []
        for batch in batches:
            for _, content, name, which in zip(*(c.to_pylist() for c in batch.columns)):
                contents.append(np.frombuffer(content, dtype=np.uint32))
                name = np.frombuffer(name, dtype=np.int64)
                wide = len(which) == 4 * len(contents[-1])
                names.append(name[np.frombuffer(which, dtype=np.uint32 if wide else np.uint16)])
        if not contents:
            return
        content, name = np.concatenate(contents), np.concatenate(names)
        order = np.argsort(content)
        same = content[order][1:] == content[order][:-1]
        shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        content, name = _distinct_pairs(content[shared].astype(np.int64), name[shared])
        if not len(content):
            return
        starts = np.flatnonzero(np.diff(content, prepend=-1))
        lengths = np.diff(starts, append=len(content))
        first, size = np.repeat(name[starts], lengths), np.repeat(lengths, lengths)
        a, b = _distinct_pairs(name[name != first], first[name != first])
        # An entry is named by its members, so that contents with the same members are one entry.
        entries = mix64(np.add.reduceat(mix64(name.view(np.uint64)), starts)).view(np.int64)
        once = np.zeros(len(starts), dtype=bool)
        once[np.unique(entries, return_index=True)[1]] = True
        large = (size > 2) & np.repeat(once, lengths)
        entry = np.repeat(entries, lengths)[large]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.zeros(len(a), dtype=np.int64), entry]), mask=np.arange(len(a) + len(entry)) < len(a)),
             pa.array(np.concatenate([a, name[large]])),
             pa.array(np.concatenate([b, np.zeros(len(entry), dtype=np.int64)]), mask=np.arange(len(a) + len(entry)) >= len(a))],
            names=["entry", "a", "b"])

    return index.repartitionById(tasks, F.col("task")).mapInArrow(run, "entry long, a long, b long")


def _possible(like: Likeness, size_a: np.ndarray, map_a: np.ndarray, size_b: np.ndarray, map_b: np.ndarray) -> np.ndarray:
    """Whether sizes and count maps leave room for a link."""
    apart = (np.maximum(map_a, map_b) - np.minimum(map_a, map_b)).sum(axis=-1, dtype=np.int64)
    most = like.most_different(size_a + size_b)
    return (np.abs(size_a - size_b) <= most) & (apart <= most)


def _maps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, MAP_CELLS)


def _plausible(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a, b`` that sizes and count maps can't rule out."""
    facts = sets.select("name", "size", "map")
    a, b = (facts.select(F.col("name").alias(x), F.col("size").alias(f"size_{x}"), F.col("map").alias(f"map_{x}")) for x in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                size_a, map_a, size_b, map_b = (batch.column(c) for c in ("size_a", "map_a", "size_b", "map_b"))
                keep = _possible(like, size_a.to_numpy(), _maps(map_a), size_b.to_numpy(), _maps(map_b))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a long, b long")


def _met_before(first: pa.ListArray, entry: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the sets ``i`` and ``j`` (rows of ``first``, their first entries) share one that comes before ``entry``."""

    def earlier(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = first.take(pa.array(rows))
        pair, value = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        before = value < entry[pair]
        return pair[before], value[before]

    pair, value = (np.concatenate(x) for x in zip(earlier(i), earlier(j)))
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    out = np.zeros(len(i), dtype=bool)
    out[pair[1:][(pair[1:] == pair[:-1]) & (value[1:] == value[:-1])]] = True
    return out


def _left_apart(members: DataFrame, labels: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of an entry's members that no link has joined yet and that may be linked.

    Members meet in tiles of bounded size, however many an entry has. Near copies share many entries. A pair is
    returned by the first of them alone, as far as the first entries of both sets tell.
    """
    labelled = members.join(labels.withColumnRenamed("node", "a"), "a", "left").select(
        "entry", "a", F.coalesce("component", "a").alias("label"))
    mixed = labelled.groupBy("entry").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where(
        "low <> high").select("entry", F.ceil(F.col("n") / TILE_ROWS).cast("int").alias("tiles"))
    first = members.groupBy("a").agg(F.slice(F.sort_array(F.collect_list("entry")), 1, FIRST_ENTRIES).alias("first"))
    facts = sets.select(F.col("name").alias("a"), "size", "map").join(first, "a")
    own = F.pmod(F.xxhash64("a"), F.col("tiles")).cast("int")
    tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                                 lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))))
    tiled = labelled.join(mixed, "entry").join(facts, "a").select(
        "entry", "a", "label", "size", "map", "first", own.alias("part"), tile.alias("tile"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            group, entry, name, label, size, part, alone = (
                rows[c].to_numpy() for c in ("group", "entry", "a", "label", "size", "part", "alone"))
            maps, first = _maps(rows["map"].combine_chunks()), rows["first"].combine_chunks()
            later = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
            before = np.concatenate([[0], np.cumsum(later)])
            begin, found = 0, []
            while begin < len(group):  # about a million pairs of rows at a time
                end = max(begin + 1, int(np.searchsorted(before, before[begin] + 1_000_000, side="right")) - 1)
                i = np.repeat(np.arange(begin, end), later[begin:end])
                j = i + 1 + np.arange(len(i)) - (before[i] - before[begin])
                # Sets of one part meet in many tiles, but are compared in the tile of that part alone.
                keep = (label[i] != label[j]) & ((part[i] != part[j]) | alone[i])
                keep &= np.abs(size[i] - size[j]) <= like.most_different(size[i] + size[j])
                low, high = np.minimum(name[i[keep]], name[j[keep]]), np.maximum(name[i[keep]], name[j[keep]])
                i, j = i[keep], j[keep]
                order = np.lexsort((entry[i], low, high))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
                once = order[new]
                for k in range(0, len(once), 10_000):
                    some = once[k : k + 10_000]
                    some = some[_possible(like, size[i[some]], maps[i[some]], size[j[some]], maps[j[some]])]
                    some = some[~_met_before(first, entry[i[some]], i[some], j[some])]
                    found.append((high[some], low[some]))
                begin = end
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    grouped = tiled.select(F.xxhash64("entry", "tile").alias("group"), "entry", "a", "label", "size", "map", "first", "part",
                           (F.col("tile.i") == F.col("tile.j")).alias("alone"))
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a long, b long").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups, from batches sorted by column ``group``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch["group"].to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (rest and rest[-1]["group"][-1].as_py() != group[0]):
            if rest or cut:
                yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, like: Likeness, words: int) -> DataFrame:
    """The pairs of set names whose sets, built again from one text each, are linked."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct().join(sets.select("name", "key"), "name").select(
        F.col("key").alias("wanted"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, "value"):
            shingles, sizes = shingle_sets(texts, words)
            raw, ends = shingles.tobytes(), np.concatenate([[0], np.cumsum(sizes)]) * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_names(shingles, sizes)), pa.array([raw[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                names=["name", "shingles"])

    folder = run_dir(docs.sparkSession, "jaccard-sets")
    docs.join(wanted, F.col("key").eqNullSafe(F.col("wanted")), "left_semi").select("value").mapInArrow(build, "name long, shingles binary").dropDuplicates(
        ["name"]).write.parquet(folder)
    built = docs.sparkSession.read.parquet(folder)
    a, b = (built.select(F.col("name").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
                merged = np.concatenate([x, y])
                merged.sort()
                both = int((merged[1:] == merged[:-1]).sum())
                keep[i] = like.whole * both >= like.part * (len(merged) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(a, "a").join(b, "b").mapInArrow(verify, "a long, b long")


def similar_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, like: Likeness = Likeness()
                   ) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns one row for each row of ``df``: ``key``, ``n_shingles`` and ``component_id``, the smallest key
    of the group. Texts without words (null ones too) are linked with nothing. Equal sets are one
    set from the start, so copies cost no comparisons, however many there are. A null key is a key
    of its own that sorts last. Other columns are left behind. Intermediate tables go to the shared
    work folder.
    """
    spark = df.sparkSession
    docs = df.select(df[key].alias("key"), df[text].alias("value"))
    folder = run_dir(spark, "jaccard")
    _describe(docs, like, words).write.option("compression", "zstd").parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    rows = described.where("size is not null")
    total, few, fewer = described.agg(F.sum("size"), F.bit_or("few"), F.bit_or("fewer")).first()
    if not total:
        return rows.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.col("key").alias("component_id"))
    rows.where("size > 0").groupBy("name").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("map").alias("map")
                                               ).write.option("compression", "zstd").parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    levels = spark.sparkContext.broadcast(_cost_levels(described))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // ENTRIES_PER_TASK)
    _match(_index(docs, like, words, levels, fewer, few & ~fewer, tasks), tasks).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    pairs = _plausible(matches.where("entry is null").select("a", "b").distinct(), sets, like)
    pairs.write.parquet(f"{folder}/pairs")
    _links(spark.read.parquet(f"{folder}/pairs"), docs, sets, like, words).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    labels = connected_components(links)
    _left_apart(matches.where("b is null").select("entry", "a").distinct(), labels, sets, like).write.parquet(f"{folder}/apart")
    _links(spark.read.parquet(f"{folder}/apart"), docs, sets, like, words).write.parquet(f"{folder}/more-links")
    # The components so far stand for their links.
    more = spark.read.parquet(f"{folder}/more-links").unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
    labels = connected_components(more)
    labelled = sets.select("name", F.col("key").alias("first")).join(labels.withColumnRenamed("node", "name"), "name", "left").select(
        "name", "first", F.coalesce("component", "name").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("name", "component_id")
    return rows.join(named, "name", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to (five words, similarity 0.75)."""
    return similar_groups(read_table(spark, folder, "documents"))
