"""Removing long passages that occur earlier in the corpus.

A byte goes when it lies in a string of ``length`` bytes (100 by default) that also
starts earlier: in a document of smaller id, or further up in the same one.

Comparing every suffix of the corpus would move many times its size, so suffixes
are sampled.  Each window of ``length`` bytes is filed under its anchor, the seed
(short substring) with the smallest hash inside it.  The choice depends on the
window's bytes alone, so equal windows have equal anchors.  Neighbouring windows
mostly share an anchor and form one region, about one for every forty bytes.

Regions are dealt out by anchor.  Each task keeps a logarithmic family of sorted
suffix arrays: an arriving batch is sorted, merge-scanned against every level for
equal regions, and becomes a new level; levels of equal rank merge.  Of equal regions
the earliest stays in the index and the others are found copies.  Where different
regions share an anchor, as at the edges of a copied passage, they are compared again
in the same way, first in blocks of sixteen windows and then, in blocks that agree in
part, window by window.

A line that a large part of the corpus holds, each time in other surroundings, gives many
different regions with one anchor.  A sample of the documents finds such anchors, and their
regions are dealt out by content as well.  No task sees them together, so all of them
are taken to differ from another one and are compared again.  The sample only chooses between
two ways to the same result.

The arrays are in order of fingerprints, not of the alphabet; equal strings are
neighbours either way.  The hashes that pick anchors are quick and can be fooled by
texts made to collide, so equality rests on a keyed digest of a region's bytes whose key is
drawn anew for every run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.session import num_buckets, ship_package
from claimcast.sources.tables import read_table

LENGTH = 100
# Window starts handled at once; bounds memory for texts of any length.
BLOCK = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
MIX = np.uint64(0xD6E8FEB86659FD93)
# Places pack a byte offset, the distance from there to the anchor and a number of windows.
BITS = 12
BLOCK_WINDOWS = 16
# State of a region: to be compared with others of its anchor, a found copy, or one whose
# anchor is too common to bring all its regions together.
OPEN, FOUND, COMMON = 0, 1, 2
REGION = "key long, whole long, doc long, at long, state int"
NAMES = ["key", "whole", "doc", "at"]
# Share of the documents in which common anchors are looked for.
SAMPLE = 0.01


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte codes, powers of BASE and of its inverse, modulo 2**64."""
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return codes, np.multiply.accumulate(up), np.multiply.accumulate(down)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which the hash of any substring follows."""
    codes, up, _ = _powers(2 * BLOCK)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * up[: len(data)])])


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * _powers(2 * BLOCK)[2][start]


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray, secret: bytes) -> np.ndarray:
    """Keyed digest of the bytes of each string."""
    view = memoryview(np.ascontiguousarray(data))
    found = (blake2b(view[a:b], digest_size=8, key=secret).digest() for a, b in zip(start.tolist(), end.tolist()))
    return np.frombuffer(b"".join(found), np.int64)


def _regions(data: np.ndarray, ends: np.ndarray, length: int, seed: int, secret: bytes) -> tuple[np.ndarray, ...]:
    """Regions of a block: first window start, distance to the anchor, number of windows,
    anchor hash, region digest.

    ``ends`` gives, for each window start, the end of its document; windows that
    would cross it are left out.
    """
    starts = len(ends)
    sums = _sums(data)
    at = np.arange(len(data) - seed + 1)
    seeds = _hashes(sums, at, at + seed)
    mixed = (seeds ^ (seeds >> np.uint64(32))) * MIX
    # The low bits hold the place, so the leftmost of equal seeds wins.
    place = np.uint64((1 << 20) - 1)
    least = (mixed & ~place) | at.astype(np.uint64)
    wide, size = length - seed + 1, 1
    while 2 * size <= wide:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:starts], least[wide - size : wide - size + starts])
    anchor = (least & place).astype(np.int64)
    valid = np.arange(starts) + length <= ends
    cut = np.flatnonzero(valid[1:] & (~valid[:-1] | (anchor[1:] != anchor[:-1]) | (ends[1:] != ends[:-1]))) + 1
    first = np.concatenate([[0], cut]) if valid[0] else cut
    # A region lasts until the next one starts or its document has no more windows.
    until = np.minimum(np.append(first[1:], starts), ends[first] - length + 1)
    back = anchor[first] - first
    return first, back, until - first, seeds[anchor[first]], _digests(data, first, until + length - 1, secret)


def _place(start: np.ndarray, back: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return (start << 2 * BITS) | (back << BITS) | windows


def _unpacked(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = (1 << BITS) - 1
    return at >> 2 * BITS, (at >> BITS) & low, at & low


def _losers(doc: np.ndarray, at: np.ndarray, other_doc: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """Whether each place comes after the other one."""
    return (doc > other_doc) | ((doc == other_doc) & (at > other_at))


class SuffixLevels:
    """Sorted arrays of regions whose sizes grow geometrically; no region is held twice."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []

    def add(self, rows: np.ndarray) -> np.ndarray:
        """File ``rows`` (key, whole, doc, at as columns); return those that have an earlier copy."""
        rows = rows[:, np.lexsort((rows[3], rows[2], rows[0], rows[1]))]
        same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
        lead = np.concatenate([[True], ~same])
        first = np.flatnonzero(lead)[np.cumsum(lead) - 1]
        out = [rows[:, _losers(rows[2], rows[3], rows[2, first], rows[3, first])]]
        rows = rows[:, lead]
        for _, level in self.levels:
            spot = np.minimum(np.searchsorted(level[1], rows[1]), level.shape[1] - 1)
            equal = (level[1, spot] == rows[1]) & (level[0, spot] == rows[0])
            mine, theirs = np.flatnonzero(equal), spot[equal]
            late = _losers(rows[2, mine], rows[3, mine], level[2, theirs], level[3, theirs])
            early = _losers(level[2, theirs], level[3, theirs], rows[2, mine], rows[3, mine])
            out += [rows[:, mine[late]], level[:, theirs[early]]]
            level[2:, theirs[early]] = rows[2:, mine[early]]
            rows = rows[:, ~equal]
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            merged = np.concatenate([self.levels.pop()[1], rows], axis=1)
            rows, rank = merged[:, np.argsort(merged[1], kind="stable")], rank + 1
        if rows.shape[1]:
            self.levels.append((rank, rows))
        return np.concatenate(out, axis=1)

    def held(self) -> np.ndarray:
        """All regions in the index."""
        return np.concatenate([np.empty((4, 0), np.int64), *[level for _, level in self.levels]], axis=1)

    def shared_anchors(self) -> np.ndarray:
        """Regions held whose anchor also belongs to a different region."""
        rows = self.held()
        if not rows.shape[1]:
            return rows
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        same = rows[0, 1:] == rows[0, :-1]
        return rows[:, np.append(same, False) | np.append(False, same)]


def _batch(rows: np.ndarray, state: int | np.ndarray) -> pa.RecordBatch:
    states = np.broadcast_to(np.asarray(state, np.int32), rows.shape[1:])
    return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(states)], names=[*NAMES, "state"])


def _local_copies(rows: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
    """``rows``, those with an earlier copy among them marked before they are shuffled.

    ``common`` tells for each row whether its anchor is common; equal rows agree in that.
    """
    parts, states = [], []
    for state, part in ((OPEN, rows[:, ~common]), (COMMON, rows[:, common])):
        if part.shape[1]:
            index = SuffixLevels()
            found = index.add(part)
            parts += [found, index.held()]
            states += [np.full(found.shape[1], FOUND), np.full(parts[-1].shape[1], state)]
    return _batch(np.concatenate(parts, axis=1), np.concatenate(states))


def _sampled(docs: DataFrame, length: int, seed: int, secret: bytes, common: np.ndarray) -> DataFrame:
    """The regions of all documents; ``common`` holds the keys of common anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            text = batch.column(1).cast(pa.large_binary())
            _, offsets, data = text.buffers()
            offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
            for low in range(offsets[0], offsets[-1], BLOCK):
                high = min(low + BLOCK, offsets[-1])
                doc = np.searchsorted(offsets, np.arange(low, high), side="right") - 1
                block = data[low : min(high + length - 1, len(data))]
                block = np.pad(block, (0, high - low + length - 1 - len(block)))
                first, back, span, key, whole = _regions(block, offsets[doc + 1] - low, length, seed, secret)
                if len(first):
                    owner = doc[first]
                    at = _place(first + low - offsets[owner], back, span)
                    key = key.view(np.int64)
                    yield _local_copies(np.stack([key, whole, ids[owner], at]), np.isin(key, common))

    return docs.mapInArrow(run, REGION)


def _common_anchors(docs: DataFrame, length: int, seed: int, secret: bytes) -> np.ndarray:
    """Anchors whose different regions would fill a quarter of a task or more.

    At most four for each shuffle partition can reach that.
    """
    nothing = np.empty(0, np.int64)
    regions = _sampled(docs.sample(SAMPLE, 7), length, seed, secret, nothing).filter(F.col("state") == OPEN)
    counts = stored(regions.groupBy("key").agg(F.count_distinct("whole").alias("n")), "anchors")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # A handful of regions in the sample says nothing about an anchor.
    least = max(8, total / (4 * num_buckets(docs.sparkSession)))
    return np.array([r["key"] for r in counts.filter(F.col("n") >= least).select("key").collect()], np.int64)


def _refined(flagged: DataFrame, length: int, width: int, secret: bytes) -> DataFrame:
    """Split the regions listed in column ``regions`` of each document into blocks of up
    to ``width`` windows.

    Blocks are aligned to the anchor, so those of equal regions coincide.  Their key is
    the hash of the string that all windows of a full block share; single windows keep
    the key of the block they come from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, regions in zip(*batch.columns):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                keys, ats, states = (regions.values.field(f).to_numpy() for f in ("key", "at", "state"))
                for low in range(0, len(ats), 1024):
                    start, back, span = _unpacked(ats[low : low + 1024])
                    fits = start + span + length - 1 <= len(data)
                    start, back, span, key = start[fits], back[fits], span[fits], keys[low : low + 1024][fits]
                    common = states[low : low + 1024][fits] == COMMON
                    if not len(start):
                        continue
                    size = span + length - 1
                    base = np.cumsum(size) - size
                    held = data[np.repeat(start - base, size) + np.arange(size.sum())]
                    sums = _sums(held)
                    region = np.repeat(np.arange(len(span)), span)
                    step = np.arange(len(region)) - (np.cumsum(span) - span)[region]
                    block = (back[region] - step) // width
                    new = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (region[1:] != region[:-1])))
                    windows = np.diff(np.append(new, len(region)))
                    region, step, block = region[new], step[new], block[new]
                    first = base[region] + step
                    whole = _digests(held, first, first + windows - 1 + length, secret)
                    if width > 1:
                        core = base[region] + back[region] - width * block
                        shared = _hashes(sums, core, core + length - width + 1).view(np.int64)
                    else:
                        shared = key[region]
                    place = _place(start[region] + step, back[region] - step, windows)
                    yield _local_copies(np.stack([shared, whole, np.full(len(new), doc.as_py()), place]), common[region])

    return flagged.mapInArrow(run, REGION)


def _copies(rows: DataFrame, last: bool = False) -> DataFrame:
    """Rows with an earlier copy (``FOUND``) and, unless this is the ``last`` comparison, after them
    regions that may overlap with a different one of their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {OPEN: SuffixLevels(), COMMON: SuffixLevels()}
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
            states = batch.column(4).to_numpy()
            found = [rows[:, states == FOUND]]
            for state, levels in index.items():
                if (states == state).any():
                    found.append(levels.add(rows[:, states == state]))
            yield _batch(np.concatenate(found, axis=1), FOUND)
        if not last:
            yield _batch(index[OPEN].shared_anchors(), OPEN)
            yield _batch(index[COMMON].held(), COMMON)

    # Copies already found only pass through and are spread by document.
    by_content = F.xxhash64("key", "whole")
    spread = F.when(F.col("state") == FOUND, F.xxhash64("doc", "at")).when(F.col("state") == COMMON, by_content)
    spread = spread.otherwise(by_content if last else F.col("key"))
    return rows.repartition(num_buckets(rows.sparkSession), spread).mapInArrow(run, REGION)


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Apply the copies listed in column ``copies`` to each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, copies in zip(*batch.columns):
                text = text.as_py()
                spans, kept, done = [], [], 0
                if copies.is_valid:
                    start, _, windows = _unpacked(np.sort(copies.values.to_numpy()))
                    end = np.minimum(start + windows + length - 1, len(text))
                    end = np.maximum.accumulate(end)
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    spans = list(zip(start[new].tolist(), end[np.append(new[1:] - 1, len(end) - 1)].tolist()))
                for start, end in spans:
                    kept.append(text[done:start])
                    done = end
                rows = [{"start": s, "end": e} for s, e in spans]
                yield pa.RecordBatch.from_pylist(
                    [{"doc": doc.as_py(), "n_bytes": len(text), "spans": rows, "kept": b"".join([*kept, text[done:]])}],
                    schema=pa.schema([
                        ("doc", pa.int64()), ("n_bytes", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("kept", pa.binary()),
                    ]),
                )

    return docs.mapInArrow(run, "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut from every text the bytes of strings of ``length`` bytes that start earlier.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed
    runs as byte offsets, end exclusive) and ``kept`` (the remaining bytes).

    A null text counts as empty; a text below ``length`` bytes keeps all.  Null ids
    come before all others.  Rows that repeat an id count as one document: a passage
    at the same offset of two of them is no copy, and both get the spans of either.
    An empty table gives an empty result.  Further columns are ignored.
    """
    if not 20 <= length < 1 << BITS:
        raise ValueError(f"length must lie between 20 and {(1 << BITS) - 1} bytes")
    ship_package(docs.sparkSession)
    secret = os.urandom(16)
    unknown = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), unknown).alias("doc"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    seed = max(8, length // 5)
    common = _common_anchors(texts, length, seed, secret)
    regions = stored(_copies(_sampled(texts, length, seed, secret, common)), "passages")

    def unclear(rows: DataFrame) -> DataFrame:
        fields = F.struct("key", "at", "state")
        listed = rows.filter(F.col("state") != FOUND).groupBy("doc").agg(F.collect_list(fields).alias("regions"))
        return texts.join(listed, "doc").select("doc", "text", "regions")

    blocks = _copies(_refined(unclear(regions), length, min(BLOCK_WINDOWS, length // 5), secret))
    windows = _copies(_refined(unclear(blocks), length, 1, secret), last=True)
    copies = regions.unionByName(blocks).unionByName(windows).filter(F.col("state") == FOUND)
    by_doc = copies.groupBy("doc").agg(F.collect_set("at").alias("copies"))
    return _cut(texts.join(by_doc, "doc", "left").select("doc", "text", "copies"), length).select(
        F.nullif("doc", unknown).alias("doc_id"), "n_bytes", "spans", "kept"
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what is left of every document."""
    width = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        width.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
