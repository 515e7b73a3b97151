"""Mixing sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.common import WORD, stored
from claimcast.llm.components import connected_components
from claimcast.operators.ordered import global_row_number
from claimcast.session import ship_package
from claimcast.sources.tables import read_table

REPEATS = 3
# Tables of a row per membership pattern are broadcast up to this many rows.
BROADCAST_ROWS = 100_000
# Documents of a pattern are cut off in seeded order, first to 1/4096 of them, then
# to 1/4096 of that.
BINS = 4096


def targets(sizes: Sequence[int], weights: Sequence[float], repeats: int = REPEATS) -> list[float]:
    """Share the total of ``sizes`` out by weight, none above ``repeats`` times its size.

    What a full source cannot take is shared among the others, again by weight.
    """
    out = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > repeats * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
            left -= out[i]
        open_ = [i for i in open_ if i not in full]
    return out


def cheapest_flow(
    capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int = REPEATS
) -> list[int]:
    """Words each membership pattern gives so that sources reach their quotas.

    Pattern ``p`` may serve the sources ``members[p]``.  Its first pass over the
    documents is free, each further pass costs one more a word, so documents are
    repeated only where fresh ones have run out, and evenly.  Each round sends what
    fits along a cheapest path from unused capacity to a wanting source; paths may
    take words back from a source that another pattern can serve.
    """
    given = [0] * len(capacities)
    sent: dict[tuple[int, int], int] = {}
    wanting = list(quotas)
    serving: dict[int, set[int]] = {s: set() for s in range(len(quotas))}
    for pass_ in range(repeats):
        # Passes cost more and more, so patterns open one pass at a time.
        ceiling = [c * (pass_ + 1) for c in capacities]
        while True:
            came: dict[tuple[str, int], tuple[str, int] | None] = {
                ("p", p): None for p in range(len(capacities)) if given[p] < ceiling[p]
            }
            queue, end = deque(came), None
            while queue and end is None:
                kind, i = node = queue.popleft()
                for step in [("s", s) for s in members[i]] if kind == "p" else [("p", p) for p in serving[i]]:
                    if step not in came:
                        came[step] = node
                        queue.append(step)
                        if step[0] == "s" and wanting[step[1]]:
                            end = step
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            back = [(path[i + 1][1], path[i][1]) for i in range(1, len(path) - 1, 2)]
            first = path[0][1]
            words = min([ceiling[first] - given[first], wanting[end[1]], *(sent[b] for b in back)])
            given[first] += words
            wanting[end[1]] -= words
            for i in range(0, len(path), 2):
                pair = path[i][1], path[i + 1][1]
                sent[pair] = sent.get(pair, 0) + words
                serving[pair[1]].add(pair[0])
            for pair in back:
                sent[pair] -= words
                if not sent[pair]:
                    serving[pair[1]].discard(pair[0])
    return given


def _sources(totals: DataFrame, repeats: int) -> DataFrame:
    """Every source with its size, its ``goal`` and its number in order.

    Goals are those of ``targets``: the words for a unit of weight rise until no
    further source is full.  Each step is one sum over all sources.
    """
    held = totals.select(F.explode("pattern").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    weight = ((F.col("place") - 1) % 3 + 1).alias("weight")
    sources = stored(
        global_row_number(held, [F.asc_nulls_last("source")], "place").select("place", "source", "size", weight), "mixing-sources"
    )
    ceiling, unit = F.col("size") * repeats, 0.0
    while True:
        full = F.lit(unit) * F.col("weight") > ceiling
        left, weight = sources.filter("size > 0").agg(
            F.sum(F.col("size") - F.when(full, ceiling).otherwise(0)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight or left / weight <= unit:
            break
        unit = left / weight
    goal = F.when(F.col("size") == 0, 0.0).when(full, ceiling.cast("double")).otherwise(F.lit(unit) * F.col("weight"))
    return sources.select("place", "source", "size", goal.alias("goal"))


def _plan(totals: DataFrame, repeats: int) -> DataFrame:
    """Words that every pattern gives, with the targets and sizes of its sources.

    Patterns and sources that are linked through others form a group, whose flow is worked out
    in one task; groups don't affect each other.  A source that shares no document is a
    group of its own.
    """
    sources = _sources(totals, repeats)
    member = F.struct("place", F.col("held").alias("size"), "goal")
    named = sources.select("place", "source", F.col("size").alias("held"), "goal")
    single = totals.select("pattern", "size", F.explode("pattern").alias("_source"))
    patterns = stored(
        single.join(named, F.col("_source").eqNullSafe(F.col("source")))
        .groupBy("pattern", "size")
        .agg(F.array_sort(F.collect_list(member)).alias("members")),
        "mixing-patterns",
    )
    first = F.col("members")[0]["place"]
    links = patterns.select(first.alias("a"), F.explode("members.place").alias("b")).filter("a != b")
    groups = connected_components(links).withColumnRenamed("node", "_first")
    linked = patterns.withColumn("_first", first).join(groups, "_first", "left")
    by_group = linked.groupBy(F.coalesce("component", "_first").alias("group")).agg(
        F.array_sort(F.collect_list(F.struct("members", "size", "pattern"))).alias("patterns")
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for patterns in batch.column(0).to_pylist():
                goals = {m["place"]: m["goal"] for p in patterns for m in p["members"]}
                number = {place: i for i, place in enumerate(sorted(goals))}
                members = [[number[m["place"]] for m in p["members"]] for p in patterns]
                quotas = [round(goals[place]) for place in sorted(goals)]
                given = cheapest_flow([p["size"] for p in patterns], members, quotas, repeats)
                rows += [{"pattern": p["pattern"], "given": g} for p, g in zip(patterns, given)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("pattern", pa.list_(pa.string())), ("given", pa.int64())]))

    given = by_group.select("patterns").mapInArrow(route, "pattern array<string>, given long")
    return stored(
        totals.join(given, "pattern", "left").join(patterns.drop("size"), "pattern", "left").select(
            "pattern",
            F.coalesce("given", F.lit(0)).alias("given"),
            F.expr("if(size > 0 and given > 0, given div size, 0)").alias("passes"),
            F.expr("if(size > 0 and given > 0, given % size, 0)").alias("rest"),
            F.coalesce("members.goal", F.array().cast("array<double>")).alias("targets"),
            F.coalesce("members.size", F.array().cast("array<long>")).alias("source_sizes"),
        ),
        "mixing-plan",
    )


def _cut_bins(rows: DataFrame, want: Column, bin_: Column) -> DataFrame:
    """Per pattern: the bin in which the sizes of all bins up to it reach ``want``.

    ``before`` sums the bins below it.  At most BINS rows per pattern are ordered.
    """
    order = Window.partitionBy("pattern").orderBy("bin")
    return (
        rows.groupBy("pattern", want.alias("want"), bin_.alias("bin"))
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(order))
        .filter(F.col("upto") >= F.col("want"))
        .groupBy("pattern")
        .agg(F.min(F.struct("bin", (F.col("upto") - F.col("size")).alias("before"), "size")).alias("cut"))
        .select("pattern", "cut.*")
    )


def mix(docs: DataFrame, sources: Column, repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """Say how often each document is taken so that sources meet their targets.

    ``sources`` is an array column: the sources a document belongs to, which may
    overlap.  Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn
    and share as many words as the corpus has; see ``targets``.  A document in several
    sources counts in the size of each.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``pattern`` (its
    distinct sources in order), ``given`` (words taken from its pattern) and ``taken``
    (its words times the passes that include it).  The totals per membership pattern are
    routed to the sources by ``cheapest_flow``.  Every document of a pattern is taken for the full
    passes and a seeded selection once more, cut off where it comes nearest.

    A null text has size zero.  Null ids and repeated rows count like others; rows
    equal in id and text are taken alike.  Without sources a document is not taken.
    An empty table gives an empty result.  Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>")))).alias("pattern"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        ),
        "mixing",
    )
    totals = stored(rows.groupBy("pattern").agg(F.sum("size").alias("size")), "mixing-totals")
    per_pattern = F.broadcast if totals.count() <= BROADCAST_ROWS else lambda table: table
    plan = _plan(totals, repeats)
    rows = rows.join(per_pattern(plan), "pattern")
    coarse, fine = F.shiftrightunsigned("draw", 52), F.shiftrightunsigned("draw", 40).bitwiseAND(BINS - 1)
    first = _cut_bins(rows.filter("rest > 0"), F.col("rest"), coarse)
    first = first.select("pattern", F.col("bin").alias("coarse"), F.col("before").alias("spent"))
    inside = rows.join(per_pattern(first), "pattern").filter(coarse == F.col("coarse"))
    second = _cut_bins(inside, F.col("rest") - F.col("spent"), fine).select(
        "pattern", F.col("bin").alias("fine"), F.col("before").alias("below"), F.col("size").alias("last")
    )
    cuts = first.join(second, "pattern")
    rows = rows.join(per_pattern(cuts), "pattern", "left")
    # The last bin counts if the sum is nearer to the target with it.
    over = F.col("spent") + F.col("below") + F.col("last") - F.col("rest")
    short = F.col("rest") - F.col("spent") - F.col("below")
    extra = (coarse < F.col("coarse")) | (
        (coarse == F.col("coarse")) & ((fine < F.col("fine")) | ((fine == F.col("fine")) & (over <= short)))
    )
    passes = F.col("passes") + F.coalesce(extra, F.lit(False)).cast("long")
    return rows.select(
        "doc_id", "size", "pattern", "source_sizes", "targets", "given", (F.col("size") * passes).alias("taken"), passes.alias("passes"), "draw"
    )


def take_mix(docs: DataFrame, repeats: int = REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its passes, none if left out.

    Nulls, ties, repeated rows and empty tables are treated as in ``mix``; all columns pass through.
    """
    passes = mix(docs, F.array("source"), repeats, seed).filter("passes > 0").groupBy("draw").agg(F.max("passes").cast("int").alias("passes"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    return keyed.join(passes, "draw").select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source takes."""
    return mix(read_table(spark, data_dir, "documents"), F.array("source")).select(
        "doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        "taken",
    )
