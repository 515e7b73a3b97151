"""How far the vocabularies of sources lie apart, language by language.

The distance of two sources sums, over all terms, the difference of their smoothed
frequencies.  Most terms are missing from most sources, so the sum starts from what it
would be if each term were missing from one of the two and is corrected for terms that
both have.  These corrections come from a frequent-pattern tree: a term is a path of the
sources that have it, with their frequencies; terms that agree share the path, and each
pair of a node and one above it is corrected once for all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.session import num_buckets, ship_package
from claimcast.sources.tables import read_table

# A term counts if this many documents of its language have it.
MIN_DOCS = 30
# Added to every count.
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
# Terms and corrections a task holds before it passes them on.
MEMORY = 500_000
# ASCII letters in lower case and every byte of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term and documents with it, per language and source."""

    def rows(held: dict) -> pa.RecordBatch:
        flat = [(lang, source, term, n, docs) for (lang, source), terms in held.items() for term, (n, docs) in terms.items()]
        columns = zip(*flat) if flat else [[]] * 5
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(dict)
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                terms = held[lang, source]
                size -= len(terms)
                for term, n in Counter(text.translate(TERM_BYTES).split()).items():
                    before = terms.get(term, (0, 0))
                    terms[term] = before[0] + n, before[1] + 1
                size += len(terms)
                if size > MEMORY:
                    yield rows(held)
                    held.clear()
                    size = 0
        yield rows(held)

    counts = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _frequency(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency in units of 1 / SCALE, plus one.  Whole numbers of 38 digits keep it exact."""
    parts = (n + SMOOTHING).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    # Without terms there is no frequency.
    return F.call_function("div", parts, F.nullif((total + SMOOTHING * terms).cast("decimal(28,0)"), F.lit(0))) + 1


class TermTree:
    """One branch of the tree, and the corrections of all nodes that were left behind."""

    def __init__(self) -> None:
        self.place = self.p = self.base = np.empty(0, np.int64)
        self.terms: list[int] = []
        self.sums: dict[int, np.ndarray] = {}
        self.size = 0

    def add(self, place: np.ndarray, p: np.ndarray, base: np.ndarray, terms: int) -> None:
        """Go on to the next path in order, which ``terms`` terms have."""
        common = min(len(place), len(self.place))
        differs = (place[:common] != self.place[:common]) | (p[:common] != self.p[:common])
        same = int(differs.argmax()) if differs.any() else common
        self.leave(same)
        self.place, self.p, self.base = place, p, base
        self.terms += [0] * (len(place) - same)
        self.terms[-1] += terms

    def leave(self, depth: int) -> None:
        """Take the nodes below ``depth`` off the branch, correcting each against those above it.

        A term that both sources have lessens their distance by twice what the ranges
        from a missing term's frequency to the term's own have in common.
        """
        while len(self.terms) > depth:
            terms, last = self.terms.pop(), len(self.terms)
            if last:
                self.terms[-1] += terms
                both = np.minimum(self.p[last], self.p[:last]) - np.maximum(self.base[last], self.base[:last])
                place = int(self.place[last])
                if place not in self.sums:
                    self.sums[place] = np.zeros(place, np.int64)
                    self.size += place
                self.sums[place][self.place[:last]] -= 2 * terms * np.maximum(both, 0)


def _shared_corrections(paths: DataFrame) -> DataFrame:
    """Sum over all terms of what two sources' distance changes by because both have it.

    ``paths`` holds ``lang``, ``path`` (the numbers of its sources in order, each with its
    frequency ``p`` and that of a missing term, ``base``) and ``terms``, the number of terms with that
    path.  They are sorted, so the tree is walked depth first with one branch in memory,
    and a node is complete when the next path leaves it.  A node cut in two by a task's
    border is corrected in both, each for its own terms.
    """

    def corrections(lang: str | None, tree: TermTree) -> pa.RecordBatch:
        tree.leave(0)
        found = [(place, other, row[other]) for place, row in tree.sums.items() for other in np.flatnonzero(row)]
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), *columns], names=["lang", "place", "other", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tree = None, TermTree()
        for batch in batches:
            paths = batch.column(1)
            ends = paths.offsets.to_numpy()
            place, p, base = (paths.values.field(f).to_numpy() for f in ("place", "p", "base"))
            for i, (of, terms) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                if of != lang or tree.size > MEMORY:
                    yield corrections(lang, tree)
                    lang, tree = of, TermTree()
                part = slice(ends[i], ends[i + 1])
                tree.add(place[part], p[part], base[part], terms)
        yield corrections(lang, tree)

    # The start of a path and a hash split them evenly without long paths among the sampled bounds.
    bounds = ["lang", F.slice("path", 1, 3), F.xxhash64("path")]
    ordered = paths.repartitionByRange(num_buckets(paths.sparkSession), *bounds).sortWithinPartitions("lang", "path")
    return ordered.select("lang", "path", "terms").mapInArrow(run, "lang string, place long, other long, value long")


def _one_sided(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair, the distance over the terms of ``source`` as if ``other`` had none of them,
    less what these terms would add if both lacked them.

    The frequencies of a source and the values to compare them with are put in one order,
    so running sums give all distances at once.
    """
    points = cells.groupBy("lang", "source", F.col("p").alias("x")).agg(F.count("*").alias("n"))
    asked = pairs.select("lang", "source", F.col("other_base").alias("x"), F.lit(0).cast("long").alias("n"), "other", "base")
    every = Window.partitionBy("lang", "source")
    upto = every.orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    count, total = F.col("n"), F.col("n") * F.col("x")
    rows = points.unionByName(asked, allowMissingColumns=True).withColumns(
        {"n_low": F.sum(count).over(upto), "low": F.sum(total).over(upto), "n_all": F.sum(count).over(every), "all": F.sum(total).over(every)}
    )
    apart = F.expr("x * n_low - low + (all - low) - x * (n_all - n_low)")
    return rows.filter("other is not null").select("lang", "source", "other", (apart - F.col("n_all") * F.abs(F.col("x") - F.col("base"))).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of ``docs`` (``lang``, ``source``, ``text``) within each language.

    Terms are runs of letters, in lower case for A-Z; a language's vocabulary is its terms in
    at least ``min_docs`` documents.  Each source, and the language as a whole, gives every
    term of the vocabulary a frequency in parts of a billion, after adding SMOOTHING to each count.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair``: every other
    source of the language with the sum of all differences in frequency, farthest first.
    Part ``term``: up to ``top_terms`` terms that the source has and uses more often than its
    language does, by how much.  Ties go by item.

    Null text, language and source count as empty; an empty source is one like others.
    Repeated rows count as often as they occur.  A source without terms is compared too, and
    without a vocabulary all distances are 0.  An empty table gives an empty result.  Further
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    counts = stored(_term_counts(docs.select(*names, text)), "divergence")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    kept = stored(counts.drop("docs").join(terms.drop("docs"), ["lang", "term"]), "divergence")

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("vocabulary"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # Written out, so that its size is known where it is joined.
    groups = stored(
        docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "vocabulary"])
        .withColumn("base", F.coalesce(_frequency(F.lit(0), F.col("total"), F.col("vocabulary")), F.lit(0)))
        # Small sources come first: their counts are low and alike, so paths share more nodes.
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("total", "source")).cast("long")),
        "divergence",
    )
    cells = stored(
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "base", "place",
            _frequency(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"),
            _frequency(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("q"),
        ),
        "divergence",
    )

    paths = cells.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "base"))).alias("path"))
    paths = stored(paths.groupBy("lang", "path").agg(F.count("*").alias("terms")), "divergence")
    shared = _shared_corrections(paths).withColumnRenamed("other", "second")
    for number, name in ("place", "source"), ("second", "other"):
        named = groups.select("lang", F.col("place").alias(number), F.col("source").alias(name))
        shared = shared.join(named, ["lang", number])
    shared = shared.select("lang", "source", "other", "value")
    other = groups.select("lang", F.col("source").alias("other"), F.col("base").alias("other_base"))
    pairs = groups.join(other, "lang").filter("source != other").select("lang", "source", "other", "base", "other_base", "vocabulary")
    single = _one_sided(cells, pairs)
    parts = [
        pairs.select("lang", "source", "other", (F.col("vocabulary") * F.abs(F.col("base") - F.col("other_base"))).alias("value")),
        *[t for part in (single, shared) for t in (part, part.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))],
    ]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    distances = total.groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    telling = cells.filter("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return (
        distances.withColumn("part", F.lit("pair")).select(*columns, place)
        .unionByName(telling.withColumn("part", F.lit("term")).select(*columns, place).filter(F.col("rank") <= top_terms))
    )


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of all documents, compared within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
