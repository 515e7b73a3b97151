"""Quality rules on the words of a text, ending in a language model's verdict.

The model is a modified Kneser-Ney model of the characters of words: it says how
likely each character is after the ones before it in the same word.  It is counted in
Spark over all documents, one model for each language.  As a word's probability doesn't
depend on its neighbours, each task works out a word once, and counts of short strings
are all that is shuffled.  For scoring, the probabilities are kept in arrays
sorted by a hash of the string, whose size has a fixed bound.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimcast.llm.common import stored
from claimcast.session import ship_package
from claimcast.sources.tables import read_table

# Characters in the longest strings counted.
ORDER = 5
# Hashes have this many bits, so the arrays hold at most 2**22 strings (32 MB).  Strings
# that share a hash share the mean of their costs.
BITS = 22
# Distinct words a task remembers before it starts anew.
MEMORY = 300_000
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
# Most words, in percent, that may lie in repeated windows.
MAX_REPEATED = 20
# A band reaches this many typical deviations to either side of a language's median.
REACH = 6
# Texts stray less from the median the longer they are, up to this many words.
SETTLED = 250
PAD = " " * (ORDER - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(chars: np.ndarray, start: np.ndarray, lang: str) -> np.ndarray:
    """Hash of the string of ORDER characters at each place."""
    out = np.full(len(start), crc32(lang.encode()), np.uint64)
    for i in range(ORDER):
        out = (out ^ chars[start + i]) * MIX
        out ^= out >> np.uint64(29)
    return out


def _strings(words: Iterable[bytes], lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings that end with each character of each word, or with the space after it.

    Returns the characters of all words in a row, the places in it where the strings
    start, the number of the word each belongs to, and their hashes.
    """
    row = PAD + PAD.join(w.decode(errors="replace") for w in words) + " "
    chars = np.frombuffer(row.encode("utf-32-le", "replace"), np.uint32)
    space = chars == 32
    start = np.flatnonzero(~space[ORDER - 1 :] | ~space[ORDER - 2 : -1])
    word = np.cumsum(~space[1:] & space[:-1])[start + ORDER - 2] - 1
    return chars, start, word, _hashes(chars, start, lang)


def _gram_counts(docs: DataFrame) -> DataFrame:
    """How often each string of ORDER characters occurs in the words of each language.

    Words are padded with spaces in front and closed by one, so that every character has
    a full string that ends with it.
    """

    def counted(lang: str, words: Counter) -> pa.RecordBatch:
        chars, start, word, hashes = _strings(words, lang)
        number, _ = pd.factorize(hashes)
        _, first = np.unique(number, return_index=True)
        times = np.bincount(number, np.fromiter(words.values(), float, len(words))[word])
        held = np.lib.stride_tricks.sliding_window_view(chars, ORDER)[start[first]]
        grams = [g.tobytes().decode("utf-32-le", "replace") for g in held]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.string()), pa.array(times.astype(np.int64))],
            names=["lang", "gram", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[lang].update(text.as_py().split())
                if len(seen[lang]) > MEMORY:
                    yield counted(lang, seen.pop(lang))
        for lang, words in seen.items():
            if words:
                yield counted(lang, words)

    rows = docs.select("lang", "text").mapInArrow(run, "lang string, gram string, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounts(grams: DataFrame) -> DataFrame:
    """Per language, what is taken off counts of one, two, and three or more."""
    counts = grams.groupBy("lang").agg(*[F.sum((F.col("n") == i).cast("double")).alias(f"n{i}") for i in (1, 2, 3, 4)])
    share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))

    def off(i: int) -> Column:
        # Where a count is too rare to tell, half of one occurrence is taken off.
        value = i - (i + 1) * share * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        return F.when((value > 0) & (value < i), value).otherwise(0.5).alias(f"d{i}")

    return counts.select("lang", off(1), off(2), off(3))


def _with_probability(grams: DataFrame, shorter: DataFrame | None, size: int) -> DataFrame:
    """Add ``p``, the probability of a string's last character after the others.

    ``shorter`` has the probabilities given one character less; without it, all
    characters of a language are equally likely.
    """
    after = Window.partitionBy("lang", F.substring("gram", 1, size - 1))
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    rows = grams.join(_discounts(grams), "lang").withColumn("off", off)
    rows = rows.withColumns({"all": F.sum("n").over(after), "spare": F.sum("off").over(after)})
    if shorter is None:
        rows = rows.withColumn("less", 1 / F.count("*").over(after))
    else:
        less = shorter.select("lang", F.col("gram").alias("_end"), F.col("p").alias("less"))
        rows = rows.withColumn("_end", F.substring("gram", 2, size - 1)).join(less, ["lang", "_end"])
    return rows.select("lang", "gram", "n", ((F.col("n") - F.col("off") + F.col("spare") * F.col("less")) / F.col("all")).alias("p"))


def character_model(docs: DataFrame) -> DataFrame:
    """The model of ``docs`` (``lang``, ``text`` as bytes): ``lang``, ``gram``, ``n``, ``p``.

    The longest strings count as often as they occur, shorter ones as often as another
    character precedes them.
    """
    levels = {ORDER: stored(_gram_counts(docs), "perplexity")}
    for size in range(ORDER - 1, 0, -1):
        ends = levels[size + 1].groupBy("lang", F.substring("gram", 2, size).alias("gram"))
        levels[size] = stored(ends.agg(F.count("*").alias("n")), "perplexity")
    model = None
    for size in range(1, ORDER + 1):
        model = _with_probability(levels[size], model, size)
    return model


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _costs(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order and the cost (negative log probability) of the strings behind each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for lang, rows in table.groupby("lang"):
                chars = np.frombuffer("".join(rows["gram"]).encode("utf-32-le", "replace"), np.uint32)
                hashes = _cells(_hashes(chars, np.arange(0, len(chars), ORDER), lang))
                yield pa.RecordBatch.from_pandas(rows[["n", "p"]].assign(hash=hashes)[["hash", "n", "p"]], preserve_index=False)

    rows = model.select("lang", "gram", "n", "p").mapInArrow(run, "hash int, n long, p double").groupBy("hash")
    cost = F.sum(-F.log("p") * F.col("n")) / F.sum("n")
    table = rows.agg(cost.cast("float").alias("cost")).toArrow()
    hashes, costs = table["hash"].to_numpy(), table["cost"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], costs[order]


def _word_costs(words: list[bytes], lang: str, hashes: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Cost of each word with its end."""
    _, _, word, found = _strings(words, lang)
    return np.bincount(word, costs[np.searchsorted(hashes, _cells(found))])


def _repeats(words: list[bytes]) -> int:
    """Words in windows of WINDOW words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, inside, until = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside += i + WINDOW - max(i, until)
            until = i + WINDOW
    return inside


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATED = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *[(c, pa.int64()) for c in COUNTS], ("cost", pa.float64())])


def _rated(docs: DataFrame, hashes: Broadcast, costs: Broadcast) -> DataFrame:
    """Counts of every text and ``cost``, the mean cost of a character of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, float]] = defaultdict(dict)
        for batch in batches:
            rows = []
            for row, lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                words, cost = text.split(), known[lang]
                if len(cost) > MEMORY:
                    cost.clear()
                new = [w for w in set(words) if w not in cost]
                if new:
                    cost.update(zip(new, _word_costs(new, lang, hashes.value, costs.value).tolist()))
                letters = b"".join(words)
                # Bytes 128 to 191 continue a character.
                chars = len(letters.translate(None, bytes(range(128, 192))))
                symbols = len(text) - len(text.translate(None, SYMBOLS))
                mean = sum(map(cost.__getitem__, words)) / (chars + len(words)) if words else None
                rows.append((row, lang, len(words), chars, symbols, _repeated_lines(text), _repeats(words), mean))
            yield pa.RecordBatch.from_pylist([dict(zip(RATED.names, r)) for r in rows], schema=RATED)

    return docs.select("doc_id", "lang", "text").mapInArrow(run, from_arrow_schema(RATED))


def _bands(texts: DataFrame) -> DataFrame:
    """Per language the median cost and the typical deviation from it, in thousandths.

    Costs are counted in thousandths first, so a language has few different values
    however many texts it has.
    """
    counts = texts.groupBy("lang", F.rint(F.col("cost") * 1000).alias("bin")).agg(F.count("*").alias("n"))
    middle = counts.groupBy("lang").agg((F.percentile("bin", 0.5, F.col("n")) / 1000).alias("middle"))
    strayed = texts.join(middle, "lang").groupBy("lang", "middle", F.rint(F.abs(_deviation()) * 1000).alias("bin"))
    return strayed.agg(F.count("*").alias("n")).groupBy("lang", "middle").agg((F.percentile("bin", 0.5, F.col("n")) / 1000).alias("typical"))


def _deviation() -> Column:
    return (F.col("cost") - F.col("middle")) * F.sqrt(F.least("n_words", F.lit(SETTLED)))


def rate_texts(docs: DataFrame, reach: float = REACH) -> DataFrame:
    """Check every text of ``docs`` (``doc_id``, ``lang``, ``text``) against the quality rules.

    Returns one row per input row: ``doc_id``, ``lang``, ``n_words`` (runs of anything but
    ASCII white space), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line), ``n_repeat_words`` (words in five-word windows found twice
    or more), ``base_failed``, ``perplexity`` per character, and ``kept``.

    A text fails the base rules with under ten words, or more than 20 % of its words in
    repeated windows.  One that passes is kept if its perplexity lies within its
    language's band: ``reach`` typical deviations around the median, on a log scale.
    Texts far above read like noise or another language, those far below like lists of a
    few stock words.

    A null text is empty and fails, with null perplexity.  A null language counts as the
    empty one.  Repeated rows are rated alike, and each of them counts in the model.  An
    empty table gives an empty result.  Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    arrays = [spark.sparkContext.broadcast(a) for a in _costs(character_model(rows))]
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    rated = _rated(rows, *arrays).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
    rated = stored(rated, "perplexity")
    # Written out, so that its size is known when Spark picks the join.
    bands = stored(_bands(rated.filter("not base_failed")), "perplexity")
    inside = F.abs(_deviation()) <= reach * F.greatest("typical", F.lit(0.001))
    return rated.join(bands, "lang", "left").select(
        "doc_id", "lang", *COUNTS, "base_failed", F.exp("cost").alias("perplexity"),
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the figures of the quality rules and their verdict."""
    return rate_texts(read_table(spark, data_dir, "documents"))
