"""Document quality from the text and from the site it comes from."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.common import stored
from claimcast.sources.tables import read_table

# Most labelled documents used for fitting; more are sampled down by a hash of their id.
FIT_ROWS = 20_000
# Words the classifier looks at: those that tell good from bad documents best.
WORDS = 300
# Documents below this probability of being good are rejected.
THRESHOLD = 0.5
EDGE = 1e-6
SHAPE = ["capitals", "digits", "marks", "breaks", "distinct", "length"]


def _shaped(docs: DataFrame) -> DataFrame:
    """Add the shape of the text and its distinct ``_words`` to ``docs``; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.char_length(text) + 1

    def share(col: str, pattern: str) -> Column:
        # Comparing lengths counts characters without building a list.
        return F.char_length(F.regexp_replace(F.col(col), pattern, "")) / chars

    # Letters make up most of a text, so the other classes are counted in what is left without them.
    return (
        docs.withColumns({"_rest": F.regexp_replace(text, r"\p{L}+", ""), "_all": F.split(F.lower(text), r"[^\p{L}\p{N}]+")})
        .withColumns(
            {
                "capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")) / chars,
                "digits": share("_rest", r"\D+"),
                "marks": share("_rest", r"[\p{N}\s]+"),
                "breaks": share("_rest", r"[^\n]+"),
                "length": F.log(chars.cast("double")),
                "_words": F.array_distinct("_all"),
            }
        )
        .withColumn("distinct", F.size("_words") / F.size("_all"))
        .drop("_rest", "_all")
    )


def _telling_words(rows: DataFrame) -> list[str]:
    """The words whose documents differ most in ``label`` from the rest, by a z-score."""
    all_rows, good = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    share = (good or 0) / max(1, all_rows)
    strength = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    found = (
        rows.select("label", F.explode("_words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
        .filter("word != ''")
        .orderBy(strength.desc(), "word")
        .limit(WORDS)
    )
    return [r["word"] for r in found.collect()]


def fit_classifier(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> PipelineModel | None:
    """Fit the text classifier on up to ``fit_rows`` labelled documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good if its quality
    is 1 and it is not toxic.  Rows with a null id or quality are left out.  Returns
    None if the labelled documents are not of both kinds.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(good).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )
    # At most fit_rows small rows are broadcast.
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = stored(_shaped(labelled).drop("doc_id", "text"), "quality")
    if rows.select("label").distinct().count() < 2:
        return None
    stages = [
        CountVectorizerModel.from_vocabulary(_telling_words(rows), inputCol="_words", outputCol="_found"),
        VectorAssembler(inputCols=[*SHAPE, "_found"], outputCol="features"),
    ]
    stages[0].setBinary(True)
    features = PipelineModel(stages).transform(rows).select("label", "features")
    regression = LogisticRegression(regParam=0.001, maxIter=60).fit(features)
    return PipelineModel([*stages, regression])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), p))
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, centre: Column) -> float:
    """Number of documents whose weight the prior has against a group's own mean.

    By moments: the variance within groups over that between them.  ``groups`` has
    ``n``, ``total`` and ``squares``, summed over each group's documents.
    """
    mean = F.col("total") / F.col("n")
    sums = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("squares") - F.col("n") * mean * mean).alias("within"),
        F.sum(F.col("n") * (mean - centre) * (mean - centre)).alias("between"),
    ).first()
    if not sums["n"]:
        return 1.0
    within = max(0.0, sums["within"]) / max(1, sums["n"] - sums["groups"])
    between = max(0.0, sums["between"] - sums["groups"] * within) / sums["n"]
    return min(within / between, 1e6) if between > 0 else 1e6


def classify(
    docs: DataFrame,
    labels: DataFrame,
    site: Column,
    path: Column,
    threshold: float = THRESHOLD,
    corpus: DataFrame | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``text_score``, ``site_score``, ``quality_score`` and ``good`` to ``docs``.

    ``text_score`` is the classifier's probability that the text is good.  The scores of
    a ``path`` and of the whole ``site`` around it give their posterior means: a path is
    shrunk towards its site and the site towards the corpus, the more the fewer
    documents it has, with weights estimated from the data.  The log odds of the path
    against the corpus are added to those of the text.  A document is ``good`` if the
    result reaches ``threshold``.

    A null site or path is a group like others, and a null text counts as empty.
    Without labels of both kinds all documents are good, with null scores.  Repeated rows
    are judged alike.  Further columns pass through.  ``corpus`` holds the labelled
    documents if they are not among ``docs``.  Every text is scored once and the scored rows
    are written out; without ``keep_text`` they, and the result, have no text.
    """
    left_out = {"text_score", "site_score", "quality_score", "good"} | (set() if keep_text else {"text"})
    columns = [c for c in docs.columns if c not in left_out]
    model = fit_classifier(corpus if corpus is not None else docs, labels)
    if model is None:
        empty = F.lit(None).cast("double")
        return docs.select(*columns, *[empty.alias(c) for c in ("text_score", "site_score", "quality_score")], F.lit(True).alias("good"))
    keyed = docs.select(F.struct(*columns).alias("_row"), "text", site.alias("_site"), path.alias("_path"))
    # Only words the classifier knows are handed to it.
    known = F.array(*[F.lit(w) for w in model.stages[0].vocabulary]).cast("array<string>")
    shaped = _shaped(keyed).withColumn("_words", F.array_intersect("_words", known))
    scored = model.transform(shaped).select(
        "_row", "_site", "_path", vector_to_array("probability")[1].alias("text_score")
    )
    scored = stored(scored, "quality")
    paths = stored(
        scored.groupBy("_site", "_path").agg(
            F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("total"), F.sum(F.col("text_score") * F.col("text_score")).alias("squares")
        ),
        "quality",
    )
    sites = paths.groupBy("_site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = sites.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    weight = _shrinkage(sites, F.lit(overall))
    sites = sites.select(F.col("_site").alias("_of"), ((F.col("total") + weight * overall) / (F.col("n") + weight)).alias("_site_mean"))
    paths = paths.join(sites, F.col("_site").eqNullSafe(F.col("_of"))).drop("_of")
    weight = _shrinkage(paths, F.col("_site_mean"))
    # Written out, so that its size is known and a small table is broadcast.
    paths = paths.select(
        F.col("_site").alias("_s"),
        F.col("_path").alias("_p"),
        ((F.col("total") + weight * F.col("_site_mean")) / (F.col("n") + weight)).alias("site_score"),
    )
    paths = stored(paths, "quality")
    same = F.col("_site").eqNullSafe(F.col("_s")) & F.col("_path").eqNullSafe(F.col("_p"))
    odds = _logit(F.col("text_score")) + _logit(F.col("site_score")) - _logit(F.lit(overall))
    return (
        scored.join(paths, same)
        .select("_row.*", "text_score", "site_score", (1 / (1 + F.exp(-odds))).alias("quality_score"))
        .withColumn("good", F.col("quality_score") >= threshold)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, the source's language the path."""
    docs = read_table(spark, data_dir, "documents")
    return classify(docs, read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"), keep_text=False)
