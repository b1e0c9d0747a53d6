"""Licence notices found by a trained paragraph classifier and confirmed by templates.

A paragraph (a line of text) becomes a sparse vector: which of the notices' one-
to three-word n-grams it has.  Words that no notice has speak for none.  A multinomial logistic regression, trained on
public licence notices and on ordinary paragraphs of the corpus, gives each
licence family a probability.  The least probability that counts is calibrated
on shortened notices, and on notices of licences that training did not know;
below it the family is ``unknown``.  A prediction is confirmed when enough of the
paragraph's word pairs are in one template of that family, and more than in any
template of another.

Every paragraph is scored, whatever its words.  All of this runs on the JVM.

Defined cases: null or empty texts have no paragraphs; every row of a repeated
document is reported; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cashbasis.llm.licence_templates import CUES, SENTENCES, TEMPLATES
from cashbasis.llm.tables import hash_share
from cashbasis.sources.checkpoint import materialize
from cashbasis.sources.literal import literal_table

ORDINARY, UNKNOWN = "none", "unknown"


def words(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def ngrams(tokens: Column, size: int) -> Column:
    """The runs of ``size`` words, in order."""
    starts = F.sequence(F.lit(0), F.size(tokens) - size)
    runs = F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(tokens, i + k) for k in range(size)]))
    return F.when(F.size(tokens) >= size, runs).otherwise(F.array().cast("array<string>"))


def word_pairs(tokens: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word stands for itself."""
    return F.array_distinct(F.when(F.size(tokens) > 1, ngrams(tokens, 2)).otherwise(tokens))


def has_cue(text: Column) -> Column:
    """Whether a text holds a licence cue word in lower case, capitalised or in capitals."""
    return functools.reduce(operator.or_, [text.contains(c) for cue in CUES for c in (cue, cue.upper())])


def _paragraph_list(text: str) -> Column:
    """The lines of a text; a line that goes on in small letters after no sentence end belongs to the one before."""
    # Starts with the line break, so that other characters are passed over at once.
    wrapped = r'\n(?<=[\p{L}\p{N},;)"][ \t\r]{0,3}\n)[ \t]*(?=[\p{Ll}(])'
    return F.split(F.regexp_replace(text, wrapped, " "), r"\n+")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph: doc_id, paragraph (its number from 0), content."""
    return docs.select("doc_id", F.posexplode(_paragraph_list("text")).alias("paragraph", "content"))


def _features(df: DataFrame) -> DataFrame:
    """Adds tokens and grams.

    The words come out of an ``explode``, which Spark does not merge with later
    steps: they are found once, not for every use.
    """
    tokens = df.select("*", F.explode(F.array(words(F.col("content")))).alias("tokens"))
    return tokens.withColumn("grams", F.concat("tokens", ngrams(F.col("tokens"), 2), ngrams(F.col("tokens"), 3)))


@dataclass(frozen=True)
class LicenceModel:
    """The fitted classifier, its families by class number, and the least probability that counts."""

    classifier: PipelineModel
    families: tuple[str, ...]
    least: float


def _templates(spark: SparkSession) -> DataFrame:
    """The notices of every family with their words: family, content, tokens."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    notices = literal_table(spark, rows, T.StructType.fromDDL("family string, content string"))
    return materialize(notices.withColumn("tokens", words(F.col("content"))), "licence-templates")


def _fit(rows: DataFrame) -> LicenceModel:
    """A classifier of ``rows`` (family, grams), for which every probability counts."""
    # The templates are fixed and few.
    known = sorted(row[0] for row in rows.filter(F.col("family") != ORDINARY).select(F.explode("grams")).distinct().collect())
    stages = [
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        CountVectorizerModel.from_vocabulary(known, inputCol="grams", outputCol="features", binary=True),
        LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial"),
    ]
    classifier = Pipeline(stages=stages).fit(rows)
    return LicenceModel(classifier, tuple(classifier.stages[0].labels), 0.0)


def least_probability(own: list[float], foreign: list[float]) -> float:
    """The cut with the fewest errors: shares of ``own`` below it and of ``foreign`` not below it; ties to the lowest."""
    share = lambda values, cut: sum(v >= cut for v in values) / max(1, len(values))
    return min(sorted(set(own)), key=lambda cut: share(foreign, cut) - share(own, cut), default=0.5)


def learn_licences(docs: DataFrame, ordinary: int = 2000) -> LicenceModel:
    """Train on the templates and about ``ordinary`` paragraphs of the corpus without a cue.

    A paragraph with a cue may be a notice, so it does not teach what is ordinary.

    Each template is also taught in parts, its first and last halves, so that
    a shortened notice is still recognised.  The least probability that counts
    parts two kinds of notices: middle halves, which training has not seen, and
    notices of whole families that it has not seen.  For these, two more
    classifiers learn every other family each.
    """
    spark = docs.sparkSession
    half = F.greatest(F.lit(4), F.floor(F.size("tokens") / 2).cast("int"))
    split = _templates(spark)
    part = lambda start: F.array_join(F.slice("tokens", start, half), " ")
    taught = split.select(
        "family",
        F.explode(
            F.array(F.col("content"), part(F.lit(1)), part(F.greatest(F.lit(1), F.size("tokens") - half + 1)))
        ).alias("content"),
    )
    left_out = split.select("family", part(F.greatest(F.lit(1), F.floor(F.size("tokens") / 4).cast("int"))).alias("content"))

    documents = max(1, docs.count())
    drawn = F.xxhash64("doc_id", "source")
    # The lists come out of an ``explode``, so each is made once, not for every cue.
    lists = docs.filter(hash_share(drawn) < ordinary / documents).select(
        drawn.alias("drawn"), F.explode(F.array(_paragraph_list("text"))).alias("parts")
    )
    plain = lists.select(
        F.lit(ORDINARY).alias("family"), F.get("parts", F.pmod("drawn", F.size("parts")).cast("int")).alias("content")
    ).filter(~has_cue(F.col("content")))
    # One word of a longer notice is no notice, nor is an empty line.
    alone = (
        split.filter(F.size("tokens") > 2)
        .select(F.explode("tokens").alias("content"))
        .distinct()
        .unionByName(literal_table(spark, [("",)], T.StructType.fromDDL("content string")))
        .select(F.lit(ORDINARY).alias("family"), "content")
    )
    sentences = [(ORDINARY, sentence) for sentence in SENTENCES]
    alone = alone.unionByName(literal_table(spark, sentences, T.StructType.fromDDL("family string, content string")))
    rows = materialize(_features(taught.unionByName(plain).unionByName(alone)).select("family", "grams"), "licence-rows").coalesce(1)

    model = _fit(rows)
    sure = _predict(materialize(_features(left_out), "licence-parts"), model).filter("predicted = family")
    notices = materialize(_features(split.select("family", "content")), "licence-notices")
    foreign = []
    for start in (0, 1):
        unseen = F.col("family").isin(*sorted(TEMPLATES)[start::2])
        foreign += _predict(notices.filter(unseen), _fit(rows.filter(~unseen))).select("probability").collect()
    own = sure.select("probability").collect()
    return LicenceModel(model.classifier, model.families, least_probability([r[0] for r in own], [r[0] for r in foreign]))


def _predict(df: DataFrame, model: LicenceModel) -> DataFrame:
    """The rows predicted to be a notice, with predicted and probability.

    The result is written: a filter on it would otherwise have Spark repeat the
    classifier's steps for every use of the probabilities.
    """
    scoring = PipelineModel(model.classifier.stages[1:])
    notices = scoring.transform(df).filter(F.col("prediction") != model.families.index(ORDINARY))
    found = notices.withColumn("p", vector_to_array("probability"))
    best = F.array_max("p")
    names = F.array(*[F.lit(f) for f in model.families])
    predicted = F.element_at(names, F.array_position("p", best).cast("int")).alias("predicted")
    return materialize(found.select(*df.columns, predicted, best.alias("probability")), "licence-predictions")


def scan_licences(docs: DataFrame, model: LicenceModel, confirm: float = 0.6) -> DataFrame:
    """Every licence notice: doc_id, paragraph, content, family, probability, similarity, confirmed.

    ``similarity`` is the share of the paragraph's word pairs that the best
    template of the predicted family holds.  A notice whose family the model is
    not sure of is reported as ``unknown``, unless the family is likelier than not
    and only its template holds the whole notice, as with ``GPLv3``.  Ordinary
    paragraphs are not reported.  A notice that another family's template fits as
    well is not confirmed.
    """
    scored = _predict(_features(paragraphs(docs)), model)
    pairs = _templates(docs.sparkSession).select("family", word_pairs(F.col("tokens")).alias("template"))
    families = F.array(*[F.lit(family) for family in TEMPLATES])
    templates = pairs.select(
        F.explode(families).alias("_family"), F.col("family").alias("_of"), "template"
    ).groupBy(F.col("_family").alias("family")).agg(
        F.collect_list(F.when(F.col("_of") == F.col("_family"), F.col("template"))).alias("templates"),
        F.collect_list(F.when(F.col("_of") != F.col("_family"), F.col("template"))).alias("others"),
    )
    best_share = lambda held: F.array_max(
        F.transform(held, lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.greatest(F.lit(1), F.size("pairs")))
    )
    beaten = F.col("similarity") > F.col("rival")
    whole = (F.col("probability") >= 0.5) & (F.col("similarity") == 1) & beaten
    known = (F.col("probability") >= model.least) | whole
    return (
        scored.withColumn("pairs", word_pairs(F.col("tokens")))
        .join(F.broadcast(templates), F.col("predicted") == F.col("family"))  # a few fixed templates
        .withColumn("similarity", best_share("templates"))
        .withColumn("rival", best_share("others"))
        .select(
            "doc_id",
            "paragraph",
            "content",
            F.when(known, F.col("family")).otherwise(UNKNOWN).alias("family"),
            "probability",
            "similarity",
            (known & (F.col("similarity") >= confirm) & beaten).alias("confirmed"),
        )
    )
