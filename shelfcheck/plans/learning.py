"""Learned helpers for reviewers, trained and applied with Spark MLlib.

``dismissal_likelihood`` learns from past dismissals which findings
reviewers tend to dismiss and scores the open (not yet dismissed) findings,
so review queues can show the likely real problems first.

``copy_format_prediction`` learns the carrier format from shelving text
(call-number label, location, circulation modifier) on records that have
exactly one format, then predicts every live copy's format; a confident
prediction that disagrees with the record's format is a mismatch the keyword
rules may have missed.

Both train distributed estimators (logistic regression, naive Bayes) on
features built with built-in functions; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.operators import findings as fnd
from shelfcheck.operators import ignore as ign
from shelfcheck.operators.facts import audit_facts, live
from shelfcheck.session import stored
from shelfcheck.sources.catalog import Catalog, IgnoreSources

HASH_FEATURES = 1 << 14
SEED = 7


def _tokens(column: str, prefix: str) -> Column:
    words = F.split(F.lower(F.coalesce(F.col(column), F.lit(""))), "[^\\p{L}\\p{N}]+")
    return F.transform(F.filter(words, lambda w: F.length(w) > 0), lambda w: F.concat(F.lit(prefix), w))


def shelving_tokens() -> Column:
    """Prefixed word tokens of label (l:), location (n:) and modifier (m:)."""
    return F.concat(
        _tokens("label", "l:"),
        _tokens("location_name", "n:"),
        _tokens("circ_modifier", "m:"),
    )


def finding_features(catalog: Catalog) -> DataFrame:
    """Flagged findings with the shelving tokens and context reviewers see."""
    carried = ("location_name", "circ_modifier", "format_count")
    flagged = fnd.flag(catalog, carry=carried).select(
        "report_name", "system_id", "bib_id", "copy_id", "format", "label", "edit_date", *carried
    )
    tokens = F.concat(
        shelving_tokens(),
        F.array(
            F.concat(F.lit("r:"), F.col("report_name")),
            F.concat(F.lit("s:"), F.col("system_id").cast("string")),
            F.concat(F.lit("k:"), F.least(F.col("format_count"), F.lit(3)).cast("string")),
        ),
        F.transform(
            F.filter(F.split(F.coalesce(F.col("format"), F.lit("")), " "), lambda w: F.length(w) > 0),
            lambda w: F.concat(F.lit("f:"), w),
        ),
    )
    return flagged.withColumn("tokens", tokens)


def dismissal_likelihood(catalog: Catalog, ignore: IgnoreSources) -> DataFrame:
    """Open findings scored by the probability reviewers would dismiss them.

    Trained on every flagged finding, labelled 1 when an effective entry
    dismisses it. Returns the findings not yet dismissed with their
    ``dismissal_score``; those with low scores are most likely real problems.
    Without findings there are no rows.
    """
    keys = fnd.ignore_keys(ign.effective_entries(ignore)).withColumn("dismissed", F.lit(1.0))
    rows = (
        finding_features(catalog)
        .join(keys, ["report_name", "copy_id"], "left")
        .withColumn("dismissed", F.coalesce("dismissed", F.lit(0.0)))
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
            LogisticRegression(featuresCol="features", labelCol="dismissed", regParam=0.01, maxIter=25),
        ]
    )
    # Iterative training reads the features many times: store them.
    rows = stored(rows.select("report_name", "system_id", "bib_id", "copy_id", "tokens", "dismissed"), "findings")
    if rows.isEmpty():
        return rows.select("report_name", "system_id", "bib_id", "copy_id", F.lit(None).cast("double").alias("dismissal_score"))
    model = pipeline.fit(rows)
    scored = model.transform(rows.filter(F.col("dismissed") == 0.0))
    score = vector_to_array("probability")[1]
    return scored.select("report_name", "system_id", "bib_id", "copy_id", score.alias("dismissal_score"))


def live_copy_tokens(catalog: Catalog) -> DataFrame:
    """Live copies with their record's formats and their shelving tokens."""
    return (
        audit_facts(catalog, keyword_tests=False, with_system=False)
        .filter(live())
        .select("copy_id", "bib_id", "format", "format_count", shelving_tokens().alias("tokens"))
    )


def single_format(copies: DataFrame) -> DataFrame:
    """Copies on records with exactly one non-NULL format: the labelled set."""
    return copies.filter((F.col("format_count") == 1) & F.col("format").isNotNull())


def format_model(training: DataFrame):
    """Multinomial naive Bayes over hashed shelving tokens.

    Returns the fitted label index (format names) and the model; the model
    applies to any copy, whatever its record's format.
    """
    labels = StringIndexer(inputCol="format", outputCol="format_index").fit(training)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(featuresCol="features", labelCol="format_index", smoothing=1.0, modelType="multinomial"),
        ]
    )
    return labels, pipeline.fit(labels.transform(training))


def in_half(half: int) -> Column:
    """Whether a copy's record belongs to this half (0 or 1) of all records."""
    return F.pmod(F.xxhash64("bib_id"), F.lit(2)) == half


def copy_format_prediction(catalog: Catalog, min_confidence: float = 0.8) -> DataFrame:
    """Predicted carrier format of every live copy, with new mismatches marked.

    Each half of the records is judged by a model that learned from the other
    half. ``mismatch`` is true when the record has exactly one format, the
    prediction differs from it with at least ``min_confidence``, and no rule
    flags the copy already (``flagged``). A half that has nothing to learn from
    in the other one gets no prediction.
    """
    copies = stored(live_copy_tokens(catalog), "copy-tokens")
    halves = []
    for half in (0, 1):
        known = single_format(copies).filter(in_half(1 - half))
        if known.isEmpty():
            nothing = F.lit(None)
            halves.append(
                copies.filter(in_half(half)).select(
                    "copy_id",
                    "bib_id",
                    "format",
                    "format_count",
                    nothing.cast("string").alias("predicted_format"),
                    nothing.cast("double").alias("confidence"),
                )
            )
            continue
        indexer, model = format_model(known)
        to_label = IndexToString(inputCol="prediction", outputCol="predicted_format", labels=indexer.labels)
        halves.append(
            to_label.transform(model.transform(copies.filter(in_half(half)))).select(
                "copy_id",
                "bib_id",
                "format",
                "format_count",
                "predicted_format",
                F.array_max(vector_to_array("probability")).alias("confidence"),
            )
        )
    flagged = fnd.flag(catalog).select("copy_id").distinct().withColumn("flagged", F.lit(True))
    return (
        halves[0]
        .unionByName(halves[1])
        .join(flagged, "copy_id", "left")
        .withColumn("flagged", F.coalesce("flagged", F.lit(False)))
        .withColumn(
            "mismatch",
            (F.col("format_count") == 1)
            & F.col("format").isNotNull()
            & F.coalesce(F.col("predicted_format") != F.col("format"), F.lit(False))
            & F.coalesce(F.col("confidence") >= min_confidence, F.lit(False))
            & ~F.col("flagged"),
        )
        .select("copy_id", "bib_id", "format", "predicted_format", "confidence", "flagged", "mismatch")
    )
