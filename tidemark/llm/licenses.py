"""Licence detection: a classifier predicts a family for each paragraph, and template matching verifies it.

The classifier is a multinomial logistic regression on binary unigram and bigram features, trained with Spark ML.
Its weights are stored in a DataFrame, so inference is a join and two aggregations, and no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidemark.functions.arrays import bind
from tidemark.llm.frames import deduplicate_by_id, with_joined_columns
from tidemark.llm.license_notices import (
    UNKNOWN_FAMILY,
    generate_training_paragraphs,
    notice_templates,
)
from tidemark.session import materialize

# Calibration search grid: softmax temperatures and logit offsets for the unknown class.
_TEMPERATURES = [round(1.2**step, 3) for step in range(-6, 7)]
_UNKNOWN_LOGIT_OFFSETS = [step / 4 for step in range(-8, 9)]

_HOLDOUT_MODULUS = 5
_FINDINGS_SCHEMA = "array<struct<paragraph_no: int, family: string, probability: double, similarity: double>>"


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over ``classes`` (unknown class first) and the templates used to verify its predictions.

    ``weights`` has one row per n-gram: its hash (``gram``), its index (``feature``) and its per-class ``weights``.
    ``templates`` has one row per template: its ``family``, its n-gram count (``size``) and its ``features``.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0

    def scores(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``features`` and class logits (``scores``) for each ``paragraph`` with an in-vocabulary n-gram."""
        features = _features(paragraphs, keys, self.weights)
        weighted = features.withColumn("feature", F.explode("features")).join(
            F.broadcast(self.weights), "feature"
        )
        logits = (
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        )
        return weighted.groupBy(*keys, "features").agg(F.array(*logits).alias("scores"))


def train_license_model(
    examples: DataFrame,
    templates: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 50_000,
) -> LicenseModel:
    """Train a model from ``examples`` and ``templates``, both with columns ``family`` and ``paragraph``.

    Negative examples have the family "unknown". At most ``max_examples`` examples are sampled by hash, and the number
    of templates must not exceed that limit. Together with the vocabulary limit ``max_features``, this bounds the
    broadcast size during a scan. One fifth of the examples are held out to calibrate the temperature and the bias of
    the unknown class. Rows containing nulls are ignored.
    """
    if templates.count() > max_examples:
        raise ValueError(
            f"There are more than {max_examples} templates; raise max_examples to broadcast them."
        )
    spark = examples.sparkSession
    examples = examples.select("family", "paragraph").dropna().distinct()
    examples = examples.withColumn("example", F.xxhash64("family", "paragraph"))
    examples = materialize(examples.orderBy("example").limit(max_examples))
    families = examples.select(F.array_sort(F.collect_set("family"))).first()[0]
    if UNKNOWN_FAMILY not in families or len(families) < 2:
        raise ValueError(
            f"The examples need paragraphs of some family, and some that are {UNKNOWN_FAMILY!r}."
        )
    classes = [
        UNKNOWN_FAMILY,
        *(family for family in families if family != UNKNOWN_FAMILY),
    ]
    examples = examples.withColumn(
        "label", F.array_position(F.lit(classes), F.col("family")).cast("int") - 1
    )
    is_holdout = F.pmod("example", F.lit(_HOLDOUT_MODULUS)) == 0

    ngrams = F.transform(
        _word_bigrams(),
        lambda pair: F.array(
            pair["word"], F.concat_ws(" ", pair["word"], pair["next"])
        ),
    )
    train_df = examples.where(~is_holdout).select(
        "label", F.flatten(ngrams).alias("grams")
    )
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=max_features, binary=True
    ).fit(train_df)
    lr = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    lr_model = lr.fit(vectorizer.transform(train_df))

    rows = zip(
        range(max_features),
        vectorizer.vocabulary,
        lr_model.coefficientMatrix.toArray().T.round(3).tolist(),
    )
    weights = _create_literal_df(
        spark, list(rows), "feature int, gram string, weights array<double>"
    )
    words = F.split("gram", " ")
    weights = materialize(
        weights.withColumn("gram", F.xxhash64(words[0], F.get(words, 1)))
    )
    model = LicenseModel(
        classes,
        lr_model.interceptVector.toArray().tolist(),
        weights,
        _build_template_features(templates, weights),
    )
    return _calibrate_model(model, examples.where(is_holdout))


def train_default_license_model(spark: SparkSession) -> LicenseModel:
    """Train a model on the built-in notices for common open licences, public domain and proprietary content."""
    datasets = generate_training_paragraphs(), notice_templates()
    return train_license_model(
        *(
            _create_literal_df(spark, rows, "family string, paragraph string")
            for rows in datasets
        )
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.4,
    min_similarity: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Add each document's sorted licence families (``licenses``) and the supporting ``findings`` to ``docs``.

    Every paragraph of ``text`` is classified. ``separator`` is the regex that splits paragraphs, so pass a blank line
    for hard-wrapped text. A finding has a zero-based ``paragraph_no``, a ``family`` whose calibrated ``probability`` is
    at least ``min_probability``, and a ``similarity`` of at least ``min_similarity``. Similarity is the fraction of a
    template's n-grams found in the paragraph, for the family's best-matching template. All other paragraphs are
    treated as unknown.

    Null or empty text has no findings. Rows with a null id are dropped, and duplicate ids keep the text that sorts
    first. Other columns pass through unless an output column has the same name.
    """
    docs = deduplicate_by_id(docs)
    keys = ["doc_id", "paragraph_no"]
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", separator)).alias("paragraph_no", "paragraph"),
    )
    probabilities = _softmax(F.col("scores"), F.lit(model.temperature))
    class_probabilities = F.arrays_zip(
        F.lit(model.classes).alias("family"), probabilities.alias("probability")
    )
    predictions = model.scores(paragraphs, keys).select(
        *keys, "features", F.inline(class_probabilities)
    )
    candidates = predictions.where(
        (F.col("family") != UNKNOWN_FAMILY) & (F.col("probability") >= min_probability)
    )

    template_pairs = candidates.join(
        F.broadcast(model.templates.withColumnRenamed("features", "wording")), "family"
    )
    similarity = F.max(F.size(F.array_intersect("wording", "features")) / F.col("size"))
    matches = template_pairs.groupBy(*keys, "family", "probability").agg(
        similarity.alias("similarity")
    )
    finding = F.struct(
        "paragraph_no",
        "family",
        F.round("probability", 6).alias("probability"),
        "similarity",
    )
    matches = matches.where(F.col("similarity") >= min_similarity)
    findings_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        findings = F.coalesce(result["findings"], F.array().cast(_FINDINGS_SCHEMA))
        return {
            "licenses": F.array_sort(F.array_distinct(findings["family"])),
            "findings": findings,
        }

    return with_joined_columns(
        docs, materialize(findings_by_doc), ["doc_id"], build_output_columns
    )


def _word_bigrams() -> Column:
    """Tokenize ``paragraph`` into lowercase (``word``, ``next``) bigrams. ``next`` is null for the last word."""

    def to_bigrams(words: Column) -> Column:
        return F.arrays_zip(
            words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
        )

    return bind(
        F.regexp_extract_all(F.lower("paragraph"), F.lit(r"[\p{L}\p{N}]+"), 0),
        to_bigrams,
    )


def _hash_ngrams(paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each unigram and bigram. ``xxhash64`` skips nulls, so the last bigram has the same hash as its word."""
    bigrams = paragraphs.select(*keys, F.inline(_word_bigrams()))
    return bigrams.select(
        *keys,
        F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "next"))).alias(
            "gram"
        ),
    )


def _features(
    paragraphs: DataFrame, keys: Sequence[str], weights: DataFrame
) -> DataFrame:
    known_ngrams = _hash_ngrams(paragraphs, keys).join(
        F.broadcast(weights.select("gram", "feature")), "gram"
    )
    return known_ngrams.groupBy(*keys).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _build_template_features(templates: DataFrame, weights: DataFrame) -> DataFrame:
    keys = ["family", "template"]
    templates = templates.select(
        "family", "paragraph", F.xxhash64("paragraph").alias("template")
    ).dropna()
    ngram_counts = (
        _hash_ngrams(templates, keys)
        .groupBy(*keys)
        .agg(F.count_distinct("gram").alias("size"))
    )
    return materialize(
        _features(templates, keys, weights)
        .join(ngram_counts, keys)
        .drop("template")
        .hint("rebalance")
    )


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Return the model with the temperature and unknown-class logit offset that minimise holdout log loss."""
    trials = model.scores(holdout_df, ["example", "label"]).withColumn(
        "temperature", F.explode(F.lit(_TEMPERATURES))
    )
    trials = trials.withColumn("shift", F.explode(F.lit(_UNKNOWN_LOGIT_OFFSETS)))
    adjusted_logits = F.transform(
        "scores",
        lambda logit, i: F.when(i == 0, logit + F.col("shift")).otherwise(logit),
    )
    likelihood = F.get(_softmax(adjusted_logits, F.col("temperature")), F.col("label"))
    loss = F.round(F.avg(-F.log(likelihood + 1e-12)), 9)
    losses = trials.groupBy("temperature", "shift").agg(loss.alias("loss"))
    temperature, offset, _ = losses.orderBy("loss", "temperature", "shift").first() or (
        1.0,
        0.0,
        None,
    )
    return replace(
        model,
        temperature=temperature,
        intercepts=[model.intercepts[0] + offset, *model.intercepts[1:]],
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalize(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: F.transform(exps, lambda x: x / denominator)
        )

    exps = bind(
        F.array_max(logits),
        lambda max_logit: F.transform(
            logits, lambda x: F.exp((x - max_logit) / temperature)
        ),
    )
    return bind(exps, normalize)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from a JSON literal parsed in the JVM.

    This avoids ``createDataFrame``, whose rows would be unpickled in Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], separators=(",", ":")
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
