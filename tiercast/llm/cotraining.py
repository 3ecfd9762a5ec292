"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses page metadata. In each round, each model is retrained on
the ground-truth labels plus the other model's high-confidence pseudo-labels. Both models are then calibrated on a
holdout set and combined using weights fitted on that same set.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    length,
    lit,
    log,
    log1p,
    lower,
    nanvl,
    regexp_count,
    struct,
    substring_index,
    try_parse_url,
    when,
)

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    flatten_bytes,
    to_list_array,
    sizes_to_row_indices,
    slice_batches,
    sorted_unique_per_row,
)
from tiercast.llm.words import split_words
from tiercast.session import run_concurrently
from tiercast.sources.scratch import materialize

VIEWS = ("content", "metadata")

# Character classes for the byte histogram. Unlisted bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#*$%&|<>=_/\\@",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i + 1 for i, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_METADATA_BUCKETS = 1024


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    A view pseudo-labels a document when its predicted class probability is at least ``confidence``. Within each class,
    the total pseudo-label weight is capped at ``pseudo_weight`` times the ground-truth weight, so pseudo-labels neither
    dominate training nor skew the class balance. ``calibration_share`` is the fraction of labeled texts held out.
    """

    rounds: int = 2
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    calibration_share: float = 0.25
    regularization: float = 0.01
    max_iterations: int = 20
    threshold: float = 0.5
    seed: int = 0


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame | None = None,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``score`` and the calibrated ``content_score`` and ``metadata_score`` for each row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values are ignored, and conflicts are
    resolved by majority vote, with ties labeled good. Metadata features come from a document's ``source``, ``lang``,
    ``n_chars`` and layout, plus the ``url`` and ``title`` joined from ``pages`` on ``doc_id``. If there is no matching
    page, the title falls back to the first line of the text.

    Rows without words score 0. Null metadata is skipped, and rows with the same ID get the same label. If either class
    has no labels, no model can be trained and every text is scored with the smoothed positive-class prior.
    """
    examples = materialize(_build_examples(docs, labels, pages), "quality-examples")
    is_holdout = corpus.uniform(config.seed, "text_hash") < config.calibration_share
    labeled_df = examples.filter("label is not null")
    counts = {
        (holdout, label): n
        for holdout, label, n in labeled_df.groupBy(is_holdout, "label")
        .count()
        .collect()
    }
    n_negative, n_positive = (
        counts.get((False, label), 0) + counts.get((True, label), 0) for label in (0, 1)
    )
    if n_negative and n_positive:
        # If either split would be missing a class, use all labeled rows for both training and calibration.
        splits = (
            (labeled_df.filter(~is_holdout), labeled_df.filter(is_holdout))
            if len(counts) == 4
            else (labeled_df, labeled_df)
        )
        scored_df = _co_train(examples, *splits, config)
    else:
        prior_log_odds = lit(math.log((n_positive + 1) / (n_negative + 1)))
        scored_df = examples.withColumns(
            {f"{view}_odds": prior_log_odds for view in (*VIEWS, "joint")}
        )

    def probability(view: str) -> Column:
        return when(col("has_words"), 1 / (1 + exp(-col(f"{view}_odds")))).otherwise(
            0.0
        )

    prediction_cols = (probability("joint") >= config.threshold).alias(
        "kept"
    ), probability("joint").alias("score")
    return scored_df.select(
        "doc_id",
        *prediction_cols,
        *(probability(view).alias(f"{view}_score") for view in VIEWS),
    )


def _co_train(
    examples: DataFrame,
    train_df: DataFrame,
    calibration_df: DataFrame,
    config: CoTrainingConfig,
) -> DataFrame:
    """Co-train both views and add calibrated per-view and joint log odds to ``examples``."""

    def for_each_view(fit) -> dict[str, LogisticRegressionModel]:
        return dict(
            zip(
                VIEWS,
                run_concurrently(
                    examples.sparkSession, *(partial(fit, view) for view in VIEWS)
                ),
            )
        )

    def fit_view(
        view: str, teachers: dict[str, LogisticRegressionModel]
    ) -> LogisticRegressionModel:
        view_train_df = train_df.select(view, "label", lit(1.0).alias("weight"))
        for other_view in teachers.keys() - {view}:
            pseudo_labeled_df = _generate_pseudo_labels(
                examples, train_df, teachers[other_view], config
            )
            view_train_df = view_train_df.union(
                pseudo_labeled_df.select(view, "label", "weight")
            )
        return _fit_classifier(view_train_df, view, config.regularization, config)

    models: dict[str, LogisticRegressionModel] = {}
    for _ in range(config.rounds + 1):
        models = for_each_view(partial(fit_view, teachers=models))
    for view, model in models.items():
        examples, calibration_df = (
            _with_log_odds(df, model, f"{view}_odds")
            for df in (examples, calibration_df)
        )
    calibration_df = materialize(
        calibration_df.select("label", *(f"{view}_odds" for view in VIEWS)),
        "calibration",
    )

    def calibrate(*log_odds: Column) -> Column:
        log_odds_df = calibration_df.withColumns(
            {"odds": array_to_vector(array(*log_odds)), "weight": lit(1.0)}
        )
        model = _fit_classifier(log_odds_df, "odds", config.regularization / 10, config)
        return (
            sum(
                float(coeff) * column
                for coeff, column in zip(model.coefficients.toArray(), log_odds)
            )
            + model.intercept
        )

    calibrated = for_each_view(lambda view: calibrate(col(f"{view}_odds")))
    calibrated["joint"] = calibrate(*calibrated.values())
    return examples.withColumns(
        {f"{view}_odds": log_odds for view, log_odds in calibrated.items()}
    )


def _generate_pseudo_labels(
    examples: DataFrame,
    train_df: DataFrame,
    teacher: LogisticRegressionModel,
    config: CoTrainingConfig,
) -> DataFrame:
    """Return the unlabeled rows that ``teacher`` predicts with high confidence, with ``label`` and ``weight`` set."""
    predictions_df = _with_log_odds(
        examples.filter("label is null and has_words"), teacher, "odds"
    )
    confident_df = predictions_df.filter(
        1 / (1 + exp(-F.abs("odds"))) >= config.confidence
    )
    confident_df = confident_df.withColumn("label", (col("odds") > 0).cast("int"))
    label_counts, pseudo_counts = (
        dict(df.groupBy("label").count().collect()) for df in (train_df, confident_df)
    )
    negative_weight, positive_weight = (
        min(
            config.pseudo_weight * label_counts[label] / pseudo_counts.get(label, 1),
            1.0,
        )
        for label in (0, 1)
    )
    return confident_df.withColumn(
        "weight", when(col("label") == 1, positive_weight).otherwise(negative_weight)
    )


def _fit_classifier(
    train_df: DataFrame, features_col: str, reg_param: float, config: CoTrainingConfig
) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        featuresCol=features_col,
        weightCol="weight",
        regParam=reg_param,
        maxIter=config.max_iterations,
        tol=1e-4,
    )
    return estimator.fit(train_df)


def _with_log_odds(
    df: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias(output_col)
    )


def _build_examples(
    docs: DataFrame, labels: DataFrame, pages: DataFrame | None
) -> DataFrame:
    """Build the content and metadata feature vectors for each row and join its ``label``."""
    metadata_cols = (
        corpus.column_or_null(docs, "source"),
        corpus.column_or_null(docs, "lang"),
        corpus.column_or_null(docs, "n_chars", "double"),
    )
    first_line = substring_index(corpus.valid_utf8_text(), "\n", 1)
    title_features = _title_shape_features(first_line).alias("title")
    text_df = docs.select(
        corpus.doc_id(),
        corpus.text_hash(),
        *metadata_cols,
        title_features,
        corpus.text_or_empty(),
    )
    schema = f"{text_df.drop('text').schema.toDDL()}, has_words boolean, n_lines long, content array<float>"
    df = text_df.mapInArrow(_extract_content_features, schema)

    if pages is None:
        df = df.withColumn("url", lit(None).cast("string"))
    else:
        page = F.min(
            struct("url", _title_shape_features(col("title")).alias("title"))
        ).alias("page")
        df = df.join(
            pages.filter("doc_id is not null").groupBy(corpus.doc_id()).agg(page),
            "doc_id",
            "left",
        )
        df = df.withColumns(
            {"url": col("page.url"), "title": coalesce("page.title", "title")}
        )
    log_chars = log1p(F.abs(nanvl("n_chars", lit(0.0))))
    metadata_features = {
        "source": col("source"),
        "lang": col("lang"),
        "log_chars": log_chars,
        "log_line_chars": log_chars - log("n_lines"),
        "host": lower(try_parse_url("url", lit("HOST"))),
        "secure": col("url").startswith("https:"),
        "has_query": col("url").contains("?"),
        **{
            f"title_{field}": col("title")[field]
            for field in df.schema["title"].dataType.names
        },
    }
    hasher = FeatureHasher(
        inputCols=list(metadata_features),
        outputCol="metadata",
        numFeatures=_METADATA_BUCKETS,
    )
    quality = col("quality").cast("double")
    majority_label = F.round(avg(quality)).cast("int").alias("label")
    resolved_labels = (
        labels.filter(quality.isin(0, 1)).groupBy(corpus.doc_id()).agg(majority_label)
    )
    label = when(col("has_words"), col("label")).alias("label")
    features_df = hasher.transform(df.withColumns(metadata_features)).join(
        resolved_labels, "doc_id", "left"
    )
    content = array_to_vector("content").alias("content")
    return features_df.select(
        "doc_id", "text_hash", "has_words", content, "metadata", label
    )


def _title_shape_features(title: Column) -> Column:
    def char_ratio(pattern: str) -> Column:
        return regexp_count(title, lit(pattern)) / (length(title) + 1)

    features = struct(
        log1p(length(title)).alias("log_chars"),
        char_ratio(r"\p{Lu}").alias("capitals"),
        char_ratio(r"[^\p{L}\p{N}\s.,]").alias("symbols"),
    )
    return when(title.isNotNull(), features)


def _extract_content_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``has_words``, ``n_lines`` and the ``content`` features.

    The features are the square roots of the relative frequencies of byte classes, word lengths and hashed words,
    and of the unique-word ratio.
    """
    for batch in slice_batches(batches):
        (text_bytes, text_offsets), words = flatten_bytes(batch["text"]), split_words(
            batch["text"]
        )
        hashes = words.hashes().view(np.int64)
        n_words = words.counts[:, None]
        byte_class_counts = _compute_row_histograms(
            _BYTE_TO_CLASS[text_bytes], np.diff(text_offsets), len(_BYTE_CLASSES) + 1
        )
        word_features = [
            _compute_row_histograms(
                np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
                words.counts,
                _WORD_LENGTH_BINS,
            ),
            _compute_row_histograms(
                hashes % _WORD_BUCKETS, words.counts, _WORD_BUCKETS
            ),
            np.diff(sorted_unique_per_row(hashes, words.bounds)[1])[:, None],
        ]
        n_bytes = np.diff(text_offsets)[:, None]
        features = np.sqrt(
            np.hstack(
                [
                    byte_class_counts / np.maximum(n_bytes, 1),
                    np.hstack(word_features) / np.maximum(n_words, 1),
                ]
            )
        )
        feature_cols = {
            "has_words": words.counts > 0,
            "n_lines": byte_class_counts[:, _BYTE_TO_CLASS[ord("\n")]] + 1,
            "content": to_list_array(
                features.astype(np.float32).ravel(),
                np.arange(len(features) + 1) * features.shape[1],
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "text"}
            | feature_cols
        )


def _compute_row_histograms(
    bin_indices: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(
        sizes_to_row_indices(sizes) * n_bins + bin_indices,
        minlength=len(sizes) * n_bins,
    ).reshape(-1, n_bins)
