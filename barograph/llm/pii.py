"""Find personal data by gradient boosting over candidate spans.

Generators with high recall propose overlapping spans. Those in a format that validates itself are
always taken. The others are scored by boosted trees from their format and context, and taken if
they reach a threshold that was calibrated for their kind on held-out examples.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.corpus import row_key
from barograph.llm.pii_candidates import (
    VALIDATED_KINDS,
    AMBIGUOUS_KINDS,
    build_candidate_features,
    generate_candidates,
)
from barograph.llm.spans import SPANS_TYPE
from barograph.operators.bloom import bloom_filter_join
from barograph.session import Scratch, stage

MAX_TRAINING_CANDIDATES = 200_000
NUM_TREES = 12
TREE_DEPTH = 5
FALSE_NEGATIVE_COST = 3.0

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SpanModel:
    """A gradient-boosted tree classifier and the minimum PII score for each candidate kind."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def train_span_model(
    labeled_df: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> SpanModel:
    """Train a span classifier on `text` and its labeled PII `spans` (null means no PII).

    Two thirds of the texts form the training set, downsampled to about `max_candidates` candidates
    if needed. The rest calibrate the per-kind thresholds, with a false negative costing as much as
    `false_negative_cost` false positives. Ambiguous kinds absent from the held-out set are never
    accepted. Without training examples, the model accepts only the validated formats.
    """
    held_out = (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("held_out")
    candidates_df = generate_candidates(labeled_df.select(held_out, "spans", "text"))
    is_pii = F.exists(
        "spans",
        lambda span: (span["start"] == F.col("start")) & (span["end"] == F.col("end")),
    )
    label = F.coalesce(is_pii, F.lit(False)).cast("double").alias("label")
    with Scratch(labeled_df.sparkSession, "pii-examples") as scratch:
        examples_df = scratch.stage(
            _add_features(candidates_df).select("held_out", "kind", "features", label)
        )
        train_df = examples_df.filter("NOT held_out")
        train_count = train_df.count()
        if not train_count:
            return SpanModel(None, {})
        classifier = GBTClassifier(
            maxIter=NUM_TREES,
            maxDepth=TREE_DEPTH,
            stepSize=0.3,
            checkpointInterval=-1,
            seed=0,
        )
        model = classifier.fit(
            train_df.sample(min(max_candidates / train_count, 1.0), seed=0)
        )
        return SpanModel(
            model,
            _calibrate_thresholds(
                _score_candidates(examples_df.filter("held_out"), model),
                false_negative_cost,
            ),
        )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `spans`, the personal data in each text, by kind and then by start.

    A scored span that lies within another span is left out. A null or empty text has no spans.
    Repeated rows stay, and other columns are passed on. Only texts with spans are shuffled.
    """
    with Scratch(docs.sparkSession, "pii") as scratch:
        candidates_df = scratch.stage(
            generate_candidates(docs.select(row_key().alias("key"), "text"))
        )
        is_validated = F.col("kind").isin(*VALIDATED_KINDS)
        accepted_df = candidates_df.filter(is_validated)
        if model.thresholds:
            thresholds = F.create_map(*map(F.lit, chain(*model.thresholds.items())))
            scored_df = _score_candidates(_add_features(candidates_df), model.trees)
            positive_df = scored_df.filter(
                F.col("score") >= F.try_element_at(thresholds, F.col("kind"))
            )
            accepted_df = accepted_df.union(positive_df.select(accepted_df.columns))

        kind_rank = F.array_position(
            F.lit([*VALIDATED_KINDS, *AMBIGUOUS_KINDS]), F.col("kind")
        )
        span_window = Window.partitionBy("key").orderBy(
            "start", F.desc("end"), kind_rank
        )
        max_prev_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        accepted_df = (
            accepted_df.select("key", "kind", "start", "end")
            .distinct()
            .withColumn("reach", max_prev_end)
        )
        outermost_df = accepted_df.filter(
            is_validated | F.isnull("reach") | (F.col("end") > F.col("reach"))
        )
        ranked_span = F.struct(
            kind_rank, F.struct("kind", "start", "end").alias("span")
        )
        spans = F.sort_array(F.collect_list(ranked_span))["span"].alias("spans")
        spans_df = stage(outermost_df.groupBy("key").agg(spans), "pii-spans")

    joined_df = bloom_filter_join(docs, row_key(), spans_df, "left")
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def _add_features(candidates_df: DataFrame) -> DataFrame:
    ambiguous_df = candidates_df.filter(F.col("kind").isin(*AMBIGUOUS_KINDS))
    return ambiguous_df.withColumn(
        "features", array_to_vector(build_candidate_features())
    )


def _score_candidates(
    features_df: DataFrame, model: GBTClassificationModel
) -> DataFrame:
    return model.transform(features_df).withColumn(
        "score", vector_to_array("probability")[1]
    )


def _calibrate_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold for each kind, breaking ties by distance to 0.5."""
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored_df.groupBy("kind", "label", score_bin)
        .agg(F.count("*").alias("cases"))
        .collect()
    )

    def compute_cost(kind: str, threshold: int) -> tuple[float, int]:
        misclassified = [
            r for r in histogram if r.kind == kind and (r.step >= threshold) != r.label
        ]
        weighted_errors = sum(
            row.cases * (false_negative_cost if row.label else 1)
            for row in misclassified
        )
        return weighted_errors, abs(2 * threshold - _THRESHOLD_STEPS)

    return {
        kind: min(
            range(1, _THRESHOLD_STEPS + 2),
            key=lambda threshold: compute_cost(kind, threshold),
        )
        / _THRESHOLD_STEPS
        for kind in sorted({row.kind for row in histogram})
    }
