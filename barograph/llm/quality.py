"""Quality rules whose cutoffs come with a guarantee, in built-in functions only.

A third of the labelled texts proposes a cutoff for each signal. Scaling all cutoffs together gives
a chain of ever stricter rule sets, which the other texts put to an exact binomial test in each
stratum (Angelopoulos et al., "Learn then Test", 2021). The chain is tested in its fixed order and
the strata share the error level by Bonferroni's rule. So with the stated confidence, no stratum's
cutoffs reject more than the stated share of the good texts that pass the base rules.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.llm.corpus import text_or_empty
from barograph.llm.quality_signals import compute_quality_signals
from barograph.operators.joins import salted_join
from barograph.session import Scratch, stage

MAX_FALSE_REJECTION_RATE = 0.05
CONFIDENCE = 0.95
# The factors by which the proposed cutoffs are scaled, from lenient to strict.
CUTOFF_SCALES = (3.0, 2.0, 1.5, 1.25, 1.1, 1.0, 0.9)

_CUTOFF_STEPS = 200
_TERMS_PER_BLOCK = 4096


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = MAX_FALSE_REJECTION_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Per row: `doc_id`, its `stratum`, the columns of `measure_quality`, and whether it is `kept`.

    `labels` has `doc_id` and `quality`, 1 for good. Null is a stratum like any other. One with too
    few labels to prove anything gets no cutoffs, so only the base rules reject there. A signal
    that equals its cutoff passes. Repeated rows stay, and other columns are ignored.
    """
    stratum = F.to_json(F.struct(*strata)) if strata else F.lit("{}")
    identity = [
        "doc_id",
        stratum.alias("stratum"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]
    measured = stage(compute_quality_signals(docs, *identity), "quality-signals")
    chosen = calibrate_cutoffs(measured, labels, max_false_rejection, confidence)
    cutoffs = chosen.select("stratum", "cutoffs")
    judged = salted_join(
        measured, cutoffs, ["stratum"], "left", spread_by=["doc_id", "text_hash"]
    )
    kept = ~F.col("base_failed") & ~_is_rejected(F.col("cutoffs"))
    return judged.select(*measured.drop("text_hash").columns, kept.alias("kept"))


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Per stratum that allows any: the proven `cutoffs` with the fewest errors, and the evidence.

    `measured` is `measure_quality` with `doc_id`, `stratum` and `text_hash`. Copies of a text count
    once, since they are no independent evidence. Null labels are ignored, and of conflicting ones
    the good one holds.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The share and the confidence must lie strictly between 0 and 1."
        )
    verdicts = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    verdicts = verdicts.agg(F.bool_or(F.col("quality") == 1).alias("is_good"))
    cases = measured.filter(~F.col("base_failed")).join(verdicts, "doc_id")
    cases = cases.groupBy("stratum", "text_hash", "signals").agg(
        F.max("is_good").alias("is_good")
    )

    with Scratch(measured.sparkSession, "quality") as scratch:
        cases = scratch.stage(cases)
        proposes = F.pmod("text_hash", F.lit(3)) == 0
        proposed = _propose_cutoffs(cases.filter(proposes))
        cutoffs = F.transform(
            F.lit(proposed).cast("array<double>"), lambda c: c * F.col("scale")
        )
        trials = cases.filter(~proposes).withColumn(
            "scale", F.explode(F.lit(list(CUTOFF_SCALES)))
        )
        is_good = F.col("is_good")
        is_rejected = _is_rejected(cutoffs)
        outcomes = scratch.stage(
            trials.groupBy("stratum", "scale").agg(
                F.count_if(is_good).alias("n_good"),
                F.count_if(is_good & is_rejected).alias("n_good_rejected"),
                F.count_if(~is_good & ~is_rejected).alias("n_bad_kept"),
            )
        )
        level = (1 - confidence) / max(outcomes.count() // len(CUTOFF_SCALES), 1)
        p_value = binomial_cdf(
            F.col("n_good_rejected"), F.col("n_good"), max_false_rejection
        )
        # Stricter cutoffs never have a lower p-value, so this is the test in fixed order.
        proven = outcomes.withColumn("p_value", p_value).filter(
            F.col("p_value") <= level
        )
        evidence = F.struct(cutoffs.alias("cutoffs"), *proven.drop("stratum").columns)
        errors = F.col("n_good_rejected") + F.col("n_bad_kept")
        best = F.min_by(evidence, F.struct(errors, F.abs(F.log("scale")))).alias("best")
        return stage(
            proven.groupBy("stratum").agg(best).select("stratum", "best.*"), "cutoffs"
        )


def _is_rejected(cutoffs: Column) -> Column:
    exceeded = F.zip_with("signals", cutoffs, lambda signal, cutoff: signal > cutoff)
    return F.coalesce(F.array_contains(exceeded, True), F.lit(False))


def _propose_cutoffs(cases: DataFrame) -> list[float | None]:
    """For each signal, the middle of the steps at which it alone gains most; None if it can't gain.

    A good text rejected weighs as much as four bad ones caught, since the rules' errors add up.
    """
    values = cases.select("is_good", F.posexplode("signals").alias("signal", "value"))
    steps = values.groupBy(
        "signal", F.ceil(F.col("value") * _CUTOFF_STEPS).alias("step")
    )
    steps = steps.agg(F.sum(F.when(F.col("is_good"), -4).otherwise(1)).alias("gain"))
    downwards = Window.partitionBy("signal").orderBy(F.desc("step"))
    midway = (F.col("step") - 1 + F.lead("step", default=0).over(downwards)) / (
        2 * _CUTOFF_STEPS
    )
    options = steps.withColumns(
        {"cutoff": midway, "gain": F.sum("gain").over(downwards)}
    )
    useful = options.filter("gain > 0 AND cutoff >= 0").groupBy("signal")
    best = dict(useful.agg(F.max_by("cutoff", F.struct("gain", "cutoff"))).collect())
    return [best.get(signal) for signal in range(max(best, default=0) + 1)]


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact chance of at most so many successes, summed in logarithms and in bounded blocks."""

    def add_term(state: Column, k: Column) -> Column:
        term = (
            state["term"]
            + F.log((trials - k + 1) / k)
            + math.log(chance / (1 - chance))
        )
        total = F.greatest(term, state["total"]) + F.log1p(
            F.exp(-F.abs(term - state["total"]))
        )
        return F.when(k == 0, state).otherwise(
            F.struct(term.alias("term"), total.alias("total"))
        )

    def add_block(state: Column, first: Column) -> Column:
        last = F.least(first + _TERMS_PER_BLOCK - 1, successes)
        return F.aggregate(F.sequence(first, last), state, add_term)

    none = trials * math.log1p(-chance)
    blocks = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_BLOCK))
    start = F.struct(none.alias("term"), none.alias("total"))
    return F.exp(F.aggregate(blocks, start, add_block)["total"])
