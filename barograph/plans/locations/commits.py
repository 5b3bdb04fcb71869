"""Apply insert batches to the config table sequentially, each one atomically."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.operators.constraints import with_identity
from barograph.operators.grouping import compute_fingerprint
from barograph.operators.joins import salted_join
from barograph.operators.numbering import running_total
from barograph.plans.locations.config import (
    row_level_violations,
    with_typed_coordinates,
)
from barograph.schemas import CONFIG_SCHEMA, LOCATION
from barograph.session import Scratch, stage
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore


def commit_batches(store: ForecastStore, submissions: DataFrame) -> DataFrame:
    """Insert batches in order of their first submission and report each batch's `outcome`.

    A batch is committed unless it is invalid, contains a duplicate name or uses an existing name.
    A rejected batch writes nothing, so it never blocks a later one. Outcomes are journaled before
    the single write, so rerunning with the same submissions yields the same table and report.
    """
    journal = store.journal(
        f"inserts-{compute_fingerprint(submissions, *submissions.columns)}"
    )
    if (report := journal.result()) is not None:
        return report
    submissions = journal.pin("submissions", submissions.distinct)
    outcomes = journal.pin(
        "outcomes", lambda: _resolve_batch_outcomes(submissions, store.config.read())
    )

    committed_ids = outcomes.filter("outcome = 'committed'").select("batch_id")
    accepted = salted_join(
        submissions, committed_ids, ["batch_id"], spread_by=["submission_id"]
    )
    existing = store.config.read()
    missing = with_typed_coordinates(accepted.join(existing, LOCATION, "anti"))
    new_rows = with_identity(
        missing, existing, ["submitted_at", "submission_id"], "submitted_at"
    )
    if not new_rows.isEmpty():
        store.config.append(new_rows.select(*CONFIG_SCHEMA))

    stored_submissions = accepted.join(store.config.read(), LOCATION, "semi")
    stored_counts = stored_submissions.groupBy("batch_id").agg(
        F.count("*").alias("stored_rows")
    )
    report = outcomes.join(stored_counts, "batch_id", "left").fillna({"stored_rows": 0})
    return journal.conclude(
        report.select("batch_id", "outcome", "submissions", "stored_rows", "table_rows")
    )


def _resolve_batch_outcomes(submissions: DataFrame, existing: DataFrame) -> DataFrame:
    name_stats = submissions.groupBy("batch_id", LOCATION).agg(
        F.count("*").alias("uses"),
        F.min("submitted_at").alias("began_at"),
        F.bool_or(F.size(row_level_violations()) > 0).alias("is_faulty"),
    )
    name_stats = stage(name_stats, "names")
    rejection_rules = {"invalid": F.bool_or("is_faulty"), "repeated": F.max("uses") > 1}
    batches = name_stats.groupBy("batch_id").agg(
        F.sum("uses").alias("submissions"),
        F.struct(F.min("began_at").alias("began_at"), "batch_id").alias("turn"),
        first_matching_label(rejection_rules, "taken").alias("outcome"),
    )
    batches = stage(batches, "batches")
    valid_batches = batches.filter("outcome = 'taken'").select("batch_id", "turn")
    candidates = salted_join(
        name_stats, valid_batches, ["batch_id"], spread_by=[LOCATION]
    ).select("turn", LOCATION)

    committable = _find_committable_batches(
        candidates, existing.select(LOCATION)
    ).withColumn("has_won", F.lit(True))
    outcomes = batches.join(committable, "turn", "left").withColumns(
        {
            "outcome": F.when(F.col("has_won"), "committed").otherwise(
                F.col("outcome")
            ),
            "added": F.when(F.col("has_won"), F.col("submissions")).otherwise(0),
        }
    )
    return running_total(outcomes, ["turn"], "added", "table_rows", existing.count())


def _find_committable_batches(
    candidates: DataFrame, taken_names: DataFrame
) -> DataFrame:
    """Return the `turn` (sort key) of each batch that has no name conflict when applied serially.

    Each iteration drops the batches that use a taken name, then accepts every batch that is the
    earliest for all of its names. The number of iterations depends on the longest conflict chain.
    """

    def join_on(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
        return salted_join(left, right, [key], how, spread_by=["turn", LOCATION])

    with Scratch(candidates.sparkSession, "inserts") as scratch:
        candidates = scratch.stage(candidates)
        accepted_dfs = [candidates.select("turn").limit(0)]
        while True:
            conflicting = (
                join_on(candidates, taken_names, LOCATION, "semi")
                .select("turn")
                .distinct()
            )
            candidates = scratch.stage(join_on(candidates, conflicting, "turn", "anti"))
            if candidates.isEmpty():
                return stage(reduce(DataFrame.union, accepted_dfs), "winners")
            earliest_per_name = candidates.groupBy(LOCATION).agg(
                F.min("turn").alias("first")
            )
            by_batch = join_on(
                candidates, earliest_per_name, LOCATION, "inner"
            ).groupBy("turn")
            flagged = by_batch.agg(
                F.every(F.col("turn") == F.col("first")).alias("leads")
            )
            accepted_dfs.append(scratch.stage(flagged.filter("leads").select("turn")))
            taken_names = join_on(candidates, accepted_dfs[-1], "turn", "semi").select(
                LOCATION
            )


def config_batch_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a dataset's submission batches in order and return the outcome of each."""
    store = ForecastStore.scratch(spark)
    store.config.append(read_table(spark, data_dir, "ingestion_config"))
    return commit_batches(store, read_table(spark, data_dir, "config_submissions"))
