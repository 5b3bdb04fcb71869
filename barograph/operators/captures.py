"""Convert responses into captures and deduplicate them.

A *capture* is the document fetched for one location in one minute. Deduplication uses only digests
and file names, so it never shuffles the payloads.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.functions.columns import ColumnOrName, evaluate_once
from barograph.functions.digest import canonical_text, digest_canonical_json
from barograph.functions.documents import has_success_status
from barograph.functions.keys import build_file_name, build_object_key
from barograph.functions.utc import (
    EPOCH,
    HOUR,
    MINUTE,
    elapsed_micros,
    truncate_time,
    from_micros,
    timestamp_literal,
    add_duration,
)
from barograph.operators.bloom import bloom_filter_join
from barograph.operators.grouping import get_min_timestamp, first_per_group
from barograph.operators.joins import salted_join
from barograph.schemas import LOCATION
from barograph.session import stage

# How long after a payload is accepted an identical one counts as a duplicate (inclusive).
DEDUP_WINDOW = 24 * HOUR

RUNS_PER_PASS = 1000

CAPTURE_COLUMNS = [
    "response_id",
    "run_at",
    LOCATION,
    "captured_at",
    "file_name",
    "file_digest",
]


def add_document_columns(responses_df: DataFrame) -> DataFrame:
    """Add `captured_at` and `file_name`, plus `payload` and `file_digest` for valid responses.

    The payload is the canonical text, so an archived file's plain SHA-256 equals its logged digest.
    """
    payload = canonical_text(F.when(has_success_status(), F.col("body")))
    return responses_df.withColumn("payload", evaluate_once(payload)).withColumns(
        {
            "captured_at": truncate_time(MINUTE, "requested_at"),
            "file_name": build_file_name(LOCATION, "requested_at"),
            "file_digest": digest_canonical_json("payload"),
        }
    )


def get_valid_documents(responses_df: DataFrame) -> DataFrame:
    """Apply `add_document_columns`, dropping failed responses and those without a valid payload."""
    return add_document_columns(responses_df.filter(has_success_status())).filter(
        F.isnotnull("payload")
    )


def select_documents_to_archive(responses_df: DataFrame) -> DataFrame:
    """Select the columns needed to archive the valid documents.

    Once the result is materialized, `row_id` distinguishes duplicate rows.
    """
    row_id = F.monotonically_increasing_id().alias("row_id")
    return get_valid_documents(responses_df).select(*CAPTURE_COLUMNS, row_id, "payload")


def select_captures(documents_df: DataFrame, per_run: bool = False) -> DataFrame:
    """Select the valid document with the lowest `response_id` for each location and minute."""
    keys = ["file_name", "run_at"] if per_run else ["file_name"]
    columns = [
        name for name in (*CAPTURE_COLUMNS, "row_id") if name in documents_df.columns
    ]
    return first_per_group(documents_df.select(*columns), keys, ["response_id"])


def build_archive_objects(documents_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Return the `object_key` and `payload` of each capture, joining on `row_id`.

    Both inputs must be materialized. A Bloom filter keeps almost all unmatched payloads out of the
    shuffle.
    """
    matched_df = bloom_filter_join(
        documents_df, F.col("row_id"), captures_df.select("row_id"), "semi"
    )
    return matched_df.select(
        build_object_key(LOCATION, "captured_at").alias("object_key"), "payload"
    )


def get_earliest_run_time(df: DataFrame) -> datetime:
    """Return the earliest `run_at` of the responses or captures, or the epoch if there are none."""
    return get_min_timestamp(df, "run_at") or EPOCH


def filter_recent_log_entries(
    log_df: DataFrame, now: datetime, window: int = DEDUP_WINDOW
) -> DataFrame:
    """Return the log entries created at or after `now` minus `window`. There is no upper bound."""
    return log_df.filter(
        F.col("meta_created_at") >= add_duration(timestamp_literal(now), -window)
    )


def _get_last_logged_times(
    log_df: DataFrame, first_run_at: datetime, window: int | None
) -> DataFrame:
    """Return each digest's latest log time, looking back at most `window` from `first_run_at`."""
    recent_df = (
        log_df
        if window is None
        else filter_recent_log_entries(log_df, first_run_at, window)
    )
    return recent_df.groupBy("file_digest").agg(
        F.max("meta_created_at").alias("last_logged")
    )


def _is_within_dedup_window(
    last_logged: ColumnOrName, run_at: ColumnOrName, window: int | None
) -> Column:
    if window is None:
        return F.isnotnull(last_logged)
    return F.coalesce(elapsed_micros(last_logged, run_at) <= window, F.lit(False))


def _deduplicate_within_runs(captures_df: DataFrame) -> DataFrame:
    return first_per_group(
        captures_df, ["file_digest", "run_at"], ["captured_at", "file_name"]
    )


def flag_duplicates(
    captures_df: DataFrame, log_df: DataFrame, window: int | None = DEDUP_WINDOW
) -> DataFrame:
    """Add `is_duplicate` and `is_new`, checking each run independently against the existing log.

    A capture is a duplicate if its digest was logged within the window for any location. It is new
    if it is not a duplicate and is the first in its run with that digest.
    """
    captures_df = stage(captures_df, "captures")
    last_logged_df = _get_last_logged_times(
        log_df, get_earliest_run_time(captures_df), window
    )
    flags_df = (
        _deduplicate_within_runs(captures_df)
        .join(last_logged_df, "file_digest", "left")
        .select(
            "file_digest",
            "run_at",
            F.col("file_name").alias("first_file"),
            _is_within_dedup_window("last_logged", "run_at", window).alias(
                "is_duplicate"
            ),
        )
    )
    flagged_df = salted_join(
        captures_df, flags_df, ["file_digest", "run_at"], spread_by=["file_name"]
    )
    is_new = ~F.col("is_duplicate") & (F.col("file_name") == F.col("first_file"))
    return flagged_df.select(
        *captures_df.columns, "is_duplicate", is_new.alias("is_new")
    )


def deduplicate_run(
    captures_df: DataFrame,
    log_df: DataFrame,
    run_at: datetime,
    window: int | None = DEDUP_WINDOW,
) -> DataFrame:
    """Deduplicate one run's captures against the log, keeping the first capture per digest.

    A capture is dropped if its file name is already logged, or if its digest was logged at or after
    `run_at` minus `window`. If `window` is None, every logged digest counts as a duplicate.
    """
    recent_df = (
        log_df if window is None else filter_recent_log_entries(log_df, run_at, window)
    )
    unlogged_df = captures_df.join(log_df.select("file_name"), "file_name", "anti")
    deduplicated_df = _deduplicate_within_runs(unlogged_df)
    return deduplicated_df.join(recent_df.select("file_digest"), "file_digest", "anti")


def deduplicate_captures(
    captures_df: DataFrame,
    log_df: DataFrame,
    window: int | None = DEDUP_WINDOW,
    runs_per_pass: int = RUNS_PER_PASS,
) -> DataFrame:
    """Deduplicate as if `deduplicate_run` were applied to each run in order and its output logged.

    Dropped duplicates do not extend the window. Each pass handles many runs and rescans
    `captures_df` and `log_df`, so both should be materialized.
    """
    run_micros = F.unix_micros("run_at")
    log_df = log_df.select("file_name", "file_digest", "meta_created_at")
    accepted_dfs = [captures_df.limit(0)]
    for first_run, last_run in _plan_passes(captures_df, runs_per_pass):
        if len(accepted_dfs) > 1:
            accepted_dfs[-1] = stage(accepted_dfs[-1], "accepted")
            log_df = log_df.union(
                accepted_dfs[-1].select("file_name", "file_digest", "run_at")
            )
        candidates_df = captures_df.filter(
            run_micros.between(first_run, last_run)
        ).join(log_df, "file_name", "anti")
        last_logged_df = _get_last_logged_times(log_df, from_micros(first_run), window)
        accepted_dfs.append(
            _deduplicate_across_runs(candidates_df, last_logged_df, window)
        )
    return reduce(DataFrame.unionByName, accepted_dfs)


def _plan_passes(captures_df: DataFrame, runs_per_pass: int) -> list[tuple[int, int]]:
    """Group runs into passes and return each pass's first and last run time in epoch microseconds.

    A delayed request can give two runs the same file name. The later run then depends on the
    earlier one in a way that digests alone don't reveal, so it starts a new pass.
    """
    run_micros = F.unix_micros("run_at")
    previous_run = F.lag(run_micros).over(
        Window.partitionBy("file_name").orderBy("run_at")
    )
    runs_df = captures_df.select(run_micros.alias("run"), previous_run.alias("earlier"))
    passes = []
    for current_run, conflicting_run in sorted(
        runs_df.groupBy("run").max("earlier").collect()
    ):
        if (
            not passes
            or len(passes[-1]) == runs_per_pass
            or conflicting_run in passes[-1]
        ):
            passes.append([])
        passes[-1].append(current_run)
    return [(runs[0], runs[-1]) for runs in passes]


def _deduplicate_across_runs(
    captures_df: DataFrame, last_logged_df: DataFrame, window: int | None
) -> DataFrame:
    """Apply the deduplication window to each digest's captures in run order.

    The aggregated array holds at most one capture per run in the pass, regardless of how many
    locations share the digest.
    """

    def append_if_new(acc: Column, capture: Column) -> Column:
        last_accepted_at = F.coalesce(
            F.try_element_at(acc, F.lit(-1)).run_at, "last_logged"
        )
        is_duplicate = _is_within_dedup_window(last_accepted_at, capture.run_at, window)
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, capture))

    capture = F.struct("run_at", *captures_df.drop("run_at", "file_digest").columns)
    accepted = F.aggregate("contenders", F.slice("contenders", 1, 0), append_if_new)
    return (
        _deduplicate_within_runs(captures_df)
        .groupBy("file_digest")
        .agg(F.sort_array(F.collect_list(capture)).alias("contenders"))
        .join(last_logged_df, "file_digest", "left")
        .select("file_digest", F.inline(accepted))
    )
