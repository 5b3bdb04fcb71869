"""Pipeline steps that turn fetch responses into ingestion log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import first_matching_label
from barograph.functions.digest import VOLATILE_FIELD
from barograph.functions.documents import has_success_status, is_json_object
from barograph.functions.keys import (
    build_file_name,
    build_object_key,
    parse_file_name_location,
    parse_file_name_capture_time,
)
from barograph.operators.bloom import BloomFilter
from barograph.operators.captures import (
    select_captures,
    get_earliest_run_time,
    flag_duplicates,
    get_valid_documents,
    filter_recent_log_entries,
)
from barograph.operators.grouping import repartition_by_keys
from barograph.plans.ingestion.log import log_files
from barograph.schemas import LOCATION
from barograph.session import stage
from barograph.sources.dataset import read_table
from barograph.sources.store import ForecastStore

DOCUMENTS_PER_TASK = 5_000


def fetch_status_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response as `ok` or with the reason it is invalid."""
    failure_conditions = {
        "unanswered": F.isnull("http_status"),
        "http_error": ~has_success_status(),
        "not_json": ~is_json_object("body"),
    }
    responses = read_table(spark, data_dir, "fetch_responses")
    return responses.select(
        "response_id", first_matching_label(failure_conditions, "ok").alias("verdict")
    ).distinct()


def volatile_field_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation time dropped from each valid response and the remaining field names."""
    generation_time = F.get_json_object("body", f"$.{VOLATILE_FIELD}").try_cast(
        "double"
    )
    kept_fields = F.array_join(F.json_object_keys("payload"), ",")
    documents = get_valid_documents(read_table(spark, data_dir, "fetch_responses"))
    return documents.select(
        "response_id",
        generation_time.alias(VOLATILE_FIELD),
        kept_fields.alias("kept_fields"),
    ).distinct()


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical JSON of each valid response, as used for hashing and archiving."""
    responses = read_table(spark, data_dir, "fetch_responses")
    # Only rows that share an id can be duplicates, so the other payloads can skip the shuffle.
    duplicate_ids = stage(
        responses.groupBy("response_id").count().filter("count > 1"), "repeated"
    )
    id_hash = F.xxhash64("response_id")
    may_be_duplicate = BloomFilter.of(duplicate_ids, id_hash).may_contain(id_hash)
    duplicate_candidates = repartition_by_keys(
        responses.filter(may_be_duplicate), ["response_id"], DOCUMENTS_PER_TASK
    )

    def select_payloads(df: DataFrame) -> DataFrame:
        return get_valid_documents(df).select("response_id", "payload")

    return select_payloads(responses.filter(~may_be_duplicate)).union(
        select_payloads(duplicate_candidates).distinct()
    )


def capture_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capture file name for each response."""
    file_name = build_file_name(LOCATION, "requested_at").alias("file_name")
    return (
        read_table(spark, data_dir, "fetch_responses")
        .select("response_id", file_name)
        .distinct()
    )


def archive_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the object key under which each response would be archived."""
    object_key = build_object_key(LOCATION, "requested_at").alias("object_key")
    return (
        read_table(spark, data_dir, "fetch_responses")
        .select("response_id", object_key)
        .distinct()
    )


def file_name_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the location and capture time from each logged file name."""
    return read_table(spark, data_dir, "ingestion_log").select(
        "file_name",
        parse_file_name_location("file_name").alias(LOCATION),
        parse_file_name_capture_time("file_name").alias("captured_at"),
    )


def ledger_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entries within the deduplication window of the earliest recorded run."""
    earliest_run_time = get_earliest_run_time(
        read_table(spark, data_dir, "fetch_responses")
    )
    return filter_recent_log_entries(
        read_table(spark, data_dir, "ingestion_log"), earliest_run_time
    )


def new_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures each run would archive, checked against the stored log only."""
    captures = select_captures(
        get_valid_documents(read_table(spark, data_dir, "fetch_responses"))
    )
    flagged = flag_duplicates(captures, read_table(spark, data_dir, "ingestion_log"))
    return flagged.filter("is_new").select(*captures.columns)


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the log with the new payloads appended, each logged at its run time."""
    log = ForecastStore.scratch(spark).log
    log.append(read_table(spark, data_dir, "ingestion_log"))
    log_files(
        log, new_payloads(spark, data_dir).withColumnRenamed("run_at", "logged_at")
    )
    return log.read()
