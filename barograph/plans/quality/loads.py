"""Reconcile curated rows with their source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barograph.functions.columns import all_of, first_matching_label
from barograph.functions.keys import (
    parse_file_name_location,
    parse_file_name_capture_time,
)
from barograph.functions.utc import build_calendar_columns, utc_date
from barograph.operators.bloom import BloomFilter
from barograph.operators.flatten import parse_valid_documents, flatten_temperatures
from barograph.operators.grouping import repartition_by_keys
from barograph.schemas import CAPTURE_TIME, CELSIUS, LOCATION, SOURCE_FILE, VALID_TIME
from barograph.session import stage
from barograph.sources.dataset import read_table


def audit_loads(objects: DataFrame, curated: DataFrame) -> DataFrame:
    """Compare each schema-conforming file with its curated rows, value by value, and assign a status.

    The status is `exact` if they match, `incomplete` if rows are missing and the load can be
    resumed, or `outdated` if the table has rows that the file doesn't, which requires a reload.
    """
    required_columns = [SOURCE_FILE, LOCATION, CAPTURE_TIME, "time", "temperature_2m"]
    documents = stage(
        parse_valid_documents(objects).select(*required_columns), "documents"
    )
    file_names = documents.select(SOURCE_FILE)
    source_rows = flatten_temperatures(documents).withColumn("is_stored", F.lit(False))
    # Most raw files have expired, so a Bloom filter keeps their curated rows out of the shuffle.
    file_name_hash = F.xxhash64(SOURCE_FILE)
    candidate_rows = curated.filter(
        BloomFilter.of(file_names, file_name_hash).may_contain(file_name_hash)
    )
    stored_rows = candidate_rows.withColumn("is_stored", F.lit(True))
    all_rows = source_rows.unionByName(stored_rows).withColumn(
        "day", utc_date(VALID_TIME)
    )

    count_diff = F.col("stored") - F.col("delivered")
    file_stats = (
        repartition_by_keys(all_rows, [SOURCE_FILE, "day"])
        .groupBy(SOURCE_FILE, "day", VALID_TIME, CELSIUS)
        .agg(
            F.count_if(~F.col("is_stored")).alias("delivered"),
            F.count_if("is_stored").alias("stored"),
        )
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum(F.least("delivered", "stored")).alias("matching_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_rows"),
        )
        # Spark pushes this semi join down to the scan if `file_names` is small enough to broadcast.
        .join(file_names, SOURCE_FILE, "semi")
    )
    status_conditions = {
        "outdated": F.col("extra_rows") > 0,
        "incomplete": F.col("missing_rows") > 0,
    }
    audited = file_names.distinct().join(file_stats, SOURCE_FILE, "left").fillna(0)
    return audited.withColumn(
        "status", first_matching_label(status_conditions, "exact")
    )


def curated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a dataset's curated rows against its retained raw objects."""
    objects = read_table(spark, data_dir, "raw_objects")
    return audit_loads(objects, read_table(spark, data_dir, "curated_forecasts"))


def find_misfiled_rows(curated: DataFrame) -> DataFrame:
    """Find files with rows that a filter on location, capture time or date parts would miss.

    The load parses location and capture time from the object key's directories, and leaves them
    null if those are malformed. The file name also encodes both, so `named_location` and
    `named_capture` give the expected values.
    """
    calendar_columns = build_calendar_columns(VALID_TIME).items()
    has_correct_date = all_of(
        F.col(name).eqNullSafe(expected) for name, expected in calendar_columns
    )
    capture_stats = curated.groupBy(SOURCE_FILE, LOCATION, CAPTURE_TIME).agg(
        F.count("*").alias("size"),
        F.count_if(~has_correct_date).alias("wrong_date_rows"),
    )

    def count_mismatches(expected_col: str, actual_col: str) -> Column:
        is_mismatch = F.isnotnull(expected_col) & ~F.col(expected_col).eqNullSafe(
            F.col(actual_col)
        )
        return F.sum(F.when(is_mismatch, F.col("size")).otherwise(0))

    expected_columns = {
        "named_location": parse_file_name_location(SOURCE_FILE),
        "named_capture": parse_file_name_capture_time(SOURCE_FILE),
    }
    return (
        capture_stats.withColumns(expected_columns)
        .groupBy(SOURCE_FILE, *expected_columns)
        .agg(
            F.sum("size").alias("row_count"),
            count_mismatches("named_location", LOCATION).alias("wrong_location_rows"),
            count_mismatches("named_capture", CAPTURE_TIME).alias("wrong_capture_rows"),
            F.sum("wrong_date_rows").alias("wrong_date_rows"),
        )
        .filter("wrong_location_rows + wrong_capture_rows + wrong_date_rows > 0")
    )


def curated_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dataset's files whose curated rows have the wrong location, capture time or date."""
    return find_misfiled_rows(read_table(spark, data_dir, "curated_forecasts"))
