"""Read a dataset: a directory with one Parquet table, `<name>.parquet`, per store component."""

from pyspark.sql import DataFrame, SparkSession

from barograph import schemas

TABLE_SCHEMAS = {
    "ingestion_config": schemas.CONFIG_SCHEMA,
    "config_submissions": schemas.SUBMISSIONS_SCHEMA,
    "fetch_responses": schemas.RESPONSES_SCHEMA,
    "ingestion_log": schemas.LOG_SCHEMA,
    "raw_objects": schemas.RAW_OBJECTS_SCHEMA,
    "load_manifests": schemas.MANIFESTS_SCHEMA,
    "curated_forecasts": schemas.CURATED_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
