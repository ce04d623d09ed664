"""Readers for the named jobs' input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.candle_table import open_candle_table
from tickloom.sources.keyed_table import is_keyed_table
from tickloom.sources.sample_table import open_sample_table

BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or directory, or a log or keyed table maintained by a service.

    A keyed candle table includes its partition columns so that range queries can prune by date.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = TABLE_SCHEMAS[name]
    if name == "stored_candles" and is_keyed_table(spark, path):
        return open_candle_table(spark, path).read().drop("log_offset")
    if name == "metric_samples" and is_keyed_table(spark, path):
        return open_sample_table(spark, path).read().select(*schema.names)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream a Parquet file or directory in unordered micro-batches sized to the cluster.

    With ``at_once``, all data is read in a single batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if not at_once:
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file stream source requires a directory unless the path is a glob pattern.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
