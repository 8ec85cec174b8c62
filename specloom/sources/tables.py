"""Input table readers. Each table is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from specloom.operators.frames import create_small_dataframe, ensure_min_partitions
from specloom.schema import INPUT_TABLE_SCHEMAS, to_ddl
from specloom.sources.files import exists, require_path


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema; fail if it is missing.

    ``spread`` repartitions a small table to use all cores.
    """
    df = spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
        require_path(spark, get_table_path(data_dir, name))
    )
    return ensure_min_partitions(df) if spread else df


def read_rows_and_hits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read ``model_rows`` and ``search_hits`` with enough partitions to filter the hits in parallel."""
    rows = read_table(spark, data_dir, "model_rows", spread=True)
    return rows, read_table(spark, data_dir, "search_hits", spread=True)


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate or tolerate schema drift."""
    return spark.read.parquet(require_path(spark, get_table_path(data_dir, name)))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing (e.g. the cache before the first run)."""
    if exists(spark, get_table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return create_small_dataframe(spark, [], to_ddl(INPUT_TABLE_SCHEMAS[name]))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    **optional_columns: str,
) -> DataFrame:
    """Stream a table with its declared schema plus ``optional_columns`` (name to type); fail if it is missing."""
    require_path(spark, get_table_path(data_dir, name))
    reader = spark.readStream.schema(
        to_ddl(INPUT_TABLE_SCHEMAS[name] | optional_columns)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
