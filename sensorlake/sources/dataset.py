"""Readers for a data folder that stores each table as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.sizing import read_in_passes

TABLES = {
    "measurements": schemas.bronze(),
    "raw_files": schemas.RAW_FILES,
    "fetch_attempts": schemas.FETCH_ATTEMPTS,
    "cities": schemas.CITIES,
    "index_bands": schemas.INDEX_BANDS,
    "category_colours": schemas.CATEGORY_COLOURS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if name == "measurements":
        return read_in_passes(spark, TABLES[name], path)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read a city list from Parquet or, for easier editing, from a CSV file with a header."""
    reader = spark.read.schema(schemas.CITIES)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)
