"""Reading the base tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader conforms the columns to the declared schema (names, order and
types), so later stages never depend on how a writer typed a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.session import configure


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one base table, conformed to its declared schema."""
    configure(spark)
    return conform(spark.read.parquet(table_path(tables_dir, name)), schemas.BASE_TABLES[name])


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> None:
    """Publish base tables as temporary views for SQL users."""
    for name in names or list(schemas.BASE_TABLES):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def seed_asset_metadata(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Literal dimension rows (id, symbol, name, blockchain, token_address, decimals, provider)."""
    return spark.createDataFrame(rows, schemas.ASSET_METADATA)
