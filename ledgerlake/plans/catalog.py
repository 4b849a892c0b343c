"""Declaring the base tables in the session catalog and loading the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.quality import duplicate_keys
from ledgerlake.schemas import ASSET_KEY, ASSET_METADATA, PRICES, TRANSFERS
from ledgerlake.session import fresh_dir


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     + ("" if f.nullable else " NOT NULL") for f in schema.fields)


def create_tables(spark: SparkSession, database: str = "ledger_raw", replace: bool = False) -> None:
    """Create the namespace and the transfers, prices and metadata tables if absent.

    NOT NULL is declared; Parquet tables accept it but do not enforce it, and
    they refuse primary keys, so the quality checks hold those rules.
    """
    if not spark.catalog.databaseExists(database):
        # A new namespace gets its own folder, so files left by an earlier
        # session's catalog never collide with the tables created here.
        spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_dir(spark, database)}.db'")
    for name, schema, partitioned in [("transfers", TRANSFERS, True), ("prices", PRICES, False),
                                      ("asset_metadata", ASSET_METADATA, False)]:
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        cols = _ddl(schema)
        part = ", block_date date" if partitioned else ""
        clause = " PARTITIONED BY (block_date)" if partitioned else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}{part}) USING parquet{clause}")


def load_dimension(spark: SparkSession, database: str, seed: DataFrame) -> DataFrame:
    """Replace the metadata dimension with the seed rows; return seed rows breaking its key."""
    seed.select(*ASSET_METADATA.fieldNames()).write.mode("overwrite").insertInto(
        f"{database}.asset_metadata", overwrite=True)
    return duplicate_keys(seed, ASSET_KEY).select(*ASSET_KEY, F.col("row_count"))
