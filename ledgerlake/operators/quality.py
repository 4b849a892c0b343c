"""Data-quality checks.  Each returns what breaks a rule, so zero is a pass.

Parquet tables enforce neither NOT NULL nor primary keys, so these checks are
how the declared rules of the base tables and the enriched model are held.
All counts are single aggregations with map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import DECLARED_RULES, ENRICHED, TRANSFER_KEY


class SchemaChangeError(ValueError):
    """An incremental write would change the target's column names or types."""


def null_violations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column, computed in one pass."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count")


def duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with their row count."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def _rows_sharing_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    shared = duplicate_keys(complete, key)
    return shared.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations"))


def constraint_violations(tables: Mapping[str, DataFrame],
                          rules: Mapping[str, tuple[list[str], list[str]]] = DECLARED_RULES) -> DataFrame:
    """One row per declared rule: (table_name, rule, violations).

    ``not_null:<column>`` counts rows with NULL there; ``primary_key`` counts
    rows whose complete key value is shared with another row.
    """
    parts = []
    for table, (not_null, key) in rules.items():
        df = tables[table]
        nulls = (null_violations(df, not_null)
                 .select(F.lit(table).alias("table_name"),
                         F.concat(F.lit("not_null:"), F.col("column_name")).alias("rule"),
                         F.col("null_count").alias("violations")))
        pk = _rows_sharing_key(df, key).select(F.lit(table).alias("table_name"),
                                               F.lit("primary_key").alias("rule"), "violations")
        parts += [nulls, pk]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enriched_quality_tests(enriched: DataFrame) -> DataFrame:
    """The enriched table's declared tests: three not-null columns and a unique key."""
    nulls = (null_violations(enriched, TRANSFER_KEY)
             .select(F.concat(F.lit("not_null_"), F.col("column_name")).alias("test_name"),
                     F.col("null_count").alias("failures")))
    unique = (duplicate_keys(enriched, TRANSFER_KEY)
              .agg(F.count(F.lit(1)).alias("failures"))
              .select(F.lit("unique_" + "_".join(TRANSFER_KEY)).alias("test_name"), "failures"))
    return nulls.unionByName(unique)


def assert_quality(enriched: DataFrame) -> None:
    """Raise when any of the enriched table's tests fails."""
    failed = [r for r in enriched_quality_tests(enriched).collect() if r["failures"]]
    if failed:
        raise AssertionError(f"enriched table tests failed: {failed}")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys on which two enriched tables disagree, with both times and USD values.

    ``status`` is 'missing' (only in ``rebuilt``), 'extra' (only in ``kept``) or 'changed'
    (another column differs; NULL equals NULL).  Both tables hold one row per key.
    """
    values = [c for c in ENRICHED.fieldNames() if c not in TRANSFER_KEY]
    old, new = (df.select(*TRANSFER_KEY, F.struct(*values).alias(side))
                for df, side in ((kept, "kept"), (rebuilt, "rebuilt")))
    status = (F.when(F.col("kept").isNull(), "missing").when(F.col("rebuilt").isNull(), "extra")
              .when(~F.col("kept").eqNullSafe(F.col("rebuilt")), "changed"))
    return (old.join(new, TRANSFER_KEY, "full").withColumn("status", status).where(F.col("status").isNotNull())
            .select(*TRANSFER_KEY, "status", F.col("kept.block_timestamp").alias("kept_timestamp"),
                    F.col("rebuilt.block_timestamp").alias("rebuilt_timestamp"),
                    F.col("kept.amount_usd").alias("kept_usd"), F.col("rebuilt.amount_usd").alias("rebuilt_usd")))


def require_same_schema(target: T.StructType, batch: T.StructType) -> None:
    """Refuse a write whose column names, order or types differ (nullability ignored)."""
    if _shape(target) != _shape(batch):
        raise SchemaChangeError(f"schema change: target {_shape(target)} vs batch {_shape(batch)}")


NULL_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'blockchain' AS column_name, count(*) FILTER (WHERE blockchain IS NULL) AS null_count FROM transfers
  UNION ALL SELECT 'from_address', count(*) FILTER (WHERE from_address IS NULL) FROM transfers
  UNION ALL SELECT 'to_address', count(*) FILTER (WHERE to_address IS NULL) FROM transfers
  UNION ALL SELECT 'token_address', count(*) FILTER (WHERE token_address IS NULL) FROM transfers
  UNION ALL SELECT 'raw_amount', count(*) FILTER (WHERE raw_amount IS NULL) FROM transfers
  UNION ALL SELECT 'transaction_hash', count(*) FILTER (WHERE transaction_hash IS NULL) FROM transfers
  UNION ALL SELECT 'event_index', count(*) FILTER (WHERE event_index IS NULL) FROM transfers
  UNION ALL SELECT 'block_timestamp', count(*) FILTER (WHERE block_timestamp IS NULL) FROM transfers
  UNION ALL SELECT 'block_number', count(*) FILTER (WHERE block_number IS NULL) FROM transfers
  UNION ALL SELECT 'block_hash', count(*) FILTER (WHERE block_hash IS NULL) FROM transfers
)
"""

DUPLICATE_KEYS_SQL = """
SELECT blockchain, transaction_hash, event_index, count(*) AS row_count
FROM transfers GROUP BY blockchain, transaction_hash, event_index HAVING count(*) > 1
"""


def _pk_sql(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (f"SELECT '{table}' AS table_name, 'primary_key' AS rule, "
            f"coalesce(sum(n), 0)::BIGINT AS violations FROM (SELECT count(*) AS n FROM {table} "
            f"WHERE {nonnull} GROUP BY {cols} HAVING count(*) > 1)")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, "
     f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}"
     for t, (nn, _) in DECLARED_RULES.items() for c in nn]
    + [_pk_sql(t, key) for t, (_, key) in DECLARED_RULES.items()]
)
