"""How far the sources of a language stray from it and from each other, by the terms they use.

Terms that at least ``least_docs`` documents of a language hold are kept. Each group (a source
of a language) gives a kept term a share in billionths, smoothed so that no share is zero; two
groups differ by the sum of the differences of their shares. All arithmetic is on integers.

The terms that a group overuses most are found without sorting its vocabulary: terms with equal
counts in the group and in the language have equal shares, so the shares are worked out once
for each such cell, the cells are ranked by value with the number of terms they hold, and only
the terms of the cells on top are put in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.terms import LETTERS, terms_of
from ledgerlake.session import fresh_dir

HELD_TERMS = 400_000
SHARES_AT_ONCE = 250_000
GROUP = ["lang", "source"]


def _stored(rows: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of lang, source, term: n (occurrences) and docs (documents); several rows a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, holders) in found.items():
                terms = pa.array(list(times), pa.binary()).cast(pa.string())
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()), "term": terms,
                    "n": pa.array(list(times.values()), pa.int64()), "docs": pa.array([holders[t] for t in times], pa.int64())})
            found.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                times, holders = found.setdefault((lang, source), (Counter(), Counter()))
                held -= len(times)
                words = terms_of(text.as_py(), LETTERS)
                times.update(words)
                holders.update(set(words))
                held += len(times)
                if held > HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exact beyond 64 bits."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10)) * CAST({count} + 5 AS DECIMAL(20))) div CAST({total} + 5 * {terms} AS DECIMAL(20))")


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Columns lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language by their distance, all of them; part
    ``term`` ranks the terms that the source uses more than its language does, ``top_terms`` at
    most. Ties go by item in UTF-8 order. Null texts, languages and sources count as empty
    strings. A group without terms still takes part; a language without kept terms has
    distances of 0 and no terms.
    """
    names = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source")))
    rows = docs.select(*names, F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    # Dealt by language and term, the counts of a term meet once for its sources and its language.
    counts = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = (counts.withColumn("lang_n", F.sum("n").over(of_term)).withColumn("lang_docs", F.sum("docs").over(of_term))
            .filter(F.col("lang_docs") >= least_docs).select(*GROUP, "term", "n", "lang_n"))
    kept = _stored(kept, "kept-terms")
    languages = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    groups = (rows.select(*GROUP).distinct().join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
              .join(languages, "lang", "left").na.fill(0))
    groups = _stored(groups, "term-totals")
    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (_distances(kept, groups).withColumn("rank", F.row_number().over(ranked))
            .unionByName(_overused(kept, groups, top_terms).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms))
            .select(*GROUP, "part", "item", "value", "rank"))


def _overused(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms of the cells that hold each group's ``top`` most overused terms, and their values."""
    cells = kept.groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("held")).join(groups, GROUP)
    cells = cells.withColumn("value", share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).filter("value > 0")
    values = cells.groupBy(*GROUP, "value").agg(F.sum("held").alias("held"))
    better = F.sum("held").over(Window.partitionBy(*GROUP).orderBy(F.desc("value"))) - F.col("held")
    border = values.withColumn("better", better).filter(F.col("better") < top).groupBy(*GROUP).agg(F.min("value").alias("border"))
    chosen = cells.join(border, GROUP).filter("value >= border").select(*GROUP, "n", "lang_n", "value")
    return kept.join(chosen, [*GROUP, "n", "lang_n"]).select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")


def _distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, summed over slices of its terms.

    A slice holds the shares of its terms in all sources as one matrix; sources that lack a
    term have the share of a count of 0.
    """
    size = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("shares")).agg(F.max("shares")).first()[0] or 0
    slices = size // SHARES_AT_ONCE + 1
    none = F.when(F.col("terms") > 0, share("0", "total", "greatest(terms, 1)")).otherwise(F.lit(0).cast("long"))
    every = groups.select(*GROUP, F.lit(None).cast("string").alias("term"), none.alias("share"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    held = kept.join(groups, GROUP).select(
        *GROUP, "term", share("n", "total", "terms").alias("share"), F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"))

    def measure(key: tuple, table: pa.Table) -> pa.Table:
        empty = np.asarray(pc.is_null(table["term"]).combine_chunks())
        shares = table["share"].to_numpy()
        source = table["source"].combine_chunks().dictionary_encode()
        at, names = np.asarray(source.indices), source.dictionary
        terms = table["term"].combine_chunks().drop_null().dictionary_encode()
        matrix = np.zeros((len(names), len(terms.dictionary)), np.int64)
        matrix[at[empty]] = shares[empty][:, None]
        matrix[at[~empty], np.asarray(terms.indices)] = shares[~empty]
        apart = np.array([np.abs(matrix - row).sum(axis=1) for row in matrix])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)),
                         "item": names.take(pa.array(other)), "value": apart[one, other]})

    parts = held.unionByName(every).groupBy("lang", "slice").applyInArrow(measure, "lang string, source string, item string, value long")
    return parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")).select(*GROUP, F.lit("pair").alias("part"), "item", "value")
