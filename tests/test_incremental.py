"""Upserts, refreshes and insert-only merges on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.quality import SchemaChangeError, require_same_schema, table_drift
from ledgerlake.plans import incremental
from ledgerlake.plans.incremental import catch_up_daily, finished_writes, refresh_enriched, upsert_table
from ledgerlake.schemas import ENRICHED, TRANSFER_VIEW_COLUMNS, TRANSFERS
from ledgerlake.session import fresh_dir
from ledgerlake.sources.sinks import read_partitioned, read_table_at, with_block_date

VIEW = TRANSFERS.__class__([TRANSFERS[c] for c in TRANSFER_VIEW_COLUMNS])
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _row(tx, idx, ts, amount=1.0, chain="ethereum", token="0xaa"):
    return (chain, ts, 100, "0xb", tx, idx, "0xf", "0xt", token, amount)


def test_upsert_moves_keys_and_clears_empty_dates(spark):
    path = fresh_dir(spark, "upsert-test")
    target = spark.createDataFrame([_row("a", 1, T0), _row("b", 1, T0 + dt.timedelta(days=1)),
                                    _row("c", 1, T0 + dt.timedelta(days=1))], VIEW)
    upsert_table(spark, path, target, VIEW)
    # "a" moves from day 1 to day 3, leaving day 1 empty; "b" is replaced in place; "d" is new.
    source = spark.createDataFrame([_row("a", 1, T0 + dt.timedelta(days=2), 5.0),
                                    _row("b", 1, T0 + dt.timedelta(days=1, hours=1), 7.0),
                                    _row("d", 1, T0 + dt.timedelta(days=1))], VIEW)
    summary = upsert_table(spark, path, source, VIEW)
    assert dt.date(2024, 3, 1) in summary["emptied"]
    got = {(r["transaction_hash"], r["raw_amount"], r["block_timestamp"])
           for r in read_table_at(spark, path, VIEW).collect()}
    assert got == {("a", 5.0, T0 + dt.timedelta(days=2)), ("b", 7.0, T0 + dt.timedelta(days=1, hours=1)),
                   ("c", 1.0, T0 + dt.timedelta(days=1)), ("d", 1.0, T0 + dt.timedelta(days=1))}
    assert read_partitioned(spark, path, VIEW).where(F.col("block_date") == dt.date(2024, 3, 1)).count() == 0
    # Rerunning the same source changes nothing.
    upsert_table(spark, path, source, VIEW)
    again = {(r["transaction_hash"], r["raw_amount"], r["block_timestamp"])
             for r in read_table_at(spark, path, VIEW).collect()}
    assert again == got


def test_upsert_refuses_changed_schema(spark):
    path = fresh_dir(spark, "upsert-schema")
    upsert_table(spark, path, spark.createDataFrame([_row("a", 1, T0)], VIEW), VIEW)
    changed = spark.createDataFrame([_row("b", 1, T0)], VIEW).withColumn("raw_amount", F.col("raw_amount").cast("string"))
    with pytest.raises(SchemaChangeError):
        upsert_table(spark, path, changed, VIEW)
    with pytest.raises(SchemaChangeError):
        require_same_schema(VIEW, spark.createDataFrame([_row("b", 1, T0)], VIEW).withColumn("x", F.lit(1)).schema)


def _tables(spark, rows):
    transfers = spark.createDataFrame(
        [(c, f, t, tok, amt, tx, i, ts, bn, bh) for (c, ts, bn, bh, tx, i, f, t, tok, amt) in rows], TRANSFERS)
    prices = spark.createDataFrame([("ethereum", "0xaa", T0.replace(minute=5), 2.0, T0)],
                                   "blockchain string, token_address string, timestamp timestamp_ntz, "
                                   "usd_price double, inserted_at timestamp_ntz")
    metadata = spark.createDataFrame([("a", "aa", "AA", "ethereum", "0xaa", 1, "p")],
                                     "id string, symbol string, name string, blockchain string, "
                                     "token_address string, decimals int, provider string")
    return transfers, prices, metadata


def test_refresh_full_then_incremental(spark):
    path = fresh_dir(spark, "refresh-test")
    rows = [_row("a", 1, T0, 10.0), _row("a", 1, T0 + dt.timedelta(hours=1), 11.0), _row("n", 1, None)]
    transfers, prices, metadata = _tables(spark, rows)
    assert refresh_enriched(spark, path, transfers, prices, metadata)["mode"] == "full"
    table = {r["transaction_hash"]: r for r in read_table_at(spark, path, ENRICHED).collect()}
    assert table["a"]["raw_amount"] == 10.0 and table["a"]["amount_usd"] == 10.0 * 2.0 / 10
    assert table["n"]["block_timestamp"] is None and table["n"]["amount"] is None
    # The mark is the target's greatest time, so the dropped later copy of "a"
    # lies after it and the next run takes it; a run after that changes nothing.
    assert refresh_enriched(spark, path, transfers, prices, metadata)["rows"] == 1
    assert refresh_enriched(spark, path, transfers, prices, metadata)["rows"] == 0
    # A later copy passes the mark and replaces the stored row, priced in its own hour.
    later = rows + [_row("a", 1, T0 + dt.timedelta(hours=3), 12.0), _row("z", 2, T0 + dt.timedelta(hours=3))]
    transfers, prices, metadata = _tables(spark, later)
    refresh_enriched(spark, path, transfers, prices, metadata)
    table = {r["transaction_hash"]: r for r in read_table_at(spark, path, ENRICHED).collect()}
    assert table["a"]["raw_amount"] == 12.0 and table["a"]["amount_usd"] is None
    assert set(table) == {"a", "n", "z"}


def test_daily_catch_up_resumes(spark):
    path = fresh_dir(spark, "catch-up-test")
    rows = [_row("a", 1, T0), _row("b", 1, T0 + dt.timedelta(days=1)), _row("c", 1, T0 + dt.timedelta(days=2))]
    transfers, prices, metadata = _tables(spark, rows)
    first = catch_up_daily(spark, path, transfers, prices, metadata, dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    assert [s["day"] for s in first] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    resumed = catch_up_daily(spark, path, transfers, prices, metadata, dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    assert [s["day"] for s in resumed] == [dt.date(2024, 3, 3)]
    assert {r["transaction_hash"] for r in read_table_at(spark, path, ENRICHED).collect()} == {"a", "b", "c"}


def test_daily_replay_matches_a_brute_force_replay(spark):
    """Thirty refreshes in Spark equal the same thirty runs replayed in DuckDB."""
    from ledgerlake.operators.enrich import DEDUPE_TRANSFERS_SQL, HOURLY_PRICE_SQL
    from ledgerlake.plans.valuation import run_daily_catch_up_refresh

    from .conftest import duck_for, same_rows, tables_dir

    folder = tables_dir("sf0.001")
    con = duck_for(folder)
    con.execute(f"CREATE TABLE quotes AS {HOURLY_PRICE_SQL}")
    con.execute("CREATE TABLE target AS SELECT *, 0.0::DOUBLE AS amount, 0.0::DOUBLE AS amount_usd FROM transfers LIMIT 0")
    day = dt.date(2024, 3, 1)
    while day <= dt.date(2024, 3, 30):
        upper = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        mark = con.execute("SELECT max(block_timestamp) FROM target").fetchone()[0]
        where = f"block_timestamp < TIMESTAMP '{upper}'" + (f" AND block_timestamp > TIMESTAMP '{mark}'" if mark else "")
        batch = DEDUPE_TRANSFERS_SQL.replace("FROM transfers", f"FROM (SELECT * FROM transfers WHERE {where})")
        con.execute(f"""CREATE OR REPLACE TABLE batch AS
            SELECT t.*, t.raw_amount / pow(10, q.decimals) AS amount,
                   t.raw_amount * q.usd_price / pow(10, q.decimals) AS amount_usd
            FROM ({batch}) t LEFT JOIN quotes q ON t.blockchain = q.blockchain
              AND t.token_address = q.token_address AND date_trunc('hour', t.block_timestamp) = q.hour""")
        con.execute("""DELETE FROM target WHERE (blockchain, transaction_hash, event_index) IN
                       (SELECT (blockchain, transaction_hash, event_index) FROM batch)""")
        con.execute("INSERT INTO target BY NAME SELECT * FROM batch")
        day += dt.timedelta(days=1)
    expected = con.execute("""SELECT blockchain, block_timestamp, block_number, block_hash, transaction_hash,
        event_index, from_address, to_address, token_address, raw_amount, amount, amount_usd FROM target""").fetchall()
    actual = [tuple(r) for r in run_daily_catch_up_refresh(spark, folder).collect()]
    ok, detail = same_rows(actual, expected)
    assert ok, detail


def _files(path, day):
    import glob
    import os
    return sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{path}/block_date={day}/*.parquet"))


def test_upsert_leaves_untouched_dates_alone(spark):
    path = fresh_dir(spark, "upsert-untouched")
    days = [T0 + dt.timedelta(days=i) for i in range(3)]
    upsert_table(spark, path, spark.createDataFrame([_row(f"k{i}", 1, d) for i, d in enumerate(days)], VIEW), VIEW)
    before = {d.date(): _files(path, d.date()) for d in days}
    upsert_table(spark, path, spark.createDataFrame([_row("k2", 1, days[2], 9.0)], VIEW), VIEW)
    assert _files(path, days[0].date()) == before[days[0].date()]
    assert _files(path, days[1].date()) == before[days[1].date()]
    assert _files(path, days[2].date()) != before[days[2].date()]
    got = {r["transaction_hash"]: r["raw_amount"] for r in read_table_at(spark, path, VIEW).collect()}
    assert got == {"k0": 1.0, "k1": 1.0, "k2": 9.0}


def test_full_build_replaces_the_table(spark):
    from ledgerlake.sources.sinks import write_full
    path = fresh_dir(spark, "full-build")
    write_full(spark.createDataFrame([_row("a", 1, T0), _row("b", 1, T0 + dt.timedelta(days=1))], VIEW), path)
    write_full(spark.createDataFrame([_row("c", 1, T0 + dt.timedelta(days=5))], VIEW), path)
    assert [r["transaction_hash"] for r in read_table_at(spark, path, VIEW).collect()] == ["c"]


def test_a_key_that_returns_after_weeks_is_stored_once(spark):
    path = fresh_dir(spark, "upsert-late")
    days = [T0 + dt.timedelta(days=i) for i in (0, 1, 20)]
    upsert_table(spark, path, spark.createDataFrame([_row("k0", 1, days[0]), _row("k1", 1, days[1])], VIEW), VIEW)
    upsert_table(spark, path, spark.createDataFrame([_row("k0", 1, days[2], 4.0)], VIEW), VIEW)
    got = sorted((r["transaction_hash"], r["raw_amount"]) for r in read_table_at(spark, path, VIEW).collect())
    assert got == [("k0", 4.0), ("k1", 1.0)]


def test_a_stopped_overwrite_is_finished_by_the_next_run(spark, monkeypatch):
    from ledgerlake.plans import incremental
    path = fresh_dir(spark, "upsert-stopped")
    days = [T0 + dt.timedelta(days=i) for i in range(4)]
    upsert_table(spark, path, spark.createDataFrame([_row("a", 1, days[0])], VIEW), VIEW)
    whole = incremental.overwrite_partitions

    def stops_after_newest_date(session, staged, target, schema, emptied, ts_col="block_timestamp"):
        newest = session.read.parquet(staged).where(F.col("block_date") == F.lit(days[2].date()))
        newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block_date").parquet(target)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "overwrite_partitions", stops_after_newest_date)
    batch = spark.createDataFrame([_row("b", 1, days[1]), _row("c", 1, days[2])], VIEW)
    with pytest.raises(RuntimeError):
        upsert_table(spark, path, batch, VIEW)
    monkeypatch.setattr(incremental, "overwrite_partitions", whole)
    upsert_table(spark, path, spark.createDataFrame([_row("d", 1, days[3])], VIEW), VIEW)
    assert sorted(r["transaction_hash"] for r in read_table_at(spark, path, VIEW).collect()) == ["a", "b", "c", "d"]
    assert not incremental.finish_overwrite(spark, path, VIEW, "block_timestamp")


def test_drift_names_missing_extra_and_changed_keys(spark):
    def table(*rows):
        return spark.createDataFrame([(*_row(tx, 1, ts), 1.0, usd) for tx, ts, usd in rows], ENRICHED)

    kept = table(("same", T0, None), ("gone", T0, 2.0), ("moved", T0, 3.0))
    rebuilt = table(("same", T0, None), ("new", None, 4.0), ("moved", T0, None))
    found = {r["transaction_hash"]: tuple(r)[3:] for r in table_drift(kept, rebuilt).collect()}
    assert found == {"gone": ("extra", T0, None, 2.0, None), "new": ("missing", None, None, None, 4.0),
                     "moved": ("changed", T0, T0, 3.0, None)}


def _stop_after(monkeypatch, name, day):
    """Make a write of the upsert module store only one date and then stop, as a lost driver would."""
    from ledgerlake.plans import incremental
    whole = getattr(incremental, name)

    def part(*args, **kwargs):
        if name == "write_full":
            rows, target = with_block_date(args[0]), args[1]
        else:
            rows, target = args[0].read.parquet(args[1]), args[2]
        (rows.where(F.col("block_date") == F.lit(day.date())).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("block_date").parquet(target))
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, name, part)
    return lambda: monkeypatch.setattr(incremental, name, whole)


def test_a_stopped_first_build_is_made_again(spark, monkeypatch):
    transfers, prices, metadata = _tables(spark, [_row(tx, 1, T0 + dt.timedelta(days=i)) for i, tx in enumerate("abc")])
    path = fresh_dir(spark, "first-build-stopped")
    repair = _stop_after(monkeypatch, "write_full", T0 + dt.timedelta(days=2))
    with pytest.raises(RuntimeError):
        refresh_enriched(spark, path, transfers, prices, metadata)
    repair()
    refresh_enriched(spark, path, transfers, prices, metadata)
    assert sorted(r["transaction_hash"] for r in read_table_at(spark, path, ENRICHED).collect()) == ["a", "b", "c"]
    assert refresh_enriched(spark, path, transfers, prices, metadata)["mode"] == "upsert"


def test_daily_runs_read_only_their_own_days(spark, monkeypatch):
    days = [T0 + dt.timedelta(days=i) for i in range(4)]
    transfers, prices, metadata = _tables(spark, [_row(str(i), 1, day) for i, day in enumerate(days)])
    read = []

    def refresh(session, path, seen, *args, **kwargs):
        read.append(seen.count())
        return refresh_enriched(session, path, seen, *args, **kwargs)

    monkeypatch.setattr(incremental, "refresh_enriched", refresh)
    path = fresh_dir(spark, "daily-reads")
    catch_up_daily(spark, path, transfers, prices, metadata, days[0].date(), days[-1].date())
    assert read == [1, 2, 2, 2]  # the day of the newest stored transfer and the run's own
    assert read_table_at(spark, path, ENRICHED).count() == 4


def test_upsert_stages_few_files_of_a_scattered_batch(spark):
    path = fresh_dir(spark, "upsert-files")
    rows = spark.createDataFrame([_row(str(i), 1, T0) for i in range(200)], VIEW)
    upsert_table(spark, path, rows, VIEW)
    upsert_table(spark, path, rows.repartition(50), VIEW)
    staged = next(w["staging"] for w in finished_writes(spark, path) if w["dates"])
    assert len(spark.read.parquet(f"{staged}/merged").inputFiles()) < 10


def test_upsert_stages_each_row_once(spark):
    path = fresh_dir(spark, "upsert-once")
    upsert_table(spark, path, spark.createDataFrame([_row("a", 1, T0), _row("b", 1, T0)], VIEW), VIEW)
    later = T0 + dt.timedelta(days=1)
    upsert_table(spark, path, spark.createDataFrame([_row("b", 1, later), _row("c", 1, later)], VIEW), VIEW)
    staged = next(w["staging"] for w in finished_writes(spark, path) if w["dates"])
    rows = spark.read.option("recursiveFileLookup", "true").schema(VIEW).parquet(staged)
    assert sorted(r["transaction_hash"] for r in rows.collect()) == ["a", "b", "c"]
    assert sorted(r["transaction_hash"] for r in read_table_at(spark, path, VIEW).collect()) == ["a", "b", "c"]


def test_upsert_sends_only_replaced_keys_to_the_stored_rows(spark, monkeypatch):
    path = fresh_dir(spark, "upsert-replaced")
    upsert_table(spark, path, spark.createDataFrame([_row("a", 1, T0), _row("b", 1, T0)], VIEW), VIEW)
    whole, sent = incremental.untouched_rows, []

    def untouched(stored, replaced, keys):
        sent.extend(r["transaction_hash"] for r in replaced.collect())
        return whole(stored, replaced, keys)

    monkeypatch.setattr(incremental, "untouched_rows", untouched)
    later = T0 + dt.timedelta(days=1)
    upsert_table(spark, path, spark.createDataFrame([_row(tx, 1, later, 2.0) for tx in "bcd"], VIEW), VIEW)
    assert sent == ["b"]
    got = sorted((r["transaction_hash"], r["raw_amount"]) for r in read_table_at(spark, path, VIEW).collect())
    assert got == [("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 2.0)]
