"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from ledgerlake.operators import enrich
from ledgerlake.plans import analytics

from .conftest import duck_for, tables_dir

ENRICHED = f"WITH enriched AS ({enrich.ENRICHED_TRANSFERS_SQL})"


def _close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_transactions_approx(spark, folder):
    exact = {r[0]: r[1] for r in duck_for(tables_dir(folder)).execute(
        ENRICHED + " SELECT date_trunc('hour', block_timestamp), count(DISTINCT transaction_hash) "
                   "FROM enriched WHERE block_timestamp IS NOT NULL GROUP BY 1").fetchall()}
    rows = analytics.run_hourly_transactions_approx(spark, tables_dir(folder)).collect()
    assert len(rows) == len({r[0] for r in rows})
    for r in rows:
        truth = exact.get(r["block_timestamp"], 0)
        assert (r["transaction_count_estimate"] == 0) if truth == 0 else _close(r["transaction_count_estimate"], truth)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_addresses_approx(spark, folder):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_for(tables_dir(folder)).execute(
        "SELECT blockchain, CAST(block_timestamp AS DATE), count(DISTINCT a), count(DISTINCT rid) FROM ("
        " SELECT *, row_number() OVER () AS rid FROM transfers WHERE block_timestamp IS NOT NULL) t,"
        " LATERAL (SELECT unnest([t.from_address, t.to_address]) AS a) GROUP BY 1, 2").fetchall()}
    rows = analytics.run_daily_active_addresses_approx(spark, tables_dir(folder)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        addresses, transfers = exact[(r["blockchain"], r["day"])]
        assert r["transfer_count"] == transfers
        assert _close(r["active_addresses_estimate"], addresses)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_usd_percentiles(spark, folder):
    groups = {}
    for chain, token, day, usd in duck_for(tables_dir(folder)).execute(
            ENRICHED + " SELECT blockchain, token_address, CAST(block_timestamp AS DATE), amount_usd FROM enriched"
                       " WHERE amount_usd IS NOT NULL AND block_timestamp IS NOT NULL").fetchall():
        groups.setdefault((chain, token, day), []).append(usd)
    rows = analytics.run_daily_usd_percentiles(spark, tables_dir(folder)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r["blockchain"], r["token_address"], r["day"])])
        n = len(values)
        assert r["priced_count"] == n
        for p, col in [(0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            slack = 0 if n < 100 else 0.01 * n
            assert any(abs(k - target) <= slack for k in ranks), (col, n, target, ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_tokens(spark, folder):
    con = duck_for(tables_dir(folder))
    total = con.execute("SELECT count(*) FROM transfers").fetchone()[0]
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT blockchain, lower(token_address), count(*) FROM transfers GROUP BY 1, 2").fetchall()}
    rows = {(r["blockchain"], r["token_address"]): r for r in
            analytics.run_heavy_hitter_tokens(spark, tables_dir(folder)).collect()}
    for key, count in exact.items():
        if count >= 0.01 * total:
            assert key in rows
        if count < 0.009 * total:
            assert key not in rows
    for key, r in rows.items():
        assert abs(r["row_count_estimate"] - exact[key]) <= 0.001 * total
        assert r["share_estimate"] == pytest.approx(r["row_count_estimate"] / total)
