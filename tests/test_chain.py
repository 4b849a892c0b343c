"""Settling, repairing and tracing transfers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlake.operators.settlement import complete_stream, settle
from ledgerlake.operators.tracing import busiest_senders, timed_moves, trace_funds
from ledgerlake.schemas import BLOCKS, TRANSFERS, ZERO_ADDRESS

T0 = dt.datetime(2024, 3, 1)


def transfer(tx="t", frm="a", to="b", seconds=0, number=1, block_hash="h", index=0, chain="c"):
    time = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (chain, frm, to, "token", 1.0, tx, index, time, number, block_hash)


def brute_trace(moves, start):
    """Earliest arrivals by relaxing every move until nothing falls."""
    reached = {start: dt.datetime.min}
    while True:
        before = dict(reached)
        for frm, to, time in moves:
            if frm in reached and (frm == start or reached[frm] <= time) and time < reached.get(to, dt.datetime.max):
                reached[to] = time
        if reached == before:
            return {k: t for k, t in reached.items() if k != start}


def test_trace_matches_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for chain in ("c", "d"):
        names = [f"{chain}{i}" for i in range(60)]
        rows += [transfer(str(i), rng.choice(names), rng.choice(names), rng.randrange(40), chain=chain) for i in range(150)]
        # Made-up hops within one second, listed against their order, and a sender that is the busiest by far.
        rows += [transfer(f"h{i}", f"{chain}h{i}", f"{chain}h{i + 1}", 20, chain=chain) for i in reversed(range(12))]
        rows += [transfer(f"s{i}", f"{chain}0", rng.choice([f"{chain}h0", f"{chain}1", f"{chain}2"]), rng.randrange(5, 20), chain=chain) for i in range(30)]
        rows += [transfer("m", ZERO_ADDRESS, f"{chain}3", 0, chain=chain), transfer("n", f"{chain}0", None, 1, chain=chain),
                 transfer("o", f"{chain}0", f"{chain}4", None, chain=chain)]
    moves = timed_moves(spark.createDataFrame(rows, TRANSFERS))
    flagged = busiest_senders(moves)
    assert {tuple(r) for r in flagged.collect()} == {("c", "c0"), ("d", "d0")}
    got = {(r["blockchain"], r["address"]): (r["reached_at"], r["direct"]) for r in trace_funds(moves, flagged).collect()}
    expected = {}
    for chain in ("c", "d"):
        own = [(r[1], r[2], r[7]) for r in rows if r[0] == chain and r[7] and r[2] and r[1] != ZERO_ADDRESS]
        straight = {to for frm, to, _ in own if frm == f"{chain}0"}
        expected |= {(chain, k): (t, k in straight) for k, t in brute_trace(own, f"{chain}0").items()}
    assert got == expected and ("c", "ch12") in got


def test_settling_takes_true_times_and_sets_replaced_blocks_aside(spark):
    def header(number, block_hash, seconds, fetched):
        return ("c", number, block_hash, T0 + dt.timedelta(seconds=seconds), T0 + dt.timedelta(days=1, seconds=fetched))

    blocks = spark.createDataFrame([header(1, "old", 10, 0), header(1, "new", 11, 5), header(1, "new", 11, 5), header(2, "x", 20, 0)], BLOCKS)
    rows = [transfer("gone", block_hash="old"), transfer("stays", block_hash="new"), transfer("unhashed", block_hash=None, seconds=None),
            transfer("unknown", number=9), transfer("numberless", number=None, seconds=None)]
    got = {r["transaction_hash"]: (r["replaced"], r["block_timestamp"]) for r in settle(spark.createDataFrame(rows, TRANSFERS), blocks).collect()}
    true = T0 + dt.timedelta(seconds=11)
    assert got == {"gone": (True, T0), "stays": (False, true), "unhashed": (False, true), "unknown": (False, T0), "numberless": (False, None)}


def test_missed_transfers_complete_the_stream(spark):
    streamed = spark.createDataFrame([transfer("AB", number=1), transfer("cd", number=7)], TRANSFERS)
    staged = spark.createDataFrame([transfer("ab", number=1), transfer("ef", "z", number=1, block_hash=None), transfer("ef", "a", number=1, block_hash=None),
                                    transfer("gh", number=8, block_hash=None)], TRANSFERS)
    times = spark.createDataFrame([(1, T0 + dt.timedelta(hours=1)), (8, None)], "block_number long, block_timestamp timestamp_ntz")
    got = {r["transaction_hash"]: (r["source"], r["from_address"], r["block_timestamp"]) for r in complete_stream(streamed, staged, times).collect()}
    true = T0 + dt.timedelta(hours=1)
    assert got == {"AB": ("stream", "a", true), "cd": ("stream", "a", T0), "ef": ("stage", "a", true), "gh": ("stage", "a", None)}
