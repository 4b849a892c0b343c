"""Frame and price-response decoding against straightforward Python decoders.

The Python versions read each row with the json module and apply the rules
one by one; the Spark jobs must give the same multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import TRANSFER_TOPIC, is_json
from ledgerlake.plans import ingestion

from .conftest import same_rows, tables_dir

HEX = re.compile(r"0x[0-9a-fA-F]+")


def _hex_long(v):
    if not isinstance(v, str) or not HEX.fullmatch(v):
        return None
    n = int(v, 16)
    return n if n <= 2**63 - 1 else None


def py_classify(message: str, received_at: dt.datetime):
    """('reject', reason), ('transfer', row), or None for frames that are neither."""
    try:
        doc = json.loads(message)
    except ValueError:
        return ("reject", "bad_json")
    params = doc.get("params") if isinstance(doc, dict) else None
    res = params.get("result") if isinstance(params, dict) else None
    if not isinstance(res, dict):
        return None
    topics = res.get("topics")
    if not isinstance(topics, list) or len(topics) < 3:
        return ("reject", "bad_topics")
    data = res.get("data")
    if not isinstance(data, str) or not HEX.fullmatch(data):
        return ("reject", "bad_amount")
    bn, li = _hex_long(res.get("blockNumber")), _hex_long(res.get("logIndex"))
    if bn is None:
        return ("reject", "bad_block_number")
    if li is None:
        return ("reject", "bad_event_index")
    if res.get("address") is None or res.get("transactionHash") is None:
        return ("reject", "missing_key")
    if topics[0] != TRANSFER_TOPIC:
        return None
    return ("transfer", ("ethereum", ("0x" + topics[1][-40:]).lower(), ("0x" + topics[2][-40:]).lower(),
                         res["address"].lower(), float(int(data, 16)), res["transactionHash"], li,
                         received_at.replace(microsecond=0), bn, res.get("blockHash")))


def _frames(folder):
    return duckdb.connect().execute(
        f"SELECT message, received_at FROM '{tables_dir(folder)}/log_frames.parquet'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_transfer_frames(spark, folder):
    expected = [c[1] for m, r in _frames(folder) if (c := py_classify(m, r)) and c[0] == "transfer"]
    actual = [tuple(r) for r in ingestion.run_decode_transfer_frames(spark, tables_dir(folder)).collect()]
    ok, detail = same_rows(actual, expected, rel=0.0)
    assert ok, detail


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_frames(spark, folder):
    expected = [(m, r, c[1]) for m, r in _frames(folder) if (c := py_classify(m, r)) and c[0] == "reject"]
    actual = [tuple(r) for r in ingestion.run_rejected_frames(spark, tables_dir(folder)).collect()]
    ok, detail = same_rows(actual, expected)
    assert ok, detail
    assert {r[2] for r in actual} <= set(ingestion.ingest.REJECT_REASONS)


def py_quotes(folder, fallback_only=False):
    con = duckdb.connect()
    pairs = {(c, t.lower()) for c, tokens in con.execute(
        f"SELECT blockchain, tokens FROM '{tables_dir(folder)}/watchlist.parquet'").fetchall()
        for t in (tokens or []) if t is not None}
    out = []
    for chain, token, body, fetched in con.execute(
            f"SELECT * FROM '{tables_dir(folder)}/price_responses.parquet'").fetchall():
        req = token.lower()
        if (chain, req) not in pairs or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not doc:
            continue
        own = req in doc
        used = req if own else next(iter(doc))
        entry = doc[used]
        if not isinstance(entry, dict):
            continue
        if entry.get("usd") is None or entry.get("last_updated_at") is None:
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=entry["last_updated_at"])
        if fallback_only:
            if not own:
                out.append((chain, req, used, float(entry["usd"]), ts, fetched))
        else:
            out.append((chain, req, ts, float(entry["usd"]), fetched.replace(microsecond=0)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_price_responses(spark, folder):
    actual = [tuple(r) for r in ingestion.run_decode_price_responses(spark, tables_dir(folder)).collect()]
    ok, detail = same_rows(actual, py_quotes(folder))
    assert ok, detail


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_fallback_quotes(spark, folder):
    actual = [tuple(r) for r in ingestion.run_price_fallback_quotes(spark, tables_dir(folder)).collect()]
    ok, detail = same_rows(actual, py_quotes(folder, fallback_only=True))
    assert ok, detail


def test_only_whole_json_texts_count(spark):
    texts = {'{"a": 1}': True, ' [1, 2]\n': True, "null": True, '{"a": 1}{"b": 2}': False, '{"a": 1}}': False,
             "{'a': 1}": False, '{"a": 1} rest': False, '{"a": ': False, "[1]]": False, "1, 2": False, " ": False,
             "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json(F.col("t")).alias("valid"))
    assert {r["t"]: r["valid"] for r in rows.collect()} == texts


def test_odd_neighbours_do_not_spoil_a_quote(spark):
    """Bodies made up for the test."""
    good = '"0xa": {"usd": 2, "last_updated_at": 1710000000.0}'
    bodies = ["{" + good + ', "0xb": "text", "0xc": true}', "{" + good + "} rest", '{"0xa": 3}', '{"0xb": null}', "[1]", "{}"]
    at = dt.datetime(2024, 3, 9, 17)
    responses = spark.createDataFrame([("ethereum", "0xA", b, at) for b in bodies],
                                      "blockchain string, token_address string, body string, fetched_at timestamp_ntz")
    watchlist = spark.createDataFrame([("ethereum", ["0xa"])], "blockchain string, tokens array<string>")
    found = ingestion.ingest.decode_price_responses(responses, watchlist).collect()
    assert [tuple(r) for r in found] == [("ethereum", "0xa", dt.datetime(2024, 3, 9, 16), 2.0, at)]


def test_every_result_frame_is_decoded_or_rejected(spark):
    """Law: a frame with params.result is rejected or reaches the topic test."""
    from ledgerlake.operators.ingest import classify_frames
    from ledgerlake.sources.tables import read_table
    classified = classify_frames(read_table(spark, tables_dir("odd"), "log_frames"))
    assert classified.where("is_log AND reject_reason IS NULL AND size(_topics) < 3").count() == 0
    assert classified.where("NOT is_log AND reject_reason IS NOT NULL AND reject_reason <> 'bad_json'").count() == 0


def test_staged_vs_streamed_counts(spark):
    """Brute-force reconciliation of the two decoders' keys."""
    folder = "sf0.01"
    rows = {r["status"]: r["key_count"]
            for r in ingestion.run_staged_vs_streamed(spark, tables_dir(folder)).collect()}
    con = duckdb.connect()
    watched = {a.lower() for (a,) in con.execute(
        f"SELECT token_address FROM '{tables_dir(folder)}/asset_metadata.parquet' WHERE blockchain = 'ethereum'"
    ).fetchall()}
    streamed = {}
    for m, r in _frames(folder):
        c = py_classify(m, r)
        if c and c[0] == "transfer" and c[1][3] in watched:
            streamed.setdefault((c[1][5].lower(), c[1][6]), set()).add(c[1][4])
    staged = {}
    for tx, idx, amount in [(t, i, a) for t, i, a in (
            (r[4], r[3], r[5]) for r in ingestion.run_decode_raw_logs(spark, tables_dir(folder)).collect())]:
        staged.setdefault((tx.lower(), idx), set()).add(float(amount))
    both = streamed.keys() & staged.keys()
    assert rows["both"] == len(both)
    assert rows["streamed_only"] == len(streamed.keys() - staged.keys())
    assert rows["staged_only"] == len(staged.keys() - streamed.keys())
    assert rows["amount_mismatch"] == sum(1 for k in both if not (streamed[k] & staged[k]))


def test_json_shapes_follow_python(spark):
    """Valid JSON of another shape is ignored; only invalid JSON is bad_json."""
    # Made-up frames covering JSON edge cases, not real provider traffic.
    messages = [
        "[]", '[{"params":{"result":{"address":"0x1"}}}]', "123", '"abc"', "null", '{"params": "x"}',
        '{"params":{"result":"x"}}', '{"params":{"result":null}}', '{"params":{"result":{}}}', "{'params': 1}",
        '{"params":{"result":{"topics":["a","b","c"],"data":"0x1","blockNumber":"0x1","logIndex":"0x1",'
        '"address":"0xa","transactionHash":"0xb"}}} trailing', '{"jsonrpc":"2.0","id":1,"result":"0x9"}',
        '{"params":{"result":{"topics":"abc","data":"0x1"}}}', '{"params":{"result":{"topics":["a"],', "",
    ]
    at = dt.datetime(2024, 3, 1, 0, 0, 0, 123456)
    frames = spark.createDataFrame([(m, at) for m in messages], "message string, received_at timestamp_ntz")
    from ledgerlake.operators.ingest import classify_frames, rejected_frames
    actual = {r["message"]: r["reject_reason"] for r in rejected_frames(classify_frames(frames)).collect()}
    expected = {m: c[1] for m in messages if (c := py_classify(m, at)) and c[0] == "reject"}
    assert actual == expected
