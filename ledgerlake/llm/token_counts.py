"""Token counts of documents, from the pieces of their distinct pre-tokens.

Pre-tokens are words with the white space before them. Chunks of documents send the distinct
ones to shards; a shard tokenizes each once for the whole corpus and answers with its number
of pieces; each chunk then joins these to the frequencies in its documents.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.chunks import in_chunks
from ledgerlake.llm.tokenizing import load_tokenizer, tokenizer_source
from ledgerlake.llm.wordhash import pack, unpack

#: Unicode white space, as the split pattern of byte-level tokenizers knows it.
SPACE = "\t-\r \x85\xa0  -     　"
PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BREAK = b"\xff"  # never part of UTF-8
AT_ONCE = 20_000
SPACE_RUN = re.compile(f"[{SPACE}][{SPACE}]")


def pre_tokens(text: str) -> list[str]:
    """Words with the white space before them; tokens never reach over their borders."""
    if SPACE_RUN.search(text) or "\0" in text:
        return PRE_TOKEN.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")  # the same for single spaces, much faster


def _dealt(texts: pa.ChunkedArray, shards: int) -> list[list[bytes]]:
    """The distinct pre-tokens of some texts, in order, by the shard that tokenizes them."""
    words: set[str] = set()
    for text in texts:
        words.update(pre_tokens(text.as_py()))
    dealt: list[list[bytes]] = [[] for _ in range(shards)]
    for word in sorted(w.encode() for w in words):
        dealt[zlib.crc32(word) % shards].append(word)
    return dealt


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes of its UTF-8 text and n_tokens.

    The file must hold a byte-level BPE tokenizer. No id of a document's tokens is ever
    stored. Special strings inside texts count as the one token they stand for. Null and
    empty texts have no tokens; rows that share an id each keep their own row.
    """
    source = tokenizer_source(tokenizer_path)
    if not (json.loads(source).get("pre_tokenizer") or {}).get("use_regex"):
        raise ValueError("the tokenizer must split its input as byte-level BPE does")
    parts, shards, _ = in_chunks(docs, id_col, text_col)

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        rows = [(shard, key[0].as_py(), zlib.compress(BREAK.join(words), 1)) for shard, words in enumerate(_dealt(table["text"], shards)) if words]
        kinds = {"shard": pa.int32(), "chunk": pa.int32(), "words": pa.binary()}
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

    def tokenize(table: pa.Table) -> pa.Table:
        asked = [zlib.decompress(words.as_py()).split(BREAK) for words in table["words"]]
        every = list(set().union(*asked))
        pieces: dict[bytes, int] = {}
        for start in range(0, len(every), AT_ONCE):
            words = every[start:start + AT_ONCE]
            encoded = load_tokenizer(source).encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            pieces.update(zip(words, map(len, encoded)))
        counts = [pack(np.array([pieces[w] for w in words], np.uint32)) for words in asked]
        return table.select(["chunk", "shard"]).append_column("pieces", pa.array(counts, pa.binary()))

    def total(table: pa.Table, counted: pa.Table) -> pa.Table:
        dealt = _dealt(table["text"], shards)
        pieces: dict[str, int] = {}
        for shard, counts in zip(counted["shard"].to_pylist(), counted["pieces"]):
            pieces.update(zip((w.decode() for w in dealt[shard]), unpack(counts.as_py(), np.uint32).tolist()))
        sums, sizes = [], []
        for text in table["text"]:
            text = text.as_py()
            sums.append(sum(n * pieces[word] for word, n in Counter(pre_tokens(text)).items()))
            sizes.append(len(text.encode()))
        return pa.table({"id": table["id"], "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(sums, pa.int64())})

    asked = parts.groupBy("chunk").applyInArrow(gather, "shard int, chunk int, words binary")
    counted = asked.groupBy("shard").applyInArrow(tokenize, "chunk int, shard int, pieces binary")
    return parts.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        total, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
