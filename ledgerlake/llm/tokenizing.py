"""Tokenizer files in Spark's Python workers, with a memory of the words they have met.

Words of natural text repeat, and the tokenizers used here never join tokens over white space,
so each distinct word is tokenized once and looked up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

REMEMBERED = 300_000
_KNOWN: dict[str, dict] = {}


def tokenizer_source(path: str) -> str:
    """The content of a tokenizer file, to be sent along with a job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_tokenizer(source: str):
    """The tokenizer of a file's content, kept for the tasks that follow in the same worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: The split pattern of byte-level tokenizers that are configured with ``use_regex``.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern of the tokenizers with word ends that ``word_encoder`` serves.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for words of lower-case Latin-1 letters, digits and ASCII signs, which no normalisation changes.
PLAIN_WORD = re.compile(r"[!-@\[-~ß-öø-ÿ]+")
PLAIN_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
WORD_END = b"\xff"  # never part of UTF-8


def merge_ranks(file: dict) -> dict[bytes, int]:
    """The bytes of every token of a byte-level BPE file and its id, which has to follow the order of the merges.

    Tokens that end a word end in ``WORD_END``.
    """
    model = file["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the tokenizer must follow its merges")
    # Vocabulary files write each byte as a printable character: itself, or one from 256 up.
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in plain else next(others)): b for b in range(256)}
    special = {token["content"] for token in file.get("added_tokens", [])}
    suffix = model.get("end_of_word_suffix")
    ranks = {}
    for token, number in model["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(map(byte_of.__getitem__, token.removesuffix(suffix) if ends else token)) + WORD_END * ends] = number
    return ranks


@lru_cache(maxsize=1)
def byte_level_encoder(source: str) -> Callable:
    """A function from a text to the ids of its tokens (a NumPy array), for a byte-level BPE tokenizer's file.

    It gives the ids that the file's own library gives, some five times faster. Special strings
    inside texts count as the one token they stand for.
    """
    import tiktoken

    file = json.loads(source)
    split = file.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space") or file.get("normalizer"):
        raise ValueError("the tokenizer must be a plain byte-level BPE")
    special = {token["content"]: token["id"] for token in file.get("added_tokens", [])}
    encoding = tiktoken.Encoding("from-file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=merge_ranks(file), special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def word_encoder(source: str) -> Callable[[str], list[int] | None]:
    """A function from a word to its ids, or None where only the file's own library can tell.

    It serves BPE files with word ends that lower-case their input, for plain words.
    """
    import tiktoken

    file = json.loads(source)
    steps = (file.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if (steps[0].get("pattern") or {}).get("Regex") != WORD_SPLIT or not file["model"].get("end_of_word_suffix"):
        return lambda word: None
    ranks = merge_ranks(file)
    ranks[WORD_END] = max(ranks.values()) + 1  # always merged with the byte before it
    encode = tiktoken.Encoding("from-file", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def ids(word: str) -> list[int] | None:
        if "<|" in word or not PLAIN_WORD.fullmatch(word):
            return None
        return [i for part in PLAIN_SPLIT.findall(word) for i in encode(part.encode() + WORD_END)]

    return ids


def remembered(source: str) -> tuple[dict[bytes, bytes], Callable[[Iterable[bytes]], None]]:
    """The worker's dictionary from words to their ids (unsigned 32-bit), and a function that adds missing words.

    The dictionary starts anew beyond ``REMEMBERED`` words, which bounds its memory.
    """
    if source not in _KNOWN:
        _KNOWN.clear()
    known = _KNOWN.setdefault(source, {})

    def learn(words: Iterable[bytes]) -> None:
        missing = [w for w in words if w not in known]
        if len(known) + len(missing) > REMEMBERED:
            known.clear()
            missing = list(words)
        encode, others = word_encoder(source), []
        for word in missing:
            ids = encode(word.decode())
            if ids is None:
                others.append(word)
            else:
                known[word] = array("I", ids).tobytes()
        encoded = load_tokenizer(source).encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        known.update((word, array("I", e.ids).tobytes()) for word, e in zip(others, encoded))

    return known, learn


def forget() -> None:
    """Drop the words and tokenizers that earlier tasks left in this worker."""
    _KNOWN.clear()
    for kept in (load_tokenizer, byte_level_encoder, word_encoder):
        kept.cache_clear()
