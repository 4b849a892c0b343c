"""Toxicity scores from a support vector machine over a subsequence string kernel.

The kernel compares two words by the triples of letters they share in order, gaps allowed at a
discount, so an insult still matches with letters inserted, stretched or joined to an ending.
A sentence, and so a document, is as toxic as its worst word. Training picks landmark words
(Nyström's method); the machine's weights over them fold into one table of triple weights,
which makes a word's score a few table look-ups.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = bytes.maketrans("".join(LOOKALIKES).encode() + bytes(range(65, 91)), "".join(LOOKALIKES.values()).encode() + bytes(range(97, 123)))
IGNORED = bytes(c for c in range(128) if not chr(c).isspace() and not chr(c).isalnum() and chr(c) not in LOOKALIKES)
SPELLED_OUT = re.compile(rb"(?<![^\s])(?:[^\s][ ]){2,}[^\s](?![^\s])")

START, GAP_COST, REACH = 31, 0.7, 5
SLOPE = 6.0
STEPS = [(a, b) for a in range(1, REACH) for b in range(1, REACH) if a + b <= REACH]
LETTER = np.zeros(256, np.uint16)  # 5 bits a letter: a-z, then four classes of bytes beyond ASCII
LETTER[97:123] = np.arange(1, 27)
LETTER[128:] = 27 + np.arange(128) % 4


def folded_words(text: bytes) -> set[bytes]:
    """Distinct words without case, signs and look-alikes; letters spelled out one by one also count as a word."""
    plain = text.translate(FOLD, IGNORED)
    words = set(plain.split())
    words.update(run.replace(b" ", b"") for run in SPELLED_OUT.findall(plain))
    return words


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words with a start mark each and room between them; where each begins; its norm."""
    raw = np.frombuffer(b"".join(b"\x01" + w + b"\0" * (REACH - 1) for w in words), np.uint8)
    letters = LETTER[raw]
    letters[raw == 1] = START
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    begins = np.cumsum(lengths + REACH - 1) - (lengths + REACH - 1)
    squares = sum(np.maximum(lengths - a - b, 0) * GAP_COST ** (2 * (a + b - 2)) for a, b in STEPS)
    return letters, begins, np.sqrt(np.maximum(squares, 1.0))


def word_values(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Kernel features of each word (length-normalised) times a table of triple weights, one column or more."""
    if not words:
        return np.zeros((0, *weights.shape[1:]))
    letters, begins, norms = _triples(words)
    letters = np.concatenate([letters, np.zeros(REACH, np.uint16)])
    n = len(letters) - REACH
    total = np.zeros((n, *weights.shape[1:]), np.float32)
    for a, b in STEPS:
        triple = (letters[:n] << 10) | (letters[a:n + a] << 5) | letters[a + b:n + a + b]
        total += np.float32(GAP_COST ** (a + b - 2)) * weights[triple]
    return np.add.reduceat(total, begins, axis=0) / norms.reshape(-1, *[1] * (weights.ndim - 1))


def disguised(word: bytes) -> list[bytes]:
    """The word with one letter inserted, at four places, as made-up examples for training."""
    places = sorted({1 + i * (len(word) - 1) // 4 for i in range(4)}) if len(word) > 3 else []
    return [word[:at] + bytes([97 + (sum(word) + 7 * at) % 26]) + word[at:] for at in places]


def _real(weights: np.ndarray) -> np.ndarray:
    """Weights without triples that contain the space between words."""
    code = np.arange(1 << 15)
    weights[((code >> 10) == 0) | ((code >> 5 & 31) == 0) | ((code & 31) == 0)] = 0
    return weights


def _features(words: list[bytes]) -> np.ndarray:
    """The kernel's explicit features, a column of triple weights for each word."""
    table = np.zeros((1 << 15, len(words)), np.float32)
    letters, begins, norms = _triples(words)
    letters = np.concatenate([letters, np.zeros(REACH, np.uint16)])
    n = len(letters) - REACH
    owner = np.searchsorted(begins, np.arange(n), side="right") - 1
    for a, b in STEPS:
        triple = (letters[:n] << 10) | (letters[a:n + a] << 5) | letters[a + b:n + a + b]
        np.add.at(table, (triple, owner), np.float32(GAP_COST ** (a + b - 2)) / norms[owner].astype(np.float32))
    return _real(table)


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # of letter triples
    bias: float
    slope: float         # of the logistic curve from a document's worst word to its score
    offset: float
    floor: float         # the score without any word
    harmless: frozenset = frozenset()  # words that look like insults but stand in clean texts

    def values(self, words: list[bytes]) -> np.ndarray:
        """How toxic each word is; above 0 on the insults' side of the machine's border."""
        found = word_values(words, self.weights) + self.bias
        return np.where([w in self.harmless for w in words], np.minimum(found, -1.0), found)

    def scores(self, worst: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50))), self.floor)


def _fit_svm(words: list[bytes], toxic: np.ndarray, landmarks: list[bytes], ridge: float = 1e-5) -> tuple[np.ndarray, float]:
    """Squared-hinge SVM on Nyström features, as triple weights and a bias; both classes weigh the same."""
    table = _features(landmarks)
    values, vectors = np.linalg.eigh(word_values(landmarks, table).astype(float))
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.concatenate([word_values(words[i:i + 500], table) for i in range(0, len(words), 500)]) @ root
    x = np.hstack([x, np.ones((len(x), 1))])
    y, share = np.where(toxic, 1.0, -1.0), np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    w = np.zeros(x.shape[1])
    for _ in range(20):
        wrong = y * (x @ w) < 1
        a = x[wrong] * share[wrong, None]
        new = np.linalg.solve(a.T @ x[wrong] + ridge * np.eye(len(w)), a.T @ y[wrong])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return table @ (root @ w[:-1]).astype(np.float32), float(w[-1])


def stems(words: set[bytes]) -> set[bytes]:
    """The words and their beginnings of four to eleven bytes."""
    return words | {w[:n] for w in words for n in range(4, min(len(w), 12))}


def without_copies(texts: list[tuple[set[bytes], int]]) -> list[tuple[set[bytes], int]]:
    """Leave out texts that share one of six pairs of smallest hashes over long words with an earlier one.

    Near copies of one toxic text would otherwise make all its words look guilty.
    """
    seen: set[tuple] = set()
    kept = []
    for words, label in texts:
        long = [w for w in words if len(w) > 7]
        least = [min(zlib.crc32(w, key) * 0x9E3779B1 % (1 << 32) for w in long) for key in range(12)] if long else []
        marks = {(key, *least[key:key + 2]) for key in range(0, len(least), 2)}
        if not marks & seen:
            kept.append((words, label))
        seen |= marks
    return kept


def train(documents: list[tuple[bytes, int]], landmarks: int = 256) -> ToxicityModel:
    """Fit a model on texts labelled 1 (toxic) or 0.

    Labels belong to whole texts, so the guilty words come first: those with a stem that is far
    more usual in toxic texts than in clean ones. All other words of clean texts are harmless. Rounds of training then
    add the harmless words that score worst and the worst word of toxic texts not yet explained.
    A tenth of the texts is kept back to place the curve from worst word to score.
    """
    share = sum(label for _, label in documents) / max(1, len(documents))
    texts = without_copies([(folded_words(text), label) for text, label in documents])
    fit, rest = [t for i, t in enumerate(texts) if i % 10], texts[::10]
    in_toxic = Counter(w for words, label in fit if label for w in words)
    in_clean = Counter(w for words, label in fit if not label for w in words)
    usual = min(max(sum(label for _, label in fit) / max(1, len(fit)), 1e-9), 1 - 1e-9)

    def surprise(toxic: int, clean: int) -> float:
        """Bound on how unlikely chance is to put a word into so many toxic texts (Chernoff), as a logarithm."""
        seen = toxic / (toxic + clean)
        return (toxic * np.log(seen / usual) + (clean * np.log((1 - seen) / (1 - usual)) if clean else 0)) if seen > usual else 0

    toxic_stems = Counter(stem for words, label in fit if label for stem in stems(words))
    clean_stems = Counter(stem for words, label in fit if not label for stem in stems(words) if stem in toxic_stems)
    beyond_chance = np.log(100 * max(1, len(toxic_stems)))
    telling = {x for x, n in toxic_stems.items() if n > 9 * clean_stems[x] and surprise(n, clean_stems[x]) > beyond_chance}
    # A clean text may quote an insult or bear a wrong label: words far more usual in toxic texts are not excused by it.
    for word, n in in_toxic.items():
        if 0 < 9 * in_clean[word] < n and surprise(n, in_clean[word]) > beyond_chance:
            del in_clean[word]
    guilty = [w for w, n in in_toxic.most_common() if not in_clean[w] and stems({w}) & telling][:4 * landmarks]
    harmless = [w for w, _ in in_clean.most_common(3000)]
    if not guilty or not harmless or share in (0, 1):
        return ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))), share)
    clean_words = list(in_clean)
    for _ in range(4):
        marks = list(dict.fromkeys(guilty[:landmarks // 2] + harmless[:landmarks // 4] + harmless[-landmarks // 4:]))
        toxic = list(dict.fromkeys(guilty + [d for w in guilty for d in disguised(w) if d not in in_clean]))
        weights, bias = _fit_svm(toxic + harmless, np.arange(len(toxic) + len(harmless)) < len(toxic), marks)
        value = word_values(clean_words, weights) + bias
        harmless = list(dict.fromkeys(harmless + [clean_words[i] for i in np.argsort(-value)[:1000] if value[i] > -1]))
        known = set(guilty)
        for found, label in fit:
            if label and not found & known:
                odd = [w for w in found if w not in in_clean]
                value = word_values(odd, weights) + bias
                if len(odd) and value.max() > 0.5:
                    guilty.append(odd[int(value.argmax())])
                    known.add(guilty[-1])
    excused = frozenset(w for w, v in zip(clean_words, word_values(clean_words, weights) + bias) if v > -1)
    model = ToxicityModel(weights, bias, SLOPE, 0.0, 0.0, excused)
    worst = np.array([model.values(list(words)).max(initial=-np.inf) for words, _ in rest])
    label = np.array([label for _, label in rest], float)[np.isfinite(worst)]
    worst = worst[np.isfinite(worst)]
    middle = border(worst[label == 0], worst[label == 1])
    if middle is None:
        return ToxicityModel(np.zeros(1 << 15, np.float32), 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))), share)
    return model._replace(offset=-SLOPE * middle)


def border(clean: np.ndarray, toxic: np.ndarray) -> float | None:
    """The worst word at which a text scores 0.5; None if toxic texts do not score higher than clean ones.

    It lies a little less than half way from what nearly all clean texts stay under to what toxic ones
    usually reach. Clean texts that look just like toxic ones are taken for wrong labels, up to a fifth.
    """
    if not len(clean) or not len(toxic):
        return float(np.median(toxic)) if len(toxic) else float(np.quantile(clean, 0.995)) if len(clean) else 0.0
    usual, reached = np.median(clean), np.median(toxic)
    for share in (0.995, 0.98, 0.95, 0.9, 0.8):
        edge = np.quantile(clean, share)
        if edge < usual + 0.8 * (reached - usual):
            return float(edge + 0.45 * (reached - edge))
    return None


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 1500,
             id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``sample`` toxic and twice as many clean texts, whole, of any length.

    The sample is drawn by a hash of the id from the labelled rows that ``usable``, an
    expression over the labels, allows. Rows with a null text or label are left out. Tasks
    reduce the texts to their distinct words, which is all that is learned from.
    """
    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b"\n".join(sorted(folded_words(text.as_py()))) for text in batch.column("text")]
            yield pa.record_batch({"text": pa.array(words, pa.binary()), "label": batch.column("label")})

    marked = labels.filter(usable).select(F.col(id_col).alias("marked"), F.col(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).filter("text IS NOT NULL")
    drawn = []
    for label, size in ((1, sample), (0, 2 * sample)):
        # The labels alone are ranked; the few chosen ids then fetch their texts.
        chosen = marked.filter(F.col("label") == label).orderBy(F.xxhash64("marked"), "marked").limit(size)
        found = texts.join(F.broadcast(chosen), F.col("id") == F.col("marked")).select("text", "label")
        drawn.append(found.mapInArrow(distinct_words, "text binary, label int").collect())
    # Sorted from their ends, toxic and clean texts are mixed, and the order is the same in every run.
    return train(sorted(((bytes(r["text"]), r["label"]) for part in drawn for r in part), key=lambda t: t[0][::-1]))


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores that remembers the words it has met."""
    known: dict[bytes, float] = {}

    def score(texts: pa.Array) -> np.ndarray:
        scores = []
        for start in range(0, len(texts), 500):
            found = [folded_words((t.as_py() or "").encode()) for t in texts.slice(start, 500)]
            if len(known) > 1_000_000:
                known.clear()
            new = [w for w in set().union(*found) if w not in known]
            known.update(zip(new, model.values(new).tolist()))
            scores.append(model.scores(np.array([max(map(known.__getitem__, words), default=-np.inf) for words in found])))
        return np.concatenate([np.zeros(0), *scores])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and score, 0 to 1, over its whole text. Texts without words get the model's floor."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _scorer(model)
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(of(batch.column("text")), pa.float64())})

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(of(batch.column(at)) < limit))

    return docs.mapInArrow(keep, docs.schema)
