"""Score texts for toxicity with a small recurrent network.

A bidirectional gated recurrent network reads windows of words, and attention
pools its states into one score per window.  A word enters as itself and by its
first and last characters, each as the log-odds of toxicity seen in the training
texts, so unknown forms of a known word still carry a signal.  Windows overlap and
cover the whole text; the text's score is that of its worst window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.word_hashes import hash_spans, word_spans

TRAINING_TEXTS = 6000  # at most; drawn by hash from the labelled texts
WINDOW, STEP = 48, 36  # words
STATES = 8
TABLE_BITS = 18
CHARACTERS = 4  # bytes taken from each end of a word
THRESHOLD = 0.3
WINDOWS_AT_ONCE = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_codes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, codes, bounds): per word the table places of its whole, start and end."""
    for row, data, starts, ends, bounds in word_spans(texts):
        spans = ((starts, ends), (starts, np.minimum(ends, starts + CHARACTERS)), (np.maximum(starts, ends - CHARACTERS), ends))
        codes = [(hash_spans(data, a, b) >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for a, b in spans]
        yield row, np.stack(codes, axis=1) if len(starts) else np.empty((0, 3), np.int32), bounds


def windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and first word of every window; each row has at least one, and no word is left out."""
    count = 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP))
    row = np.repeat(np.arange(len(n_words)), count)
    return row, (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEP


class ToxicityNetwork:
    """Forward and backward pass; arrays are (time, window, feature)."""

    def __init__(self, odds: np.ndarray):
        self.odds = odds.astype(np.float32)  # (table place, 3)
        random = np.random.default_rng(3)
        shapes = {"attention": (2 * STATES,), "out": (2 * STATES,), "bias": (1,)}
        for side in "fb":
            shapes |= {f"{side}_in": (4, 3 * STATES), f"{side}_state": (STATES, 3 * STATES), f"{side}_bias": (3 * STATES,)}
        self.weights = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def inputs(self, codes: np.ndarray, bounds: np.ndarray, row: np.ndarray, first: np.ndarray,
               odds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Features and presence of the words of each window."""
        at = bounds[row] + first + np.arange(WINDOW)[:, None]
        there = at < bounds[row + 1]
        place = codes[np.where(there, at, 0)] if len(codes) else np.zeros((*at.shape, 3), np.int32)
        odds = self.odds if odds is None else odds
        x = np.stack([odds[place[..., k], k] for k in range(3)] + [np.ones(at.shape, np.float32)], axis=2)
        return x * there[..., None], there.astype(np.float32)

    def _read(self, x: np.ndarray, side: str, learn: bool) -> tuple[np.ndarray, list]:
        w, n = self.weights, STATES
        given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        h, states, steps = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            own = h @ w[f"{side}_state"]
            gates = _sigmoid(given[t, :, :2 * n] + own[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[t, :, 2 * n:] + reset * own[:, 2 * n:])
            if learn:
                steps.append((t, h, own, update, reset, new))
            h = update * h + (1 - update) * new
            states[t] = h
        return states, steps

    def logits(self, x: np.ndarray, there: np.ndarray, learn: bool = True) -> tuple[np.ndarray, tuple]:
        """Each window's logit, and what ``gradients`` needs if the network is to ``learn`` from it."""
        w = self.weights
        (forth, f_steps), (back, b_steps) = self._read(x, "f", learn), self._read(x, "b", learn)
        states = np.concatenate([forth, back], axis=2)
        weight = np.exp(np.clip(states @ w["attention"], -20, 20)) * there + 1e-9
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tw,tws->ws", weight, states)
        return pooled @ w["out"] + w["bias"][0], (x, states, weight, pooled, f_steps, b_steps)

    def gradients(self, slope: np.ndarray, memory: tuple) -> dict[str, np.ndarray]:
        """Of the loss, from its slope by each window's logit."""
        x, states, weight, pooled, f_steps, b_steps = memory
        w, n = self.weights, STATES
        g = {"out": pooled.T @ slope, "bias": np.array([slope.sum()])}
        to_pooled = slope[:, None] * w["out"]
        to_score = weight * (np.einsum("tws,ws->tw", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
        g["attention"] = np.einsum("tw,tws->s", to_score, states)
        to_states = weight[..., None] * to_pooled + to_score[..., None] * w["attention"]
        for side, steps, part in (("f", f_steps, slice(0, n)), ("b", b_steps, slice(n, 2 * n))):
            to_h, to_in = np.zeros_like(pooled[:, :n]), np.zeros((n, 3 * n))
            to_x, to_bias = np.zeros((4, 3 * n)), np.zeros(3 * n)
            for t, h, own, update, reset, new in reversed(steps):
                to_h = to_h + to_states[t][:, part]
                to_new = to_h * (1 - update) * (1 - new ** 2)
                to_update = to_h * (h - new) * update * (1 - update)
                to_reset = to_new * own[:, 2 * n:] * reset * (1 - reset)
                given = np.concatenate([to_update, to_reset, to_new], axis=1)
                carried = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_x += x[t].T @ given
                to_bias += given.sum(axis=0)
                to_in += h.T @ carried
                to_h = to_h * update + carried @ w[f"{side}_state"].T
            g |= {f"{side}_in": to_x, f"{side}_state": to_in, f"{side}_bias": to_bias}
        return g

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The worst window's probability for each text; a text without words has one empty window."""
        found = np.zeros(len(texts))
        for start, codes, bounds in word_codes(texts):
            row, first = windows(np.diff(bounds))
            for a in range(0, len(row), WINDOWS_AT_ONCE):
                part = slice(a, a + WINDOWS_AT_ONCE)
                logits, _ = self.logits(*self.inputs(codes, bounds, row[part], first[part]), learn=False)
                np.maximum.at(found, start + row[part], _sigmoid(logits))
        return found


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 30) -> ToxicityNetwork:
    """Fit the network; in each round, the worst window of every text stands for it."""
    parts = list(word_codes(texts))
    seen = np.zeros((2, 1 << TABLE_BITS, 3))
    for start, codes, bounds in parts:
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for k in range(3):
            once = np.unique(np.stack([row, codes[:, k]]), axis=1)
            np.add.at(seen[:, :, k], (toxic[start + once[0]], once[1]), 1)
    totals = np.bincount(toxic, minlength=2) + 1.0

    def odds(*without: int) -> np.ndarray:
        """Log-odds of every table place, leaving out one text of the given class that has the word."""
        own = np.array([float(0 in without), float(1 in without)])[:, None, None]
        prior = totals[:, None, None] / totals.sum()
        rate = (np.maximum(seen - own, 0) + prior) / (totals[:, None, None] - own)
        return np.clip(np.log(rate[1] / rate[0]), -1, 5).astype(np.float32)

    # In training a text must not know its own words' odds from itself.
    network, known = ToxicityNetwork(odds()), (odds(0), odds(1))
    x, there, owner = [], [], []
    for start, codes, bounds in parts:
        row, first = windows(np.diff(bounds))
        # The windows with the strongest words are the only ones that can be a text's worst.
        label = toxic[start:start + len(bounds) - 1]
        of_word = np.where(np.repeat(label, np.diff(bounds)) == 1, known[1][codes[:, 0], 0], known[0][codes[:, 0], 0])
        signal = np.concatenate([[0], np.cumsum(np.maximum(of_word, 0))])
        strength = signal[np.minimum(bounds[row] + first + WINDOW, bounds[row + 1])] - signal[bounds[row] + first]
        order = np.lexsort([-strength, row])
        best = order[np.concatenate([[True], row[order][1:] != row[order][:-1]])]
        for kind in (0, 1):
            chosen = best[label[row[best]] == kind]
            found = network.inputs(codes, bounds, row[chosen], first[chosen], known[kind])
            x.append(found[0])
            there.append(found[1])
            owner.append(start + row[chosen])
    x, there, target = np.concatenate(x, axis=1), np.concatenate(there, axis=1), toxic[np.concatenate(owner)]
    mean, square, random, step = {}, {}, np.random.default_rng(5), 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(target)), max(1, len(target) // 64)):
            logits, memory = network.logits(x[:, batch], there[:, batch])
            slope = ((_sigmoid(logits) - target[batch]) / len(batch)).astype(np.float32)
            step += 1
            for name, g in network.gradients(slope, memory).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                square[name] = 0.99 * square.get(name, 0) + 0.01 * g ** 2
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                network.weights[name] = (network.weights[name] - 0.01 * change).astype(np.float32)
        if step >= 1500:
            break
    return network


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training, to measure accuracy on."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityNetwork | None:
    """A network trained on labelled documents (doc_id, text and doc_id, toxic); none without any.

    Up to ``training_texts`` labelled texts are drawn by hash, none of them held out.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != 2)
    share = min(1.0, training_texts / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").orderBy("doc_id").toArrow()  # bounded
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.int64)) if len(sample) else None


def score_toxicity(docs: DataFrame, labels: DataFrame, *, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Score all documents (doc_id, text), learning from the labels (doc_id, toxic).

    Null and empty texts are scored as a window without words, and rows without a usable
    label are scored like all others.  Without any training text nothing is known and
    every score is that of an untrained network's prior, 0.  No documents give no rows.

    Result: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.3).
    """
    docs = docs.select("doc_id", "text")
    network = fit_toxicity(docs, labels, training_texts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = network.scores(batch["text"]) if network else np.zeros(len(batch))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "held_out": pa.array([held_out(k) for k in batch["doc_id"].to_pylist()]),
                "score": pa.array(found, pa.float64()), "predicted": pa.array((found >= THRESHOLD).astype(np.int32))})

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")


def without_toxic_documents(docs: DataFrame, labels: DataFrame, *, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The documents that the network accepts, with all their columns, in one pass over them."""
    network = fit_toxicity(docs, labels, training_texts)
    if network is None:
        return docs

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(network.scores(batch["text"]) < THRESHOLD))

    return docs.mapInArrow(accept, docs.schema)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from ``labels``."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
