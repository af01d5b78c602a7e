"""Score texts for toxicity with a small recurrent network trained on labels.

Each word enters the network with what its spelling tells: how much more often
than expected the word itself, and the character n-grams it is made of, occur in
toxic texts of the sample.  A bidirectional gated recurrent network reads
overlapping windows of words, attention pools its states, and a text is as toxic
as its most toxic window.  Training and scoring use numpy only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.word_index import LETTER, WordIndex, character_classes, code_points

#: Words in a window; a window starts at every word that has so many from there on.
WINDOW = 8

#: Hash buckets of words and character n-grams, as a power of two.
BUCKET_BITS = 18
GRAM_SIZES = (3, 4, 5)

#: State size in each direction, and evidence values per word.
HIDDEN, INPUTS = 8, 3

#: Labelled texts that the network is fitted on: at most so many of each label,
#: none longer than so many characters.
SAMPLE_TEXTS = {1: 2000, 0: 6000}
SAMPLE_CHARS = 20_000

THRESHOLD = 0.7

#: Windows that the network reads at a time.
BLOCK = 1024

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of letters."""
    letters = np.concatenate([[False], character_classes()[codes] == LETTER, [False]])
    turns = np.flatnonzero(letters[1:] != letters[:-1])
    return turns[::2], turns[1::2] - turns[::2]


def spelling(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and its character n-grams; where each word's begin."""
    codes, bounds = code_points([f"<{word}>" for word in words])
    starts, ends = bounds[:-1], bounds[1:] - 1
    word = np.repeat(np.arange(len(words)), ends - starts + 1)
    values = codes.astype(np.uint64) + np.uint64(1)
    place = np.arange(len(codes)) - starts[word]
    inside = values * np.cumprod(np.full(int(place.max()) + 1, _FACTOR))[place]
    inside[ends] = 0
    hashes, owners = [np.add.reduceat(inside, starts)], [np.arange(len(words))]
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        total = np.full(max(n, 0), np.uint64(size))
        for i in range(size):
            total = total * _FACTOR + values[i:i + n]
        at = np.flatnonzero(np.arange(n) + size <= ends[word[:n]]) if n > 0 else np.zeros(0, np.int64)
        hashes.append(total[at])
        owners.append(word[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    mixed = np.concatenate(hashes)[order]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


def text_spelling(text: str) -> tuple[np.ndarray, np.ndarray]:
    """:func:`spelling` of all words of a text, in order."""
    codes, _ = code_points([text.lower()])
    joined = codes.tobytes().decode("utf-32-le", "surrogatepass")
    starts, lengths = letter_words(codes)
    words = [joined[s:s + n] for s, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
    return spelling(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def evidence(toxic: np.ndarray, total: np.ndarray, rate: float) -> np.ndarray:
    """By how much toxic texts exceed their expected number, in damped standard deviations."""
    excess = (toxic - rate * total) / np.sqrt(rate * (1 - rate) * np.maximum(total, 0) + 1)
    return (np.sign(excess) * np.log1p(np.abs(excess))).astype(np.float32)


def word_inputs(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Evidence of each word: of itself, its strongest n-gram and its average n-gram."""
    counts = np.diff(np.append(begins, len(values)))
    return np.stack([values[begins], np.maximum.reduceat(values, begins), np.add.reduceat(values, begins) / counts],
                    axis=1).astype(np.float32)


def windows(n_words: int) -> np.ndarray:
    """First words of all windows of a text; one for a shorter or empty text."""
    return np.arange(max(n_words - WINDOW + 1, 1))


class Network:
    """Gated recurrent units in both directions, attention pooling and a logistic output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def random(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)

        self.weights = {"inputs": random(2, INPUTS, 3 * HIDDEN), "states": random(2, HIDDEN, 3 * HIDDEN),
                        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "attend": random(2 * HIDDEN, 1)[:, 0] * 0.1,
                        "out": random(2 * HIDDEN, 1)[:, 0], "shift": np.zeros(1, np.float32)}

    def run(self, inputs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows, given as (word, window, input); ``keep`` collects what training needs."""
        w, steps = self.weights, len(inputs)
        states = np.empty((steps, inputs.shape[1], 2 * HIDDEN), np.float32)
        for direction in (0, 1):
            own = slice(direction * HIDDEN, (direction + 1) * HIDDEN)
            given = inputs @ w["inputs"][direction] + w["bias"][direction]
            state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            for t in range(steps) if direction == 0 else range(steps - 1, -1, -1):
                recurrent = state @ w["states"][direction]
                gates = 1 / (1 + np.exp(-(given[t, :, :2 * HIDDEN] + recurrent[:, :2 * HIDDEN])))
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * recurrent[:, 2 * HIDDEN:])
                if keep is not None:
                    keep.append((direction, t, state, recurrent[:, 2 * HIDDEN:], hold, reset, new))
                state = new + hold * (state - new)
                states[t, :, own] = state
        attention = np.exp(np.clip(states @ w["attend"], -30, 30))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.append((states, attention, pooled))
        return pooled @ w["out"] + w["shift"]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by back-propagation through time."""
        keep: list = []
        logits = self.run(inputs, keep)
        w, grads = self.weights, {name: np.zeros_like(value) for name, value in self.weights.items()}
        error = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        states, attention, pooled = keep.pop()
        grads["out"], grads["shift"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        to_score = attention * ((states - pooled) * to_pooled).sum(axis=2)
        grads["attend"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = attention[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
        carried = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        previous = None
        for direction, t, state, recurrent, hold, reset, new in reversed(keep):
            if direction != previous:
                carried, previous = np.zeros_like(carried), direction
            to_state = carried + to_states[t, :, direction * HIDDEN:(direction + 1) * HIDDEN]
            to_new = to_state * (1 - hold) * (1 - new * new)
            to_hold = to_state * (state - new) * hold * (1 - hold)
            to_reset = to_new * recurrent * reset * (1 - reset)
            to_given = np.concatenate([to_hold, to_reset, to_new], axis=1)
            to_recurrent = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
            grads["inputs"][direction] += inputs[t].T @ to_given
            grads["bias"][direction] += to_given.sum(axis=0)
            grads["states"][direction] += state.T @ to_recurrent
            carried = to_state * hold + to_recurrent @ w["states"][direction].T
        return grads

    def train(self, inputs: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01,
              seed: int = 1) -> None:
        """Adam on batches with as many toxic windows as others."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels == value) for value in (0, 1)]
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            for name, grad in self.gradients(inputs[:, chosen], labels[chosen]).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                scaled = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * scaled).astype(np.float32)


class ToxicityModel:
    """The evidence of the sample and the network that reads it."""

    def __init__(self, values: np.ndarray, network: Network):
        self.values, self.network = values, network
        self.index: WordIndex | None = None

    def __getstate__(self):
        return self.values, self.network

    def __setstate__(self, state):
        self.__init__(*state)

    def _reset(self) -> None:
        self.inputs, self.used = np.zeros((1 << 16, INPUTS), np.float32), 0

    def _add(self, words: list[str]) -> None:
        while self.used + len(words) > len(self.inputs):
            self.inputs = np.concatenate([self.inputs, np.zeros_like(self.inputs)])
        buckets, begins = spelling(words)
        self.inputs[self.used:self.used + len(words)] = word_inputs(self.values[buckets], begins)
        self.used += len(words)

    def score(self, texts: list[str], block: int = BLOCK) -> np.ndarray:
        """Toxicity of each text, from 0 to 1: that of its most toxic window."""
        if self.index is None:
            self._reset()
            self.index = WordIndex(self._add, self._reset)
        if not texts:
            return np.zeros(0)
        codes, bounds = code_points([text.lower() for text in texts])
        starts, lengths = letter_words(codes)
        rows = self.index.look_up(codes, starts, lengths)
        found = self.inputs[rows]
        cuts = np.searchsorted(starts, bounds)
        begins = [windows(n) for n in np.diff(cuts).tolist()]
        text = np.repeat(np.arange(len(texts)), [len(x) for x in begins])
        first = np.concatenate(begins) + cuts[text]
        logits = np.concatenate([
            self.network.run(window_inputs(found, first[at:at + block], cuts[text[at:at + block] + 1]))
            for at in range(0, len(first), block)])
        highest = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(texts))))
        return 1 / (1 + np.exp(-highest.astype(np.float64)))


def window_inputs(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Inputs as (word, window, input); zeros stand beyond a text's end."""
    at = first + np.arange(WINDOW)[:, None]
    inside = at < end
    if not len(inputs):
        return np.zeros((*at.shape, INPUTS), np.float32)
    return inputs[np.minimum(at, len(inputs) - 1)] * inside[:, :, None]


def fit(texts: list[str], labels: list[int], steps: int = 250) -> ToxicityModel:
    """Fit the evidence and the network on labelled texts.

    A text's own share is taken out of the evidence it is trained with, so the
    network learns how much to trust words that it will meet in new texts.
    """
    labels = np.asarray(labels, np.float32)
    toxic, total = np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(1 << BUCKET_BITS, np.float32)
    for text, label in zip(texts, labels, strict=True):
        present = np.unique(text_spelling(text)[0])
        total[present] += 1
        toxic[present] += label
    rate = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    values, network = evidence(toxic, total, rate), Network()
    # Spelling the texts again takes less than keeping what they were spelled to.
    seen, kept = [np.zeros((1, INPUTS), np.float32)], [0.0]
    for text, label in zip(texts, labels, strict=True):
        buckets, begins = text_spelling(text)
        if len(begins):
            seen.append(word_inputs(evidence(toxic[buckets] - label, total[buckets] - 1, rate), begins))
            kept.append(label)
    kept = np.array(kept, np.float32)
    if 0 < kept.sum() < len(kept) - 1:
        _train_on_texts(network, seen, kept, steps)
    else:
        network.weights["out"][:] = 0
        network.weights["shift"][:] = -3
    return ToxicityModel(values, network)


def _train_on_texts(network: Network, seen: list[np.ndarray], labels: np.ndarray, steps: int) -> None:
    """Train on the windows that decide each text's score, then calibrate the scores of texts.

    Labels belong to texts, so a toxic text is represented by its most
    suspicious window and a clean one by its three most suspicious.  The first
    choice goes by the evidence, later ones by the network itself.
    """
    ends = np.cumsum([len(words) for words in seen])
    own = [windows(len(words)) for words in seen]
    counts = np.array([len(x) for x in own])
    begins, text = np.cumsum(counts) - counts, np.repeat(np.arange(len(seen)), counts)
    inputs, end = np.concatenate(seen), ends[text]
    first = np.concatenate(own) + np.repeat(ends - [len(words) for words in seen], counts)

    def of_all_windows(measure) -> np.ndarray:
        return np.concatenate([measure(window_inputs(inputs, first[at:at + BLOCK], end[at:at + BLOCK]))
                               for at in range(0, len(first), BLOCK)])

    suspicion = of_all_windows(lambda words: (words[:, :, 0] + words[:, :, 1]).max(axis=0))
    for _ in range(3):
        order = np.lexsort((-suspicion, text))
        place = np.arange(len(text)) - begins[text]
        chosen = order[place < np.where(labels[text] == 1, 1, 3)]
        network.train(window_inputs(inputs, first[chosen], end[chosen]), labels[text[chosen]], steps)
        suspicion = of_all_windows(network.run)
    # A logistic curve over the texts' highest logits makes scores probabilities.
    highest = np.maximum.reduceat(suspicion, begins).astype(np.float64)
    scale, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scale * highest + shift, -30, 30)))
        slope, weight = np.stack([highest, np.ones_like(highest)]), p * (1 - p)
        hessian = (slope * weight) @ slope.T + np.eye(2) * 1e-2
        step = np.linalg.solve(hessian, slope @ (labels - p) - 1e-2 * np.array([scale - 1, shift]))
        scale, shift = scale + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
    scale = max(scale, 0.1)
    network.weights["out"] *= np.float32(scale)
    network.weights["shift"] = (network.weights["shift"] * scale + shift).astype(np.float32)


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", per_label: dict[int, int] = SAMPLE_TEXTS,
                    max_chars: int = SAMPLE_CHARS) -> tuple[list[str], list[int]]:
    """A bounded sample of labelled texts for :func:`fit`, chosen by a hash of their ids."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(
        F.length("text") <= max_chars)
    labelled = (rows.select("id")
                .join(labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")), "id"))
    chosen = [labelled.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
              for label, most in per_label.items()]
    # The sample's ids are few by definition, so the texts needn't be shuffled to find them.
    sample = rows.join(F.broadcast(reduce(DataFrame.unionByName, chosen)), "id").collect()
    sample.sort(key=lambda row: row.id)
    return [row.text for row in sample], [int(row.label) for row in sample]


def score(documents: DataFrame, model: ToxicityModel, text_column: str = "text",
          score_column: str = "score") -> DataFrame:
    """Add the toxicity of every whole text, from 0 to 1; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            scores = [shared.value.score(texts) for texts in _groups(batch.column(at))]
            kept = [i for i, name in enumerate(batch.schema.names) if name != score_column]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())],
                names=[*(batch.schema.names[i] for i in kept), score_column])

    schema = documents.drop(score_column).withColumn(score_column, F.lit(0.0)).schema
    return documents.mapInArrow(scored, schema)


def _groups(column: pa.Array, chars: int = 1 << 19) -> Iterator[list[str]]:
    """Consecutive texts, about ``chars`` characters at a time."""
    texts, size = [], 0
    for item in column:
        texts.append(item.as_py() or "")
        size += len(texts[-1])
        if size >= chars:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts
