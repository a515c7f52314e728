"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text in both directions and gives every byte a distribution over the
languages it was trained on. A document's distribution is the mean over all its bytes. The network
is trained in numpy by backpropagation through time, on a bounded sample of labelled passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.columns import hidden
from telarana.llm.shingles import text_slices

#: Bytes read at a time in either direction. Longer texts are cut into windows that cover them.
WINDOW = 64
UNITS = 12

#: Bytes of text whose windows are read side by side: few enough for the processor's cache.
SLICE_BYTES = 1 << 17

UNKNOWN = "und"


def _gates(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Update gate, reset gate, new content and the content's recurrent part for one byte."""
    units = state.shape[1]
    moved = state @ recurrent
    both = np.tanh((inputs[:, : 2 * units] + moved[:, : 2 * units]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
    update, reset, own = both[:, :units], both[:, units:], moved[:, 2 * units :]
    return update, reset, np.tanh(inputs[:, 2 * units :] + reset * own), own


@dataclass
class LanguageModel:
    """Weights per direction (input table, recurrent matrix) and of the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> LanguageModel:
        weights = {"out": rng.normal(0, 0.1, (2 * UNITS, len(languages))), "bias": np.zeros((1, len(languages)))}
        for way in ("forth", "back"):
            weights[f"table_{way}"] = rng.normal(0, 0.3, (256, 3 * UNITS))
            weights[f"recurrent_{way}"] = rng.normal(0, UNITS**-0.5, (UNITS, 3 * UNITS))
        return cls(languages, {name: value.astype(np.float32) for name, value in weights.items()})

    def read(self, windows: np.ndarray, steps: list | None = None) -> np.ndarray:
        """States of both directions at every byte of ``windows`` (place, window)."""
        states = np.empty((*windows.shape, 2 * UNITS), np.float32)
        for half, way in enumerate(("forth", "back")):
            table, recurrent = self.weights[f"table_{way}"], self.weights[f"recurrent_{way}"]
            state = np.zeros((windows.shape[1], UNITS), np.float32)
            for at in range(len(windows)) if way == "forth" else reversed(range(len(windows))):
                update, reset, content, own = _gates(table[windows[at]], state, recurrent)
                if steps is not None:
                    steps.append((way, at, state, update, reset, content, own))
                state = content + update * (state - content)
                states[at, :, half * UNITS : (half + 1) * UNITS] = state
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of the languages at every byte."""
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, windows: np.ndarray, inside: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of all bytes, by going back through the steps."""
        steps: list = []
        states = self.read(windows, steps)
        error = self.label(states)
        error[:, np.arange(len(truth)), truth] -= 1
        error *= (inside / inside.sum())[..., None].astype(np.float32)
        flat = error.reshape(-1, error.shape[-1])
        found = {name: np.zeros_like(value) for name, value in self.weights.items()}
        found["out"], found["bias"] = states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0, keepdims=True)
        outer = error @ self.weights["out"].T
        carried = {way: np.zeros((windows.shape[1], UNITS), np.float32) for way in ("forth", "back")}
        for way, at, before, update, reset, content, own in reversed(steps):
            half = slice(0, UNITS) if way == "forth" else slice(UNITS, None)
            change = carried[way] + outer[at, :, half]
            to_content = change * (1 - update) * (1 - content**2)
            to_update = change * (before - content) * update * (1 - update)
            to_reset = to_content * own * reset * (1 - reset)
            is_byte = (np.arange(256)[:, None] == windows[at]).astype(change.dtype)
            found[f"table_{way}"] += is_byte @ np.hstack([to_update, to_reset, to_content])
            inner = np.hstack([to_update, to_reset, to_content * reset])
            found[f"recurrent_{way}"] += before.T @ inner
            carried[way] = change * update + inner @ self.weights[f"recurrent_{way}"].T
        return found

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the number of its most likely language and that language's mean probability."""
        best, scores = [], []
        for part in text_slices(texts, SLICE_BYTES):
            windows, inside, owner = cut_windows(part)
            labelled = self.label(self.read(windows)) * inside[..., None]
            pooled = np.zeros((len(part), len(self.languages)))
            np.add.at(pooled, owner, labelled.sum(axis=0))
            pooled /= np.maximum(pc.binary_length(part).to_numpy(zero_copy_only=False), 1)[:, None]
            best.append(pooled.argmax(axis=1))
            scores.append(pooled.max(axis=1))
        return np.concatenate([np.zeros(0, np.int64), *best]), np.concatenate([np.zeros(0), *scores])


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts as (place, window), which of them are inside a text, and each window's text."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    raw = np.frombuffer("".join(texts.to_pylist()).encode() + bytes(WINDOW), np.uint8)
    places = np.arange(WINDOW)[:, None]
    first = (np.cumsum(lengths) - lengths)[owner] + within
    inside = places + within < lengths[owner]
    return np.where(inside, raw[np.minimum(first + places, len(raw) - 1)], 0), inside, owner


def train(passages: list[tuple[str, str]], rounds: int = 200, batch: int = 256, seed: int = 1) -> LanguageModel:
    """Fit a model to (language, passage) pairs, with Adam steps over random batches."""
    rng = np.random.default_rng(seed)
    model = LanguageModel.start(sorted({language for language, _ in passages}), rng)
    if not passages:
        return model
    windows, inside, owner = cut_windows(pa.array([text for _, text in passages], pa.large_string()))
    truth = np.array([model.languages.index(language) for language, _ in passages])[owner]
    by_language = [np.flatnonzero(truth == k) for k in range(len(model.languages))]
    by_language = [own for own in by_language if len(own)]
    mean = {name: np.zeros_like(value) for name, value in model.weights.items()}
    spread = {name: np.zeros_like(value) for name, value in model.weights.items()}
    for step in range(1, rounds + 1):
        # Languages are drawn alike, however many passages each has.
        drawn = np.concatenate([rng.choice(own, -(-batch // len(by_language))) for own in by_language])
        for name, slope in model.gradients(windows[:, drawn], inside[:, drawn], truth[drawn]).items():
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.01 * (slope**2 - spread[name])
            pace = 0.01 * (1 - 0.9 * step / rounds) / (1 - 0.9**step)
            model.weights[name] -= pace * mean[name] / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return model


def sample_passages(docs: DataFrame, per_language: int = 1000, per_document: int = 4) -> list[tuple[str, str]]:
    """Passages of ``WINDOW`` characters from random places of random labelled documents (doc_id, text, lang).

    At most ``per_language`` passages of each language reach the driver. Up to a limit of 1,000 Spark
    drops the others before the shuffle.
    """
    draw = F.xxhash64("doc_id", "text", "draw")
    passages = (
        docs.filter("lang is not null and trim(text) != ''")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(per_document))))
        .select("lang", draw.alias("order"), F.substring("text", (F.pmod(draw, F.length("text")) + 1).cast("int"), F.lit(WINDOW)).alias("passage"))
    )
    first = Window.partitionBy("lang").orderBy("order", "passage")
    chosen = passages.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= per_language)
    return sorted((row.lang, row.passage) for row in chosen.select("lang", "passage").collect())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language, from the text alone.

    A null text and one without a letter are ``und`` with score 0, as is every text if the model
    knows no language. Columns with these names are replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        best, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(scores)], ["lang", "score"])

    # Or else a later filter on the language would be pushed below, with a second run of the network.
    predicted = predicted.asNondeterministic()
    carried, restored = hidden(docs, "lang_pred", "score")
    known = has_letter(F.col("text")) & F.lit(bool(model.languages))
    found = docs.select(*carried, known.alias("known"), (predicted("text") if model.languages else F.lit(None).cast("struct<lang: string, score: double>")).alias("found"))
    return found.select(
        *restored,
        F.when(F.col("known"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("known"), F.least(F.col("found.score"), F.lit(1.0))).otherwise(0.0).alias("score"),
    )
