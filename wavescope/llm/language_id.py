"""Languages of documents, from a bidirectional gated recurrent network over
bytes.

The network is trained here, in numpy, by backpropagation through time on
passages of labelled documents.  It gives every byte of a text a probability for
each language; a document's probabilities are the means over its bytes.  Gates
and states use piecewise linear activations, which cost little for each byte.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.tables import documents
from wavescope.llm.words import slices, text_bytes

UNDETERMINED = "und"
STATE = 8
TRAINING_DOCUMENTS = 4000  # the most labelled documents to learn from
PASSAGE = 64
ROUNDS, BATCH, RATE = 240, 96, 0.015
RUN = 128  # bytes read from a fresh state
PROBABILITY_STEPS = 1000  # thresholds to choose from
LETTER = regex.compile(r"\p{L}")


class Direction(NamedTuple):
    """One reading direction: what a byte [3, 256, STATE] and the state before it
    [3, STATE, STATE] add to update gate, reset gate and proposed state."""

    byte: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    labels: list[str]
    directions: tuple[Direction, Direction]
    output: np.ndarray
    bias: np.ndarray


def read(way: Direction, text: np.ndarray, backwards: bool) -> np.ndarray:
    """The state at every position [position, row, STATE] of bytes
    [position, row]."""
    length, rows = text.shape
    states = np.empty((length, rows, STATE), np.float32)
    before = np.zeros((rows, STATE), np.float32)
    given, kept = np.empty((2, 3, rows, STATE), np.float32)
    for t in range(length - 1, -1, -1) if backwards else range(length):
        np.take(way.byte, text[t], axis=1, out=given, mode="clip")
        np.matmul(before, way.state, out=kept)
        update, reset, proposed = given
        given[:2] += kept[:2]
        np.clip(given[:2], 0, 1, out=given[:2])
        kept[2] *= reset
        proposed += kept[2]
        np.clip(proposed, -1, 1, out=proposed)
        proposed -= before
        proposed *= update
        before = np.add(before, proposed, out=states[t])
    return states


def position_probabilities(net: Network, text: np.ndarray) -> np.ndarray:
    """Probabilities [language, position, row] for bytes [position, row]."""
    scores = net.bias
    for number, way in enumerate(net.directions):
        weights = net.output[number * STATE : (number + 1) * STATE]
        scores = scores + read(way, text, backwards=number == 1).reshape(-1, STATE) @ weights
    scores = np.ascontiguousarray(scores.T)
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *text.shape)


def gradients(net: Network, text: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy of all positions, for each parameter in the
    order of `parameters`."""
    length, rows = text.shape
    error = np.moveaxis(position_probabilities(net, text), 0, -1).copy()
    error[:, np.arange(rows), label] -= 1
    error /= length * rows
    found = []
    output = np.zeros_like(net.output)
    for number, way in enumerate(net.directions):
        weights = slice(number * STATE, (number + 1) * STATE)
        states = read(way, text, backwards=number == 1)
        output[weights] = np.tensordot(states, error, ((0, 1), (0, 1)))
        ahead = 1 if number == 0 else -1
        before = np.zeros_like(states)
        before[slice(1, None) if number == 0 else slice(None, -1)] = states[slice(None, -1) if number == 0 else slice(1, None)]
        # all gates again, for all positions at once
        kept = before[None] @ way.state[:, None]
        raw = way.byte[:, text] + kept
        proposal = raw[2] - kept[2] + np.clip(raw[1], 0, 1) * kept[2]
        update, reset = np.clip(raw[:2], 0, 1)
        step = np.clip(proposal, -1, 1) - before
        open_ = np.stack([step * (np.abs(raw[0] - 0.5) < 0.5), kept[2] * (np.abs(raw[1] - 0.5) < 0.5), update * (np.abs(proposal) < 1)])
        from_output = error @ net.output[weights].T
        inputs = np.empty_like(raw)
        through = np.empty_like(raw)
        back = np.zeros((rows, STATE), error.dtype)
        turned = way.state.transpose(0, 2, 1)
        for t in range(length)[::-ahead]:
            back = back + from_output[t]
            inputs[2, t] = back * open_[2, t]
            inputs[1, t] = inputs[2, t] * open_[1, t]
            inputs[0, t] = back * open_[0, t]
            through[:, t] = inputs[:, t]
            through[2, t] *= reset[t]
            back = back * (1 - update[t]) + (through[:, t] @ turned).sum(axis=0)
        d_byte = (np.arange(256)[:, None] == text.ravel()).astype(np.float32) @ inputs.reshape(3, -1, STATE)
        d_state = before.reshape(-1, STATE).T @ through.reshape(3, -1, STATE)
        found += [d_byte, d_state]
    return [*found, output, error.sum(axis=(0, 1))]


def parameters(net: Network) -> list[np.ndarray]:
    return [x for way in net.directions for x in way] + [net.output, net.bias]


def train(texts: list[bytes], languages: list[str], seed: int = 1) -> Network:
    """A network that tells the languages of the given passages apart (Adam)."""
    labels = sorted(set(languages))
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    ways = tuple(Direction(draw(3, 256, STATE), draw(3, STATE, STATE)) for _ in range(2))
    for way in ways:  # gates start half open
        way.byte[:2] = way.byte[:2] / 4 + np.float32(0.5)
        way.state[:2] /= 4
    net = Network(labels, ways, draw(2 * STATE, len(labels)), np.zeros(len(labels), np.float32))
    label = np.searchsorted(labels, languages)
    passages = np.frombuffer(b"".join(x[:PASSAGE].ljust(PASSAGE) for x in texts), np.uint8).reshape(-1, PASSAGE)
    # languages count alike, however many documents each has
    chance = 1 / np.bincount(label)[label]
    chance /= chance.sum()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters(net)]
    for t in range(1, ROUNDS + 1):
        pick = random.choice(len(label), BATCH, p=chance)
        rate = RATE * min(1, 2 * (1 - t / (ROUNDS + 1)))
        for p, g, (mean, square) in zip(parameters(net), gradients(net, passages[pick].T, label[pick]), moments, strict=True):
            mean += np.float32(0.1) * (g - mean)
            square += np.float32(0.01) * (g * g - square)
            p -= np.float32(rate) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + np.float32(1e-8))
    return net


def learn_languages(labelled: DataFrame) -> Network | None:
    """Train on a passage each of up to TRAINING_DOCUMENTS labelled documents,
    drawn by a hash of the id.  labelled: doc_id, text, lang; rows without text
    or lang are left out.  None if nothing remains."""
    length = F.length("text")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(length - PASSAGE, F.lit(1))) + 1
    # passages are cut before they are put in order, so that no whole text is sent
    passages = labelled.filter("lang is not null and length(text) > 0").select(
        "doc_id", "lang", F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("passage")
    )
    sample = passages.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("lang", F.col("passage").alias("text")).toArrow()
    if not sample.num_rows:
        return None
    return train([x.encode() for x in sample.column("text").to_pylist()], sample.column("lang").to_pylist())


def text_probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """Mean over each text's bytes of their languages' probabilities.  A text is
    read in runs of RUN bytes; the last one is padded, and padding is not counted."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    runs = -(-size // RUN)
    first = np.concatenate([[0], np.cumsum(runs)])
    text_of = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - offsets[text_of] + first[text_of] * RUN
    padded = np.full(first[-1] * RUN, 0x20, np.uint8)
    padded[place] = data
    chance = position_probabilities(net, np.ascontiguousarray(padded.reshape(-1, RUN).T))
    real = np.zeros(len(padded), np.float32)
    real[place] = 1
    chance *= real.reshape(-1, RUN).T
    by_run = chance.sum(axis=1).T
    totals = np.concatenate([np.zeros((1, len(net.labels))), np.cumsum(by_run, axis=0, dtype=np.float64)])
    return (totals[first[1:]] - totals[first[:-1]]) / np.maximum(size, 1)[:, None]


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most likely language of each whole text.

    labelled: doc_id, text, lang to learn from (see `learn_languages`).  docs:
    doc_id, text; other columns are ignored.  Returns one row per document:
    doc_id, lang_pred, score (its probability).  A null text or one without a
    letter is `und` with score 0, as is every text if no labelled one exists."""
    net = learn_languages(labelled)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 18):
                known = np.array([net is not None and bool(x) and LETTER.search(x) is not None for x in part.column("text").to_pylist()])
                language, score = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
                if known.any():
                    chance = text_probabilities(net, part.column("text").filter(pa.array(known)))
                    language[known] = np.array(net.labels, object)[chance.argmax(axis=1)]
                    score[known] = np.clip(chance.max(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def has_letter(text: str) -> Column:
    """True for texts that can be in a language."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def least_probability(judged: DataFrame) -> float:
    """The probability from which on predictions are trusted: that at which
    rejecting wrong predictions and keeping right ones makes the fewest mistakes,
    raised to the next one that a labelled document has.  So a text that is less
    certain than all labelled ones is not trusted either.  0 without any.

    judged: lang_pred, score, and lang, the true language; rows without one are
    left out."""
    step = F.floor(F.col("score") * PROBABILITY_STEPS).cast("int")
    gain = F.sum(F.when(F.col("lang_pred") == F.col("lang"), -1).otherwise(1))
    known = judged.filter((F.col("lang_pred") != UNDETERMINED) & F.col("lang").isNotNull())
    rows = known.groupBy(step.alias("step")).agg(gain.alias("gain")).orderBy("step").collect()
    best, total, least = 0, 0, rows[0].step if rows else 0
    for row, following in itertools.pairwise(rows):
        total += row.gain
        if total > best:
            best, least = total, following.step
    return least / PROBABILITY_STEPS


def held_out_third(doc_id: str = "doc_id") -> Column:
    """True for the third of documents, by a checksum of the id, that the
    language model does not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; `held_out` marks the documents to
    measure accuracy on."""
    docs = documents(spark, folder)
    found = identify_languages(docs, docs.filter(~held_out_third()))
    return found.select("doc_id", held_out_third().alias("held_out"), "lang_pred", "score")
