"""Code lengths of documents by context-tree weighting over bytes.

Each byte is eight binary decisions.  For each decision there is one
Krichevsky-Trofimov estimate for every context of zero to DEPTH preceding bytes,
and the tree weighs shorter against longer contexts by how well each explains
the training text.  Contexts run on across words, from the start of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.tables import documents, store
from wavescope.llm.term_sums import count_terms, sum_terms
from wavescope.llm.words import slices

DEPTH = 5
STRINGS_PER_BLOCK = 4_000_000
COUNTED_BYTES = 4 << 20
TRAINING = "training"
END = "\n"  # ends a document; words have no white space


def document_words(text: str) -> list[str]:
    """Words between ASCII white space, A-Z lower-cased, then the end."""
    return [w.decode() for w in text.encode().lower().split()] + [END]


def byte_strings(texts: pa.Array, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, that byte and the `depth` before it as one
    number, the latest context byte first and the byte itself last; and the text
    it belongs to.  A text is its words, each with a space after it, then the
    end; before it stand the ends of others."""
    before = END.encode() * depth
    runs = [before + b" ".join([*(x.as_py() or "").encode().lower().split(), END.encode()]) for x in texts]
    size = np.array([len(x) for x in runs], np.int64)
    data = np.frombuffer(b"".join(runs), np.uint8).astype(np.int64)
    number = data.copy()
    for back in range(1, depth + 1):
        number[back:] |= data[:-back] << (8 * (depth + 1 - back))
    text = np.repeat(np.arange(len(size)), size)
    own = np.arange(len(data)) - (np.cumsum(size) - size)[text] >= depth
    return number[own], text[own]


def count_strings(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Every string of `depth` + 1 bytes in the running texts, with its
    occurrences in those to learn from.  docs: text, learned (boolean).  Returns
    string, n (0 for strings that only other texts have)."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        string, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        return string, np.bincount(place, np.concatenate([n for _, n in parts]), len(string))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in (part for whole in batches for part in slices(whole, size=COUNTED_BYTES)):
            string, text = byte_strings(batch.column("text"), depth)
            parts.append(merge([(string, np.asarray(batch.column("learned").cast(pa.int8()))[text])]))
            if sum(len(x) for x, _ in parts) > STRINGS_PER_BLOCK:
                parts = [merge(parts)]
                if len(parts[0][0]) > STRINGS_PER_BLOCK // 2:
                    yield from flush(parts.pop())
        if parts:
            yield from flush(merge(parts))

    def flush(counted: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(counted[0]), pa.array(counted[1].astype(np.int64))], names=["string", "n"])

    learned = F.coalesce("learned", F.lit(False)).alias("learned")
    counts = docs.select("text", learned).mapInArrow(count, "string long, n long")
    return store(counts.groupBy("string").agg(F.sum("n").alias("n")), "byte-strings")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0 (Stirling's series)."""
    shift = sum(np.log(x + i) for i in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(string: np.ndarray, count: np.ndarray, root: dict | None = None):
    """Context-tree weighting of the byte strings that share their latest
    context byte.

    Without `root`, returns what the root needs of this subtree: for each of the
    255 decisions, the zeros, the ones and the subtree's log probability.  With
    it, the log10 probability of each string's last byte after its context."""
    totals = np.zeros((256, 3))
    score = np.zeros(len(string))
    for bit in range(8):
        before = (string & 0xFF) >> (8 - bit) | 1 << bit  # bits decided so far, after a leading 1
        one = (string >> (7 - bit)) & 1
        node = (string >> 8) << 8 | before
        step = np.arange(len(string))
        levels, below = [], None
        for _ in range(DEPTH):
            keys, parent = np.unique(node, return_inverse=True)
            if below is None:
                zeros = np.bincount(parent, count * (1 - one), len(keys))
                ones = np.bincount(parent, count * one, len(keys))
                own = log_estimate(zeros, ones)
                share, mixed = np.ones(len(keys)), own
            else:
                zeros, ones = np.bincount(parent, zeros, len(keys)), np.bincount(parent, ones, len(keys))
                children = np.bincount(parent, below, len(keys))
                own = log_estimate(zeros, ones)
                share = 1 / (1 + np.exp(np.clip(children - own, -700, 700)))
                mixed = np.logaddexp(own, children) - np.log(2)
            step = parent[step]
            levels.append((step, zeros, ones, share))
            below = mixed
            node = (keys >> 16) << 8 | keys & 0xFF
        if root is None:
            place = keys & 0xFF
            totals[place] += np.column_stack([zeros, ones, below])
            continue
        likely, seen = np.zeros(len(string)), np.zeros(len(string), bool)
        for step, zeros, ones, share in levels:
            total = (zeros + ones)[step]
            estimate = (np.where(one, ones[step], zeros[step]) + 0.5) / (total + 1)
            # a context that training text lacks predicts as the next shorter one
            likely = np.where(seen, share[step] * estimate + (1 - share[step]) * likely, estimate)
            seen = total > 0
        zeros, ones, share = root["zeros"][before], root["ones"][before], root["share"][before]
        estimate = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
        score += np.log10(np.where(seen, share * estimate + (1 - share) * likely, estimate))
    return totals if root is None else score


def _subtree(table: pa.Table) -> pa.Table:
    totals = weigh(table.column("string").to_numpy(), table.column("n").to_numpy())
    return pa.table({"node": np.arange(256), "zeros": totals[:, 0], "ones": totals[:, 1], "below": totals[:, 2]})


def byte_scores(counts: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each string after those before it.
    counts: a stored table string, n (see `count_strings`).  Returns string, n,
    score."""
    latest = F.shiftright("string", 8 * DEPTH)
    sums = (
        counts.groupBy(latest.alias("latest"))
        .applyInArrow(_subtree, "node long, zeros double, ones double, below double")
        .groupBy("node")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))
        .toPandas()
        .set_index("node")
        .reindex(range(256), fill_value=0.0)
    )
    zeros, ones = sums["zeros"].to_numpy(), sums["ones"].to_numpy()
    gap = np.clip(sums["below"].to_numpy() - log_estimate(zeros, ones), -700, 700)
    root = {"zeros": zeros, "ones": ones, "share": 1 / (1 + np.exp(gap))}

    def score(table: pa.Table) -> pa.Table:
        string, n = table.column("string"), table.column("n")
        return pa.table({"string": string, "n": n, "score": weigh(string.to_numpy(), n.to_numpy(), root)})

    return counts.groupBy(latest.alias("latest")).applyInArrow(score, "string long, n long, score double")


def score_texts(docs: DataFrame, scores: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Sum over the bytes of each running text of their scores.  scores: a stored
    table string, score that has every string of the texts.  It goes to the tasks
    in blocks of bounded size, one after the other, and each block's sums are
    stored before the next.  Returns doc_id, score, n_bytes."""
    blocks = max(1, -(-scores.count() // STRINGS_PER_BLOCK))
    sums = []
    for block in range(blocks):
        part = scores.filter(F.pmod(F.xxhash64("string"), F.lit(blocks)) == block).select("string", "score").toArrow().sort_by("string")
        known, value = part.column("string").to_numpy(), part.column("score").to_numpy()

        def add(batches: Iterator[pa.RecordBatch], known=known, value=value) -> Iterator[pa.RecordBatch]:
            for batch in (x for whole in batches for x in slices(whole)):
                string, text = byte_strings(batch.column("text"), depth)
                string, place = np.unique(string, return_inverse=True)
                at = np.minimum(np.searchsorted(known, string), len(known) - 1)
                score = np.where(known[at] == string, value[at], 0.0)[place]
                total, size = np.bincount(text, score, batch.num_rows), np.bincount(text, minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), pa.array(size)], names=["doc_id", "score", "n_bytes"])

        sums.append(store(docs.select("doc_id", "text").mapInArrow(add, "doc_id long, score double, n_bytes long"), "text-scores"))
    if blocks == 1:
        return sums[0]
    return reduce(DataFrame.unionAll, sums).groupBy("doc_id").agg(F.sum("score").alias("score"), F.max("n_bytes").alias("n_bytes"))


def score_documents(docs: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Log10 probabilities of whole texts under a context-tree model and under
    add-one word frequencies.

    A text is its words between ASCII white space, A-Z lower-cased, and an end,
    which counts as a token.  Null, empty and blank texts have the end only.

    docs: doc_id (unique), text, and kind: one of `kinds` for the documents to
    learn from, anything else or null for the others.  Returns one row per
    document: doc_id, n_tokens, n_known (tokens that the training text has),
    train_tokens, base_score (add-one frequencies), score (context trees).
    Without training documents every byte is equally likely."""
    words = store(
        count_terms(docs, document_words, kinds).withColumn("n_train", F.aggregate("by_kind", F.lit(0).cast("long"), lambda a, b: a + b)),
        "words",
    )
    total, distinct = words.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0)).first()
    values = store(
        words.select(
            "term",
            "n",
            F.log10((F.col("n_train") + 1) / F.lit(float(total + distinct + 1))).alias("base_score"),
            (F.col("n_train") > 0).cast("double").alias("n_known"),
        ),
        "word-scores",
    )
    counts = count_strings(docs.withColumn("learned", F.col("kind").isin(*kinds)))
    scores = score_texts(docs, store(byte_scores(counts), "byte-scores"))
    return sum_terms(docs, document_words, values, ["n_known", "base_score"]).join(scores, "doc_id").select(
        "doc_id",
        F.col("n_terms").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores under models of six sevenths of the documents,
    chosen by a checksum of the id; `held_out` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(documents(spark, folder).withColumn("kind", F.when(~held_out, TRAINING)), (TRAINING,))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
