"""Byte-pair encoding and decoding of documents with a word-level BPE model.

Each distinct word is encoded once per batch: a greedy longest match proposes
its tokens, and merge rules tell for every two neighbours whether BPE would
have left them apart.  A word whose neighbours all agree is encoded right; the
others, few, are merged rule by rule.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavescope.llm.tables import documents
from wavescope.llm.words import SLICE_BYTES, kept_in_worker, release_memory, slices

# Unicode white space.
SPACE = r"\t-\r \x85\xa0  -     　"
# Texts of these characters only are cut into words here; normal forms and
# character classes of others are left to the tokenizer's own rules.
PLAIN = regex.compile("[\x00-įı-ɏ‐-‧€]*")
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
KEPT_WORDS = 600_000
SHORT_WORD = 64


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """A BPE model that marks word ends, from a tokenizer file's JSON text."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        self.library = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        self.longest: dict[str, int] = {}  # length of the longest token by its first two characters
        for token in self.vocabulary:
            self.longest[token[:2]] = max(len(token), self.longest.get(token[:2], 1))
        self.characters = byte_characters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        size = len(self.names)
        left = np.array([self.vocabulary[a] for a, _ in pairs])
        right = np.array([self.vocabulary[b] for _, b in pairs])
        made = np.array([self.vocabulary[a + b] for a, b in pairs])
        self.made = made.tolist()
        self.rank = {pair: i for i, pair in enumerate(zip(left.tolist(), right.tolist(), strict=True))}
        order = np.argsort(left * size + right)
        self.size, self.codes, self.code_rank = size, (left * size + right)[order], order
        # the merge that made each token, -1 for single bytes
        self.made_by = np.full(size, -1)
        self.made_by[made[::-1]] = np.arange(len(pairs))[::-1]
        self.left, self.right = left, right
        self.known: dict[str, tuple[bytes, str]] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        found = []
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            elif PLAIN.fullmatch(part):
                found += WORD.findall(part.lower())
            else:
                normal = self.library.normalizer.normalize_str(part)
                found += [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def symbols(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(map(self.characters.__getitem__, word.encode()))

    def propose(self, symbols: str) -> list[int]:
        """Longest known token, again and again from the left."""
        tokens, at, n, known, longest = [], 0, len(symbols), self.vocabulary, self.longest
        while at < n:
            for upto in range(min(n, at + longest.get(symbols[at : at + 2], 1)), at, -1):
                token = known.get(symbols[at:upto] + self.end if upto == n else symbols[at:upto])
                if token is not None:
                    break
            tokens.append(token)
            at = upto
        return tokens

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each two neighbouring tokens, whether BPE leaves them apart.

        Both are taken back merge by merge, latest first.  If a rule joins what
        touches across the border earlier than the merge just taken back, it
        would have been applied instead."""
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        limit = np.full(len(a), len(self.codes))
        while len(live):
            code = a * self.size + b
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            crossed = (self.codes[at] == code) & (self.code_rank[at] < limit)
            good[live[crossed]] = False
            by_a, by_b = self.made_by[a], self.made_by[b]
            more = ~crossed & (np.maximum(by_a, by_b) >= 0)
            live, a, b, by_a, by_b = live[more], a[more], b[more], by_a[more], by_b[more]
            first = by_a > by_b
            # of equal merges the left one comes first
            limit = np.where(first, by_a, by_b + 1)
            a, b = np.where(first, self.right[by_a], a), np.where(first, b, self.left[by_b])
        return good

    def merge(self, symbols: str) -> list[int]:
        """Exact BPE: apply the merge of lowest rank, leftmost first."""
        tokens = [self.vocabulary[c] for c in symbols[:-1]] + [self.vocabulary[symbols[-1] + self.end]]
        if len(tokens) > SHORT_WORD:
            return self.merge_long(tokens)
        rank, made, never = self.rank.get, self.made, len(self.made)
        ranks = [rank(pair, never) for pair in itertools.pairwise(tokens)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i : i + 2] = [made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
        return tokens

    def merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a heap of possible merges, for words of any length."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = tokens[i], tokens[after[i]]
                if pair in self.rank:
                    heapq.heappush(heap, (self.rank[pair], i, *pair))

        for i in range(len(tokens)):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = self.made[rank], -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [t for t in tokens if t >= 0]

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.kept_words:
            self.known, new = {}, list(words)
        symbols = [self.symbols(w) for w in new]
        proposed = [[self.special[w]] if w in self.special else self.propose(s) for w, s in zip(new, symbols, strict=True)]
        tokens = np.array([t for x in proposed for t in x], np.int64)
        word_of = np.repeat(np.arange(len(new)), [len(x) for x in proposed])
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, back = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        good = self.apart(pairs // self.size, pairs % self.size)[back]
        for i in np.unique(word_of[inner[~good]]).tolist():
            proposed[i] = self.merge(symbols[i])
        for word, x in zip(new, proposed, strict=True):
            self.known[word] = (array("I", x).tobytes(), " ".join([self.names[t] for t in x]))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Of each text: the tokens' ids, and the decoded text."""
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split))
        for found in split:
            parts = [self.known[w] for w in found]
            yield b"".join([ids for ids, _ in parts]), " ".join([decoded for _, decoded in parts])


@kept_in_worker
@functools.lru_cache(maxsize=1)
def encoder(definition: str, kept_words: int = KEPT_WORDS) -> WordEncoder:
    return WordEncoder(definition, kept_words)


def encode_documents(
    docs: DataFrame, definition: str, kept_words: int = KEPT_WORDS, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Token ids of each text and the text they decode to.

    definition: a tokenizer file's JSON text, of a BPE model with word ends and
    no decoder, whose tokens decode to their names joined by spaces.  No
    begin or end token is added; special tokens written in a text count as such.

    kept_words, slice_bytes: how many words' tokens a worker keeps, and how much
    text it encodes at once; less takes less memory and more time.

    docs: doc_id, text; other columns are ignored.  Null counts as empty text,
    which has no tokens.  Returns one row per document: doc_id, n_tokens,
    token_ids (unsigned 32-bit little-endian integers, joined), decoded."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition, kept_words)
        release_memory(but=encoder)
        for batch in batches:
            for part in slices(batch, size=slice_bytes):
                ids, decoded = zip(*own.encode([x or "" for x in part.column("text").to_pylist()]), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary, decoded string")


def word_model(folder: str | None = None) -> str:
    """The word-level BPE model's definition, from the tokenizers' folder
    (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and decoded text."""
    return encode_documents(documents(spark, folder), word_model()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
