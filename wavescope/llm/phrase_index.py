"""Exact and near occurrences of test-set phrases in documents.

Documents are indexed where they lie: each run of texts gets a positional
inverted index of the words that the phrases use.  A phrase is looked up from
its rarest word there, and the posting lists of its other words, moved by their
offsets, are intersected with the places found so far.  No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescope.llm.tables import documents, store
from wavescope.llm.words import NOT_A_LETTER, slices, words

PHRASE_WORDS = 10
BLOCK_BYTES = 4 << 20


class Phrases(NamedTuple):
    """terms[i, :length[i]] are the numbers of phrase i's words in the sorted
    `vocabulary` of word hashes; it stems from item number item[i]."""

    vocabulary: np.ndarray
    terms: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list


def phrases(items: pa.Table, size: int = PHRASE_WORDS) -> Phrases:
    """All runs of `size` words of each item; an item with fewer words, but not
    none, is one phrase.  items: item_id, text."""
    names = items.column("item_id").cast(pa.string()).to_pylist()
    found = words(items.column("text").combine_chunks(), NOT_A_LETTER)
    vocabulary = np.unique(found.hashes)
    numbers = np.searchsorted(vocabulary, found.hashes)
    terms, length, item = [], [], []
    for i in range(len(names)):
        own = numbers[found.first[i] : found.first[i + 1]]
        for start in range(max(1, len(own) - size + 1) if len(own) else 0):
            run = own[start : start + size]
            terms.append(np.pad(run, (0, size - len(run))))
            length.append(len(run))
            item.append(i)
    table = np.array(terms, dtype=np.int64).reshape(-1, size)
    return Phrases(vocabulary, table, np.array(length, np.int64), np.array(item, np.int64), names)


def occurrences(hashes: np.ndarray, text_of: np.ndarray, wanted: Phrases, slack: int = 0):
    """Where phrases occur among consecutive words: (phrase, place of its first
    word).  With slack, each word may stand up to `slack` words from its place
    relative to the phrase's rarest word (a proximity match)."""
    none = np.zeros(0, np.int64)
    if not len(wanted.vocabulary) or not len(hashes):
        return none, none
    maybe = np.zeros(1 << 16, bool)
    maybe[(wanted.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    places = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    term = np.minimum(np.searchsorted(wanted.vocabulary, hashes[places]), len(wanted.vocabulary) - 1)
    real = wanted.vocabulary[term] == hashes[places]
    # the index: postings of all terms in one sorted array of (term, place)
    width = np.int64(len(hashes) + 2 * (slack + wanted.terms.shape[1]) + 1)
    postings = np.sort(term[real] * width + places[real])
    begin = np.searchsorted(postings, np.arange(len(wanted.vocabulary) + 1) * width)
    count = np.diff(begin)
    frequency = np.where(np.arange(wanted.terms.shape[1]) < wanted.length[:, None], count[wanted.terms], np.iinfo(np.int64).max)
    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    live = np.flatnonzero(frequency.min(axis=1) > 0)
    rare = rarest_first[live, 0]
    first_term = wanted.terms[live, rare]
    many = count[first_term]
    phrase = np.repeat(live, many)
    within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    start = postings[np.repeat(begin[first_term], many) + within] % width - np.repeat(rare, many)
    last = start + wanted.length[phrase] - 1
    fits = (start >= 0) & (last < len(hashes))
    phrase, start, last = phrase[fits], start[fits], last[fits]
    fits = text_of[start] == text_of[last]
    phrase, start = phrase[fits], start[fits]
    for rank in range(1, wanted.terms.shape[1]):
        offset = rarest_first[phrase, rank]
        low = wanted.terms[phrase, offset] * width + np.maximum(start + offset - slack, 0)
        at = np.searchsorted(postings, low)
        near = postings[np.minimum(at, len(postings) - 1)]
        ok = (at < len(postings)) & (near <= wanted.terms[phrase, offset] * width + start + offset + slack)
        if slack:
            ok &= text_of[np.minimum(near % width, len(text_of) - 1)] == text_of[start]
        ok |= wanted.length[phrase] <= rank
        phrase, start = phrase[ok], start[ok]
    return phrase, start


def _match_texts(wanted: Phrases, slack: int):
    """Add one block's matches to `marks` (a bit for each word hit so far) and
    `items` of every text."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), NOT_A_LETTER)
                size = np.diff(found.first)
                text_of = np.repeat(np.arange(part.num_rows), size)
                phrase, start = occurrences(found.hashes, text_of, wanted, slack)
                edges = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + wanted.length[phrase], -1)
                hit = np.cumsum(edges[:-1]) > 0
                items = [set(x or ()) for x in part.column("items").to_pylist()]
                for text, item in set(zip(text_of[start].tolist(), wanted.item[phrase].tolist(), strict=True)):
                    if wanted.names[item] is not None:
                        items[text].add(wanted.names[item])
                marks, n_hit = [], []
                for i, before in enumerate(part.column("marks").to_pylist()):
                    own = hit[found.first[i] : found.first[i + 1]]
                    if before:
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                    n_hit.append(int(own.sum()))
                    marks.append(np.packbits(own).tobytes() if n_hit[-1] else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(marks, pa.binary()),
                     pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(size, pa.int64()),
                     pa.array(n_hit, pa.int64())],
                    names=["doc_id", "text", "marks", "items", "n_words", "n_hit"],
                )

    return match


def _blocks(items: DataFrame) -> Iterator[pa.Table]:
    """The test items in tables of about BLOCK_BYTES of text; at least one."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield pa.table({"item_id": pa.array(ids, pa.string()), "text": pa.array(texts, pa.string())})
            ids, texts, size = [], [], 0
    yield pa.table({"item_id": pa.array(ids, pa.string()), "text": pa.array(texts, pa.string())})


def phrase_matches(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, slack: int = 0) -> DataFrame:
    """How much of each document consists of phrases from test items.

    A phrase is `size` consecutive words of an item; an item with fewer words
    is one phrase.  slack > 0 also finds phrases whose words stand up to that
    many words off their places.  Words are runs of letters, digits and
    non-ASCII characters, with A-Z lower-cased.

    docs: doc_id, text; items: item_id, text; other columns are ignored, equal
    item ids are one item, and items without an id mark words but are not
    listed.  Null and empty texts have no words.  Returns one row per document:
    doc_id, n_words, n_hit (words inside any occurrence), items (sorted ids).

    A task holds the phrases of one block of items (BLOCK_BYTES of text).  A
    larger test set is matched block after block, each adding to the marks of
    the ones before."""
    marked = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("marks"), F.lit(None).cast("array<string>").alias("items"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, marks binary, items array<string>, n_words long, n_hit long"
    for number, block in enumerate(_blocks(items)):
        if number:
            marked = store(marked, "phrase-marks")
        marked = marked.select("doc_id", "text", "marks", "items").mapInArrow(_match_texts(phrases(block, size), slack), schema)
    return marked.select("doc_id", "n_words", "n_hit", "items")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the share of its words that stem from benchmark
    items, and a digest of those items."""
    found = phrase_matches(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
