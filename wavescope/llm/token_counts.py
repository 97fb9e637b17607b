"""Numbers of tokens of documents under a byte-level BPE model, without their
ids.

Texts are cut into the pieces that BPE works on.  Each distinct piece of the
corpus is tokenized once, and its number of tokens is summed over the documents.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavescope.llm.bpe import PLAIN, SPACE, byte_characters
from wavescope.llm.tables import documents, store
from wavescope.llm.term_sums import count_terms, sum_terms

TOKEN_LIMIT = 512
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


@functools.lru_cache(maxsize=1)
def _library(definition: str) -> tuple[Tokenizer, dict[str, int], regex.Pattern | None]:
    own = Tokenizer.from_str(definition)
    special = {t.content: i for i, t in own.get_added_tokens_decoder().items()}
    return own, special, regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None


def pieces(definition: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into pieces; special tokens are pieces."""

    def split(text: str) -> list[str]:
        own, _, special = _library(definition)
        found = []
        for i, part in enumerate(special.split(text) if special else [text]):
            if i % 2:
                found.append(part)
            elif PLAIN.fullmatch(part):
                found += PIECE.findall(part)
            else:
                found += [part[a:b] for _, (a, b) in own.pre_tokenizer.pre_tokenize_str(part)]
        return found

    return split


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Number of tokens of each text, as the tokenizers library counts them
    without begin or end tokens; special tokens written in a text count as such.

    definition: a tokenizer file's JSON text, of a byte-level BPE model without
    a normalizer.  docs: doc_id, text; other columns are ignored.  Null counts
    as empty text, which has no tokens.  Returns doc_id, n_tokens for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, special, _ = _library(definition)
        characters = byte_characters()
        for batch in batches:
            count = []
            for piece in batch.column("term").to_pylist():
                symbols = "".join(map(characters.__getitem__, piece.encode()))
                count.append(1.0 if piece in special else float(len(own.model.tokenize(symbols))))
            yield pa.RecordBatch.from_arrays([batch.column("term"), batch.column("n"), pa.array(count)], names=["term", "n", "n_tokens"])

    split = pieces(definition)
    distinct = count_terms(docs, split)
    measured = store(distinct.mapInArrow(measure, "term string, n long, n_tokens double"), "piece-tokens")
    return sum_terms(docs, split, measured, ["n_tokens"]).select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"))


def byte_model(folder: str | None = None) -> str:
    """The byte-level BPE model's definition, from the tokenizers' folder
    (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is longer than
    a model's window of TOKEN_LIMIT tokens."""
    docs = documents(spark, folder)
    size = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return size.join(count_tokens(docs, byte_model()), "doc_id").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
