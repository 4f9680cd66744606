"""Token counts of whole texts, from a tokenizer file of the ``tokenizers`` library.

Texts are cut at safe boundaries, before a space that a non-white character follows. No token of
a word-splitting or byte-level tokenizer reaches across such a place, so the pieces' tokens, put
together, are the text's. Pieces that recur are encoded once and looked up from then on; the others of a
text are encoded together. The table of pieces is emptied at a fixed size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasework.llm.text import slices

MOST_KEPT = 300_000
LONGEST_KEPT = 64
_BOUNDARY = re.compile(r" (?=\S)")
_SPACE_BEFORE_WHITE = [" " + c for c in map(chr, range(0x3001)) if c.isspace()]


def pieces(text: str) -> list[str]:
    """Parts of a text that, joined by spaces, give it back, and that a tokenizer can take one by one."""
    return _BOUNDARY.split(text) if any(x in text for x in _SPACE_BEFORE_WHITE) else text.split(" ")


class TokenCounter:
    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.kept: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.kept) > MOST_KEPT:
            self.kept = {}
        parts = [pieces(t) for t in texts]
        often = [p for p, n in Counter(chain.from_iterable(p[1:] for p in parts)).items()
                 if n > 1 and len(p) <= LONGEST_KEPT and p not in self.kept]
        self.kept.update(zip(often, self._lengths([" " + p for p in often]), strict=True))
        known, rest = [], []
        for part in parts:
            found = [self.kept.get(p) for p in part[1:]]
            known.append(sum(n for n in found if n is not None))
            rest.append(" ".join([part[0], *(p for p, n in zip(part[1:], found, strict=True) if n is None)]))
        return [a + b for a, b in zip(known, self._lengths(rest), strict=True)]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(tokenizer_json)


def _counts(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)),
                     pa.array(counter.count(texts.fill_null("").to_pylist()), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    No begin, end or padding tokens are added and nothing is cut off; special strings inside a text count
    as the tokenizer takes them by default. Null counts as an empty text. Each input row gives one row,
    repeated ones too. Only lengths leave the Python workers. The tokenizer file is read where the job is
    planned and sent along; its size doesn't depend on the data.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(_counts(Path(tokenizer_path).read_text(encoding="utf-8")), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
