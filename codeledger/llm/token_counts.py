"""Exact token counts without merging most words.

A vocabulary string that encodes alone as one token does so wherever the split
pattern finds it, because merges never cross the pattern's pieces. Those strings
are proven once; texts then cost a lookup for each piece, and only the other
pieces are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from codeledger.llm.pretokens import Memo, words_with_space
from codeledger.llm.texts import slices, text_rows
from codeledger.llm.vocabulary import Vocabulary


class Counter:
    """Counts tokens of texts as the tokenizers library does for one tokenizer file."""

    def __init__(self, tokenizer_json: str, single: frozenset[str]):
        self.vocabulary, self.single = Vocabulary(tokenizer_json), single
        self.counts = Memo(self._word)

    def _word(self, word: str) -> int:
        if word in self.single:
            return 1
        if word[-1:] in ".,!" and word[-2:-1].isalpha() and word[:-1] in self.single:
            return 2  # a letter and a mark are never in one piece
        return len(self.vocabulary.merging.encode_ordinary(word))

    def count(self, text: str) -> int:
        parts = self.vocabulary.parts(text)
        return sum(1 if part in self.vocabulary.special else sum(map(self.counts.__getitem__, words_with_space(part))) for part in parts)


def single_token_strings(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary strings that are one piece of the split pattern and encode alone as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t]
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    alone = (t for t, e in zip(texts, found, strict=True) if len(e) == 1 and t not in special)
    return frozenset(t for t in alone if len(tokenizer.pre_tokenizer.pre_tokenize_str(t)) == 1)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str, single: frozenset[str]) -> Counter:
    return Counter(tokenizer_json, single)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every whole text.

    Counts are those of the tokenizers library without added tokens; a special
    string inside a text counts as the library takes it. Null and empty texts
    have 0 bytes and 0 tokens; repeated rows and null ids give a row each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    # Both are of the vocabulary's fixed size, a few megabytes.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, single_token_strings(tokenizer_json)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*shared.value)
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            counts = [counter.count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = text_rows(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
