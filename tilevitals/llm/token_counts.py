"""Exact token counts, for budgets and length limits, at a fraction of the cost of tokenizing.

Most words in a corpus are a single token. Before the job starts, the merges are applied to every vocabulary string
to find those that encode to a single token; being in the vocabulary does not guarantee that. A pre-token that
matches one of them counts as 1, so merges only run on the remaining pre-tokens.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tilevitals.llm.arrays import lengths_to_offsets
from tilevitals.llm.documents import (
    apply_text_udf,
    share,
    sanitize_text,
    with_struct_fields,
)
from tilevitals.llm.tokenizing import LOWER_CASE_WORDS, ChunkTokenizer, to_byte_alphabet
from tilevitals.llm.words import to_flat_bytes

LATIN_WORD = re.compile(r"[ \t\r\n]*([A-Za-zÀ-ÖØ-öø-ÿ]+)")


class TokenCounter(ChunkTokenizer):
    def __init__(self, path: str) -> None:
        super().__init__(path)
        if not self.specials_are_literal:
            raise ValueError(
                "Added tokens that are normalised, stripped or bound to words are not supported"
            )
        model = self.library.model
        word_suffix = getattr(model, "end_of_word_suffix", None) or ""
        vocab_strings = {
            token.removesuffix(word_suffix)
            for token in self.library.get_vocab(with_added_tokens=False)
        }
        self.whole_tokens = frozenset(
            string for string in vocab_strings if len(model.tokenize(string)) == 1
        )
        self._special = re.compile(
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._words_are_pre_tokens = self.set_up == LOWER_CASE_WORDS

    def pre_tokens(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text that contains no special tokens."""
        if self._words_are_pre_tokens and (word_match := LATIN_WORD.fullmatch(text)):
            return [to_byte_alphabet(word_match[1].lower())]
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _count_chunks(self, chunks: list[str]) -> list[bytes]:
        tokenize = self.library.model.tokenize
        whole_tokens = self.whole_tokens
        counts = []
        for chunk in chunks:
            parts = self._special.split(chunk)
            count = len(parts) - 1
            for part in parts:
                for pre_token in self.pre_tokens(part):
                    count += (
                        1 if pre_token in whole_tokens else len(tokenize(pre_token))
                    )
            counts.append(count.to_bytes(8, "little"))
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        counts, indices, text_offsets = self.by_chunk(texts, self._count_chunks)
        return np.diff(
            lengths_to_offsets(np.frombuffer(to_flat_bytes(counts)[0], "<i8")[indices])[
                text_offsets
            ]
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens > limit`) columns without a shuffle.

    Counts match the `tokenizers` library for the given file, without added tokens, padding or truncation. A special
    token inside a text counts as one token. A null text has 0 bytes and 0 tokens.
    """
    counter = share(docs.sparkSession, TokenCounter(tokenizer_path))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        n_tokens = counter.value.count(texts)
        return [pc.binary_length(texts).to_numpy(), n_tokens, n_tokens > limit]

    return with_struct_fields(
        docs,
        apply_text_udf(
            count_batch,
            "n_bytes bigint, n_tokens bigint, over_limit boolean",
            sanitize_text(),
        ),
    )
