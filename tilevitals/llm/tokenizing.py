"""Run a `tokenizers` tokenizer over a corpus, caching results to avoid re-tokenizing repeated words.

Texts are split into *chunks* at boundaries that no token can span. Each distinct chunk is tokenized once, and the
result is cached in the Python worker. The output is identical to tokenizing whole texts.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tilevitals.llm.byte_cache import ByteCache
from tilevitals.llm.words import byte_class, to_flat_bytes, from_flat_bytes

# The two configurations, in tokenizer file format, for which every chunk boundary is known to be a token boundary.
BYTE_LEVEL = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}
LOWER_CASE_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100 onwards.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_ALPHABET = "".join(
    chr(0x100 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte)
    for byte in range(256)
)

SPACE = byte_class(rb"[ \t\r\n]")
LETTER = byte_class(rb"[A-Za-z]")
PUNCTUATION = '.,;:!?()[]{}"/=-'
# Leading bytes of one-, two- and three-byte UTF-8 characters that cannot be whitespace.
VISIBLE_LEADS = (
    byte_class(rb"[!-~]"),
    byte_class(rb"[\xC3-\xDF]"),
    byte_class(rb"[\xE0\xE4-\xEF]"),
)

# Cache memory per Python worker: 48 MB for short chunks and about 12 MB for longer ones.
CACHE_SLOTS = 750_000
REMEMBERED_CHUNKS = 60_000
MAX_CACHED_CHUNK_LENGTH = 40
CHUNKS_PER_CALL = 2048

ChunkFunction = Callable[[list[str]], list[bytes]]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def to_byte_alphabet(text: str) -> str:
    return codecs.charmap_decode(text.encode(), "strict", BYTE_ALPHABET)[0]


class ChunkTokenizer:
    """A tokenizer with a per-worker chunk cache. The tokenizer file is read once, on the driver."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if config["model"].get("dropout"):
            raise ValueError("A tokenizer with dropout has no fixed result")
        self.set_up = {key: config[key] for key in ("normalizer", "pre_tokenizer")}
        added_tokens = config["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        self.specials = [token["content"] for token in added_tokens]
        self.specials_are_literal = not any(
            token[flag] for token in added_tokens for flag in flags
        )
        special_chars = "".join(self.specials)
        is_known_config = self.set_up in (BYTE_LEVEL, LOWER_CASE_WORDS)
        self.may_cut = (
            is_known_config
            and self.specials_are_literal
            and not re.search(r"\s", special_chars)
        )
        self._marks = bytes(
            chr(value) in PUNCTUATION and chr(value) not in special_chars
            for value in range(256)
        )
        self._remembered: dict = {}

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("library", "_cache")
        }

    @cached_property
    def _cache(self) -> ByteCache:
        return ByteCache(CACHE_SLOTS)

    @cached_property
    def library(self) -> Tokenizer:
        # Each task has one core, and Spark already parallelises across tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks and the offsets of each text's first chunk, followed by the final end offset.

        Texts are split before whitespace that follows non-whitespace, and between a letter and a punctuation mark.
        With an unknown configuration, each text is a single chunk.
        """
        view, text_starts = to_flat_bytes(texts)
        data = bytes(view)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_starts] = True

        def match_bytes(table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(table), bool)

        if self.may_cut:
            is_space = match_bytes(SPACE)
            for length, lead_bytes in enumerate(VISIBLE_LEADS, 1):
                is_boundary[length:-1] |= (
                    is_space[length:] & match_bytes(lead_bytes)[:-length]
                )
            is_boundary[1:-1] |= match_bytes(self._marks)[1:] & match_bytes(LETTER)[:-1]
        offsets = np.flatnonzero(is_boundary)
        return from_flat_bytes(data, offsets, pa.large_string()), offsets.searchsorted(
            text_starts
        )

    def by_chunk(
        self, texts: pa.Array, compute: ChunkFunction
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the results for distinct chunks, each chunk's index into them, and each text's chunk offset."""
        chunks, text_offsets = self.chunks(texts)
        encoded = chunks.dictionary_encode()
        is_cached, values = self._cache.get(encoded.dictionary)
        misses = encoded.dictionary.filter(~is_cached)
        batches = (
            misses[start : start + CHUNKS_PER_CALL]
            for start in range(0, len(misses), CHUNKS_PER_CALL)
        )
        value_indices = (
            np.where(is_cached, is_cached.cumsum(), len(values) + (~is_cached).cumsum())
            - 1
        )
        values = pa.concat_arrays(
            [values, *(self._recall_or_compute(batch, compute) for batch in batches)]
        )
        return values, value_indices[encoded.indices.to_numpy()], text_offsets

    def _recall_or_compute(self, misses: pa.Array, compute: ChunkFunction) -> pa.Array:
        """Resolve misses of the main cache. Entries that do not fit in it go to a bounded overflow cache."""
        chunks = misses.to_numpy(zero_copy_only=False).tolist()
        overflow_cache = self._remembered
        computed = iter(
            compute([chunk for chunk in chunks if chunk not in overflow_cache])
        )
        results = [
            overflow_cache[chunk] if chunk in overflow_cache else next(computed)
            for chunk in chunks
        ]
        values = pa.array(results, pa.large_binary())
        for i in np.flatnonzero(~self._cache.put(misses, values)).tolist():
            if len(chunks[i]) <= MAX_CACHED_CHUNK_LENGTH:
                overflow_cache[chunks[i]] = results[i]
        # Frequent chunks tend to appear first, so evict the most recently added entries.
        if len(overflow_cache) > REMEMBERED_CHUNKS:
            for _ in range(REMEMBERED_CHUNKS // 8):
                overflow_cache.popitem()
        return values
