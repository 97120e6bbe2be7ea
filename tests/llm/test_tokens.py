"""Check token counts and records against the tokenizers library on unchunked text. Texts and corruption are synthetic."""

import json
import re
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm import plain
from tests.support.builders import record
from tests.support.compare import assert_rows_equal, records, rows
from tilevitals.llm import queries, token_records, tokenizing
from tilevitals.llm.queries import COUNT_TOKENIZER, RECORD_TOKENIZER
from tilevitals.llm.token_counts import TokenCounter, count_tokens
from tilevitals.llm.token_records import RecordEncoder, read_records, write_records
from tilevitals.llm.tokenizing import resolve_tokenizer_path

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0   　.,-'=<|̸́éßàÿİΣ1한",
    "'s",
    "'LL",
    "the",
    "A",
    "  ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2), max_size=16
).map("".join)


@cache
def load_cached_tokenizer(kind, name: str, *arguments):
    return kind(resolve_tokenizer_path(name), *arguments)


def reference_token_ids(text: str | None, name: str = RECORD_TOKENIZER) -> list[int]:
    return (
        load_cached_tokenizer(Tokenizer.from_file, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_chunking_preserves_tokenization(texts):
    payloads = load_cached_tokenizer(RecordEncoder, RECORD_TOKENIZER, 0).payloads(
        pa.array(texts)
    )
    assert [np.frombuffer(payload, "<u2").tolist() for payload in payloads] == [
        [*reference_token_ids(t), 0] for t in texts
    ]
    for name in (COUNT_TOKENIZER, RECORD_TOKENIZER):
        assert load_cached_tokenizer(TokenCounter, name).count(
            pa.array(texts)
        ).tolist() == [len(reference_token_ids(t, name)) for t in texts]


def test_letters_after_punctuation_or_whitespace_match_reference():
    letters = [
        chr(code)
        for code in range(0x500)
        if re.fullmatch(token_records.LETTERS, chr(code))
    ]
    texts = [
        f"{prefix}{letter}s{letter}"
        for prefix in ["", *" \n\0'", *tokenizing.PUNCTUATION]
        for letter in letters
    ]
    payloads = load_cached_tokenizer(RecordEncoder, RECORD_TOKENIZER, 0).payloads(
        pa.array(texts)
    )
    assert [np.frombuffer(payload, "<u2").tolist() for payload in payloads] == [
        [*reference_token_ids(t), 0] for t in texts
    ]


@pytest.mark.parametrize("merge", [["a", "Ā"], ["-", "a"]], ids=["separator", "mark"])
def test_bpe_merges_do_not_cross_pre_tokenizer_boundaries(tmp_path, merge):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["Ā", "Ġ", "-", "a", "".join(merge)])
    }
    config = {
        "model": {"type": "BPE", "vocab": vocabulary, "merges": [merge]},
        "added_tokens": [],
    }
    (tmp_path / "toy.json").write_text(json.dumps(config | tokenizing.BYTE_LEVEL))
    (payload,) = RecordEncoder(str(tmp_path / "toy.json"), 9).payloads(
        pa.array(["a-a a"])
    )
    assert np.frombuffer(payload, "<u2").tolist() == [3, 2, 3, 1, 3, 9]


def test_unreachable_vocabulary_entry_is_not_counted_as_one_token(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = {
        "type": "BPE",
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    config = {
        "model": model,
        "normalizer": None,
        "pre_tokenizer": {"type": "Whitespace"},
        "added_tokens": [],
    }
    (tmp_path / "toy.json").write_text(json.dumps(config))
    counter = TokenCounter(str(tmp_path / "toy.json"))
    assert counter.whole_tokens == vocabulary.keys() - {"abc"}
    assert counter.count(pa.array(["abc bc", ""])).tolist() == [3, 0]


def test_chunk_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 80)
    monkeypatch.setattr(tokenizing, "CHUNKS_PER_CALL", 10)
    encoder = RecordEncoder(resolve_tokenizer_path(RECORD_TOKENIZER), 0)
    text = " ".join(f"w{n}" for n in range(500))
    for _ in range(2):
        assert np.frombuffer(encoder.payloads(pa.array([text]))[0], "<u2").tolist() == [
            *reference_token_ids(text),
            0,
        ]
        assert len(encoder._remembered) <= 80


def reference_token_counts(docs: list[tuple]) -> list[tuple]:
    counts = [len(reference_token_ids(text, COUNT_TOKENIZER)) for _, text in docs]
    return [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(docs, counts)
    ]


def test_queries_match_reference_tokenizer(spark, corpus_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in records(corpus_dir, "documents")
    )
    assert_rows_equal(
        queries.token_counts(spark, corpus_dir), reference_token_counts(docs)
    )
    token_ids = [np.array([*reference_token_ids(text), 0], "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert_rows_equal(queries.token_records(spark, corpus_dir).drop("path"), expected)


@pytest.mark.parametrize(
    "docs",
    [[], plain.make_edge_case_rows(["a " * 2048, "a " * 2049])],
    ids=["empty", "odd"],
)
def test_counts_tokens_in_edge_case_rows(spark, small_pieces, docs):
    counts_df = count_tokens(
        plain.documents(spark, docs), resolve_tokenizer_path(COUNT_TOKENIZER)
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        reference_token_counts(docs),
    )


def test_edge_case_records_round_trip_with_task_retries_and_shuffled_reads(
    spark, monkeypatch, small_pieces, out
):
    class FailFirstAttemptFraming(token_records.Framing):
        def frame(self, payloads: list[bytes]) -> list[bytes]:
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of a task")
            return super().frame(payloads)

    docs = plain.make_edge_case_rows([f"text {n}" for n in range(40)])
    with monkeypatch.context() as patch:
        patch.setattr(token_records, "Framing", FailFirstAttemptFraming)
        index_df = write_records(
            plain.documents(spark, docs[::-1]),
            out,
            resolve_tokenizer_path(RECORD_TOKENIZER),
        )
    docs.sort(key=lambda doc: (doc[0] is None, doc[0]))
    token_ids = [[*reference_token_ids(text), 0] for _, text in docs]
    files = [
        next(Path(out).glob(f"*/records/{name}"))
        for name in sorted({row.file for row in index_df.collect()})
    ]
    assert len(files) > 1
    assert b"".join(map(Path.read_bytes, files)) == b"".join(
        record(np.array(ids, "<u2").tobytes()) for ids in token_ids
    )

    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), ids)
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    shuffled_rows, same_seed_rows, other_seed_rows = (
        rows(read_records(spark, out, shuffle_seed=seed)) for seed in (1, 1, 2)
    )
    assert (
        rows(read_records(spark, out))
        == sorted(shuffled_rows, key=lambda row: row[1])
        == expected
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows


def test_large_token_ids_corrupt_records_and_empty_overwrite(spark, out):
    write_records(
        plain.documents(spark, [(1, "Hello")]),
        out,
        resolve_tokenizer_path(RECORD_TOKENIZER),
        end_id=70_000,
    )
    assert_rows_equal(
        read_records(spark, out), [(1, 0, 2, [*reference_token_ids("Hello"), 70_000])]
    )
    (file,) = Path(out).glob("*/records/*")
    original = file.read_bytes()
    for corrupted in (original[:13] + b"?" + original[14:], original[:-1]):
        file.write_bytes(corrupted)
        with pytest.raises(Exception, match="at byte 0 of .* is damaged"):
            read_records(spark, out).collect()
    write_records(
        plain.documents(spark, []), out, resolve_tokenizer_path(RECORD_TOKENIZER)
    )
    assert_rows_equal(read_records(spark, out), [])
