"""Tests for the toxicity classifier, including gradient checks and held-out accuracy. All texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.support.brute_force import softmax
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, get_final_plan, records
from tilevitals.llm import queries, recurrent, toxicity
from tilevitals.llm.arrays import mix64
from tilevitals.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tilevitals.llm.word_features import Spellings
from tilevitals.llm.words import ALPHANUMERIC, Words

LABELS_SCHEMA = "doc_id bigint, toxic int"
SHORT_TRAINING = ToxicityTrainingConfig(window=16, stride=12, steps=80)
NON_TOXIC_WORDS = [
    first + second
    for first in ("ta", "mo", "li", "ren")
    for second in ("sa", "vel", "do", "nim", "ku")
]


def make_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(NON_TOXIC_WORDS, k=n_words))


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    """Return documents and labels. Every fourth document has the fake toxic stem `grumb`; some labels are invalid or duplicated."""
    rng = random.Random(0)
    insults = [
        f"grumb{rng.choice(NON_TOXIC_WORDS)}" if n % 4 == 0 else "" for n in range(200)
    ]
    docs = [
        (n, f"{make_sentence(rng, n % 30)} {insult} {make_sentence(rng, 9)}")
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return plain.documents(spark, [*docs, docs[0], (300, None)]), frame(
        spark, LABELS_SCHEMA, [*labels, (300, 0), (999, 1)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples, SHORT_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, w.shape)
        for name, w in recurrent.initial_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([0.7, -1.3])
    weight_grads, input_grads = recurrent.backward(
        weights, recurrent.forward(weights, vectors, mask), logit_grads
    )
    for values, gradient in [
        (vectors, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    logit_grads @ recurrent.forward(weights, vectors, mask).logits
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_held_out_accuracy_without_label_leakage(spark, monkeypatch, data_root):
    data_dir, train_ids = str(data_root / "sf0.1"), []

    def train_spy(docs, labels):
        train_ids.extend(row.doc_id for row in labels.collect())
        return train_toxicity(docs, labels)

    monkeypatch.setattr(queries, "train_toxicity", train_spy)
    label_by_id = {
        label["doc_id"]: label["toxic"] for label in records(data_dir, "labels")
    }
    actual = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    test_rows = [row for row in actual if row.held_out and row.doc_id in label_by_id]
    assert {*train_ids} == label_by_id.keys() - {row.doc_id for row in test_rows}
    false_positive_rate, recall = (
        np.mean([row.predicted for row in test_rows if label_by_id[row.doc_id] == y])
        for y in (0, 1)
    )
    assert recall > 0.85 and false_positive_rate < 0.01


def test_detects_unseen_spelling_at_any_position(model):
    words = make_sentence(random.Random(1), 100).split()
    texts = [" ".join([*words[:pos], "GRUMBOX", *words[pos:]]) for pos in range(101)]
    scores, n_windows, top_window_starts = model.score(
        pa.array([*texts, " ".join(words * 300)])
    )
    assert scores[:-1].min() > 0.5 > scores[-1] and n_windows.tolist() == [9] * 101 + [
        2500
    ]
    assert all(
        start <= pos < start + SHORT_TRAINING.window
        for pos, start in enumerate(top_window_starts[:-1])
    )


def test_training_is_independent_of_partitioning_and_respects_sample_limits(
    examples, model, monkeypatch, configured
):
    docs_df, labels_df = examples
    with configured(plain.NO_BROADCAST_CONF):
        retrained = train_toxicity(
            docs_df.repartition(3), labels_df.repartition(2), SHORT_TRAINING
        )
    np.testing.assert_equal(retrained.weights, model.weights)
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, toxic, *_: (len(texts), toxic.sum())
    )
    assert train_toxicity(
        docs_df, labels_df, ToxicityTrainingConfig(rows_per_class=7)
    ) == (14, 7)
    assert train_toxicity(
        docs_df.dropna(subset=["text"]),
        labels_df,
        ToxicityTrainingConfig(bytes_per_class=1),
    ) == (2, 1)


def test_learns_from_very_long_documents(spark):
    rng = random.Random(5)
    insults = [
        f"grumb{rng.choice(NON_TOXIC_WORDS)}" if n % 2 else "" for n in range(100)
    ]
    texts = [
        f"{make_sentence(rng, 40 * n)} {word} {make_sentence(rng, 4400 - 40 * n)}"
        for n, word in enumerate(insults)
    ]
    labels_df = frame(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)])
    model = train_toxicity(
        plain.documents(spark, list(enumerate(texts))),
        labels_df,
        ToxicityTrainingConfig(steps=60, batch_size=6),
    )
    scores = model.score(pa.array(texts[60:]))[0]
    assert (
        min(map(len, texts)) > 24_000
        and (scores[1::2] > 0.5).mean() >= 0.9
        and scores[::2].max() < 0.5
    )


def reference_word_vector(model, word: str) -> np.ndarray:
    """Return the concatenated character n-gram and word embeddings, looking up one n-gram at a time."""

    def hash_ngrams(lengths: tuple[int, ...]) -> list[int]:
        padded = f" {word} ".encode()
        ngrams = [
            padded[start : start + n]
            for n in lengths
            for start in range(len(padded) - n + 1)
        ]
        packed = [
            int.from_bytes(ngram, "little") << 64 - 8 * len(ngram) | len(ngram)
            for ngram in ngrams
        ]
        return mix64(np.array(packed, np.uint64)).tolist()

    table = model.weights["table"].astype(float)
    n_buckets = model.training.hashed_vectors
    ngram_keys = model.lexicon.grams.keys.tolist()
    word_keys = model.lexicon.words.keys.tolist()
    ngram_vectors = table[
        [
            ngram_keys.index(key)
            for key in hash_ngrams((4, 5, 6, 7))
            if key in ngram_keys
        ]
    ]
    hashed_vectors = table[
        [len(table) - 2 * n_buckets + key % n_buckets for key in hash_ngrams((3,))]
    ]
    (key,) = Words.of(pa.array([word]), ALPHANUMERIC).hashes().tolist()
    word_vector = (
        table[len(ngram_keys) + word_keys.index(key)]
        if key in word_keys
        else table[len(table) - n_buckets + key % n_buckets]
    )
    return np.r_[
        ngram_vectors.sum(axis=0) / max(1, len(ngram_vectors)) ** 0.5
        + hashed_vectors.mean(axis=0),
        word_vector,
    ]


def reference_score(model, text: str) -> float:
    """Score a text with an unbatched reference GRU, processing one window, direction and word at a time."""
    w = model.weights
    window = model.training.window
    vectors = [reference_word_vector(model, word) for word in plain.words(text)]

    def run_gru(sequence: list[np.ndarray], direction: int) -> list[np.ndarray]:
        states = [np.zeros(model.training.hidden_size)]
        for vector in sequence:
            input_proj = np.split(
                w["input"][direction] @ vector + w["gate_bias"][direction, :, 0], 3
            )
            hidden_proj = np.split(w["state"][direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    def compute_logit(window_vectors: list[np.ndarray]) -> float:
        padded = window_vectors + [0 * window_vectors[0]] * (
            window - len(window_vectors)
        )
        outputs = np.c_[run_gru(padded, 0), run_gru(padded[::-1], 1)[::-1]][
            : len(window_vectors)
        ]
        attention, values = recurrent.SHARPNESS * w["heads"] @ outputs.T
        return softmax(attention) @ values + w["bias"][0]

    last_start = max(0, len(vectors) - window)
    max_logit = max(
        compute_logit(vectors[start : start + window])
        for start in [*range(0, last_start, model.training.stride), last_start]
    )
    return 1 / (1 + np.exp(-max_logit))


def test_scores_match_reference_and_all_words_have_ngram_and_word_embeddings(
    spark, model
):
    rng = random.Random(6)
    texts = [
        "I",
        "Größe 😀 never-seen",
        *(
            f"{make_sentence(rng, n)} {'grumbox ' * (n % 2)}end"
            for n in (3, 15, 16, 41)
        ),
    ]
    scores_df = score_toxicity(
        plain.documents(spark, list(enumerate(texts))), model
    ).select("doc_id", "score")
    assert_rows_equal(
        scores_df,
        [(n, reference_score(model, text)) for n, text in enumerate(texts)],
        1e-4,
    )
    vectors = model.lexicon.encode(Spellings.of(pa.array(texts))).vectors(
        model.weights["table"]
    )[1:]
    assert all(np.abs(half).sum(axis=1).all() for half in np.split(vectors, 2, axis=1))


def test_model_save_load_round_trip(spark, model, out):
    toxicity.save_toxicity_model(spark, model, out)
    loaded = toxicity.load_toxicity_model(spark, out)
    texts = pa.array(["tasa grumbox", "", make_sentence(random.Random(2), 50)])
    assert loaded.training == SHORT_TRAINING
    np.testing.assert_equal(loaded.weights, model.weights)
    np.testing.assert_equal(loaded.score(texts), model.score(texts))


def test_batch_scores_match_single_row_scores_on_edge_case_rows(
    spark, small_pieces, model
):
    rows = plain.make_edge_case_rows(["tasa " * 50_000 + "grumbtasa"])
    docs_df = plain.documents(spark, rows)
    single_row_scores = [model.score(pa.array([text or ""]))[0][0] for _, text in rows]
    assert single_row_scores[0] > 0.5 and single_row_scores[1:4] == [0, 0, 0]
    expected = [(doc_id, score) for (doc_id, _), score in zip(rows, single_row_scores)]
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "score"), expected, 1e-4
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_final_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_input_and_single_class_labels(spark, examples, model):
    docs_df, labels_df = examples
    assert_rows_equal(score_toxicity(plain.documents(spark, []), model), [])
    for predicate, missing_class in (
        ("false", "toxic"),
        ("toxic = 0", "toxic"),
        ("toxic = 1", "clean"),
    ):
        with pytest.warns(
            UserWarning, match=f"No document is labelled {missing_class}"
        ):
            assert (
                drop_toxic(
                    docs_df,
                    train_toxicity(docs_df, labels_df.where(predicate), SHORT_TRAINING),
                ).count()
                == docs_df.count()
            )
