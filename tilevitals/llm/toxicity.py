"""Toxicity scoring with a small recurrent network trained on labelled documents.

Each word is represented by two embeddings: one pooled from its character n-grams and one for the word itself. A
bidirectional GRU encodes a window of words, and attention pooling reduces its hidden states to a logit. A text is split
into overlapping windows and takes the maximum window score, so a toxic passage is not diluted in a long document.
Labels are document-level, so training also uses each document's highest-scoring window.
"""

import io
import warnings
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilevitals.llm import recurrent
from tilevitals.llm.arrays import (
    KeySet,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tilevitals.llm.documents import (
    document_id,
    apply_text_udf,
    pieces,
    share,
    sanitize_text,
    with_struct_fields,
)
from tilevitals.llm.word_features import Inputs, Lexicon, Spellings
from tilevitals.llm.words import ALPHANUMERIC, Words
from tilevitals.operators.joins import broadcast_if_small
from tilevitals.sources.store import get_current_version, create_version

MODEL_FILE = "model.npz"
WINDOWS_PER_CALL = 256
THRESHOLD = 0.5
# Probability that a text is labelled toxic regardless of its content, so the model is not forced to fit noisy labels.
LABEL_NOISE_RATE = 0.01
INIT_SCALE = 0.01
# Hashed embeddings only take a full step for gradients well above this. Most get weak ones from nearby toxic words.
HASHED_DAMPING = 0.1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Network dimensions and training hyperparameters.

    The model is fitted on a sample. Documents of any length are sampled until a class reaches `rows_per_class` rows or
    `bytes_per_class` bytes of text. These limits do not apply to scoring. The top `frequent_words` words get dedicated
    embeddings; other words are hashed into `hashed_vectors` buckets, and character trigrams into as many again.
    """

    rows_per_class: int = 2000
    bytes_per_class: int = 8 << 20
    frequent_words: int = 256
    hashed_vectors: int = 1 << 13
    window: int = 128
    stride: int = 96
    vector_size: int = 6
    hidden_size: int = 8
    steps: int = 160
    batch_size: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: recurrent.Weights
    training: ToxicityTrainingConfig

    def windows(self, inputs: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset and length of each sliding window, and the window count per text.

        The last window is aligned to the end of its text. A text without words gets one empty window.
        """
        window = self.training.window
        stride = self.training.stride
        n_words = np.diff(inputs.first)
        last_starts = np.maximum(n_words - window, 0)
        counts = -(-last_starts // stride) + 1
        text_ids = lengths_to_segment_ids(counts)
        starts = inputs.first[text_ids] + np.minimum(
            stride * concat_ranges(0, counts), last_starts[text_ids]
        )
        return starts, np.minimum(n_words, window)[text_ids], counts

    def read(
        self, inputs: Inputs, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded token IDs and the attention mask of the windows, both shaped (time, window)."""
        timesteps = np.arange(self.training.window)[:, None]
        mask = timesteps < lengths
        tokens = np.zeros((len(timesteps), len(starts)), np.int64)
        tokens[mask] = inputs.tokens[(starts + timesteps)[mask]]
        return tokens, mask | (timesteps == 0)

    def logits(
        self,
        inputs: Inputs,
        vectors: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute each window's logit. Batches are padded to a fixed size so results do not depend on batching."""
        batches = (
            np.pad(a, (0, -len(a) % WINDOWS_PER_CALL)).reshape(-1, WINDOWS_PER_CALL)
            for a in (starts, lengths)
        )
        batch_logits = []
        for batch in zip(*batches):
            tokens, mask = self.read(inputs, *batch)
            batch_logits.append(
                recurrent.forward(
                    self.weights, vectors.take(tokens, axis=0), mask
                ).logits
            )
        return np.concatenate(batch_logits)[: len(starts)]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, its window count, and the word offset of its highest-scoring window."""
        inputs = self.lexicon.encode(Spellings.of(texts))
        starts, lengths, counts = self.windows(inputs)
        logits = self.logits(
            inputs, inputs.vectors(self.weights["table"]), starts, lengths
        )
        top_windows = _segment_argmax(logits, counts)
        scores = np.where(
            lengths[top_windows] > 0,
            recurrent.sigmoid(logits[top_windows].astype(np.float64)),
            0.0,
        )
        return scores, counts, starts[top_windows] - inputs.first[:-1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has `toxic` 0 or 1 in `labels`. Text is the only model input.

    Other label values are ignored, and a document with several labels takes the maximum. Sampling is by text hash,
    so it is deterministic and removes exact duplicates. If either class has no examples, a warning is issued and
    the model scores every text as clean. Long texts are not truncated.
    """
    valid_labels = labels.select(
        document_id().alias("doc_id"), F.col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    valid_labels = broadcast_if_small(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    prevalence = valid_labels.agg((F.sum("toxic") + 1) / (F.count("*") + 2)).first()[0]
    texts = docs.select(document_id().alias("doc_id"), sanitize_text().alias("text"))
    texts = texts.withColumn("ticket", F.xxhash64(F.lit(training.seed), "text"))
    candidates = texts.select(
        "doc_id", "ticket", F.octet_length("text").alias("size")
    ).join(valid_labels, "doc_id")
    candidates = candidates.groupBy("ticket", "size").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        candidates.where(F.col("toxic") == label)
        .orderBy("ticket")
        .limit(training.rows_per_class)
        for label in (0, 1)
    )
    prior_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("ticket")
    ) - F.col("size")
    selected = (
        clean.union(toxic)
        .withColumn("before", prior_bytes)
        .where(F.col("before") < training.bytes_per_class)
    )
    sample_df = (
        texts.join(F.broadcast(selected), "ticket")
        .select("ticket", "text", "toxic")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by("ticket")
    return fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy() == 1,
        prevalence,
        training,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns `score` (0 to 1), `predicted` (1 if the score is at least 0.5), `n_windows` and `worst_word`.

    `worst_word` is the word offset of the highest-scoring window. Null texts and texts without words score 0.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores, n_windows, worst_word = broadcast_model.value.score(texts)
        return [scores, (scores >= THRESHOLD).astype(np.int32), n_windows, worst_word]

    schema = "score double, predicted int, n_windows bigint, worst_word bigint"
    return with_struct_fields(
        docs, apply_text_udf(score_batch, schema, sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null and blank texts are kept."""
    broadcast_model = share(docs.sparkSession, model)
    scored = apply_text_udf(
        lambda texts: broadcast_model.value.score(texts)[:1],
        "score double",
        sanitize_text(),
    )
    return docs.where(scored["score"] < threshold)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model as NumPy arrays so later batches are scored consistently. Replaces any model at `path`."""
    lexicon, buffer = model.lexicon, io.BytesIO()
    np.savez(
        buffer,
        grams=lexicon.grams.keys,
        words=lexicon.words.keys,
        evidence=lexicon.evidence,
        **model.weights,
    )
    with create_version(spark, path, asdict(model.training)) as version_dir:
        (version_dir / MODEL_FILE).create(buffer.getvalue())


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    version = get_current_version(spark, path)
    arrays = dict(np.load(io.BytesIO((version.folder / MODEL_FILE).read_bytes())))
    lexicon = Lexicon(
        KeySet(arrays.pop("grams")), KeySet(arrays.pop("words")), arrays.pop("evidence")
    )
    return ToxicityModel(lexicon, arrays, ToxicityTrainingConfig(**version.details()))


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    prevalence: float | None,
    training: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Fit the model by minimising cross-entropy, reweighted to a toxic class prior of `prevalence`.

    The first dimension of each embedding is initialised from the feature's weight of evidence. For the first quarter
    of the steps, while the network warms up, each text's top window is selected by evidence instead of by logit.
    """
    dedup_mask = _near_dedup_mask(texts, toxic)
    corpus = Spellings.of(texts.filter(dedup_mask))
    toxic = toxic[dedup_mask]
    lexicon = Lexicon.learn(
        corpus, toxic, training.frequent_words, training.hashed_vectors
    )
    sample = lexicon.encode(corpus)
    rng = np.random.default_rng(training.seed)
    weights = recurrent.initial_weights(
        2 * training.vector_size, training.hidden_size, rng
    )
    shape = len(lexicon.evidence), training.vector_size
    weights["table"] = INIT_SCALE * rng.standard_normal(shape, np.float32)
    weights["table"][:, 0] += lexicon.evidence / 4
    model = ToxicityModel(lexicon, weights, training)
    if toxic.all() or not toxic.any():
        missing_class = "clean" if toxic.any() else "toxic"
        warnings.warn(
            f"No document is labelled {missing_class}, so this model passes every text",
            stacklevel=3,
        )
        weights["bias"][:] = -np.inf
        return model

    def accumulate_evidence(inputs: Inputs) -> np.ndarray:
        return np.append(
            0, inputs.vectors(lexicon.evidence[:, None]).sum(axis=1)[inputs.tokens]
        ).cumsum()

    sampling_probs, importance_weights = _compute_sampling_weights(
        toxic, np.diff(accumulate_evidence(sample)[sample.first]) > 0, prevalence
    )
    weights["bias"][:] = np.log(prevalence / (1 - prevalence))
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in weights.items()
    }
    for step in range(1, training.steps + 1):
        batch = rng.choice(len(toxic), training.batch_size, p=sampling_probs)
        inputs = sample.of_texts(batch)
        vectors = inputs.vectors(weights["table"])
        starts, lengths, counts = model.windows(inputs)
        if 4 * step <= training.steps:
            evidence = accumulate_evidence(inputs)
            top_windows = _segment_argmax(
                evidence[starts + lengths] - evidence[starts], counts
            )
        else:
            top_windows = _segment_argmax(
                model.logits(inputs, vectors, starts, lengths), counts
            )
        tokens, mask = model.read(inputs, starts[top_windows], lengths[top_windows])
        forward_pass = recurrent.forward(weights, vectors[tokens], mask)
        scores = recurrent.sigmoid(forward_pass.logits)
        soft_targets = (
            toxic[batch] * scores / (scores + LABEL_NOISE_RATE * (1 - scores))
        )
        logit_grads = (scores - soft_targets) * importance_weights[batch] / len(batch)
        gradients, input_grads = recurrent.backward(weights, forward_pass, logit_grads)
        gradients["table"] = inputs.table_gradient(
            weights["table"], tokens, input_grads
        )
        _adam_step(weights, gradients, moments, step, training)
    return model


def _compute_sampling_weights(
    toxic: np.ndarray, has_evidence: np.ndarray, prevalence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sampling probability and the importance weight that corrects for it.

    Three strata are sampled equally often: toxic texts, clean texts, and hard negatives (clean but with evidence).
    """
    strata = np.where(toxic, 2, has_evidence)
    sampling_probs = 1 / np.bincount(strata)[strata]
    sampling_probs /= sampling_probs.sum()
    target_probs = np.where(
        toxic, prevalence / toxic.sum(), (1 - prevalence) / (~toxic).sum()
    )
    return sampling_probs, (target_probs / sampling_probs).astype(np.float32)


def _adam_step(
    weights: dict,
    gradients: dict,
    moments: dict,
    step: int,
    training: ToxicityTrainingConfig,
) -> None:
    """Apply one Adam update with learning rate decay. Embeddings use a lower rate to avoid overfitting the sample."""
    lr = training.learning_rate * min(1.0, 2 * (1 - (step - 1) / training.steps))
    for name, gradient in gradients.items():
        first_moment, second_moment = moments[name]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
        if name == "table":
            denominator[-2 * training.hashed_vectors :] += HASHED_DAMPING
        direction = first_moment / (1 - 0.9**step) / denominator
        weights[name] -= lr * (
            (0.2 if name == "table" else 1) * direction
            + training.weight_decay * weights[name]
        )


def _segment_argmax(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each consecutive segment, with segment lengths given by `counts`."""
    return np.lexsort((-values, lengths_to_segment_ids(counts)))[
        lengths_to_offsets(counts)[:-1]
    ]


def _near_dedup_mask(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return a mask that is False for likely near-duplicates of an earlier text in the same class.

    Keeping them would make every rare word they contain look predictive.
    """
    seen, keep_mask = set(), []
    for chunk in pieces(texts):
        shingles, sizes = Words.of(texts[chunk], ALPHANUMERIC).shingles(5)
        for start, size, label in zip(lengths_to_offsets(sizes), sizes, toxic[chunk]):
            signature = {
                (label, shingle)
                for shingle in shingles[start : start + min(size, 4)].tolist()
            }
            keep_mask.append(2 * len(signature & seen) < max(1, len(signature)))
            seen |= signature
    return np.array(keep_mask, bool)
