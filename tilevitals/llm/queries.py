"""Queries over a directory with `documents`, `labels`, `benchmark` and `embeddings` tables, each `<name>.parquet`."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.functions.vectors import is_valid_vector
from tilevitals.llm.decontamination import BenchmarkIndex, find_leaks, index_benchmark
from tilevitals.llm.divergence import audit_sources
from tilevitals.llm.exact_dedup import find_exact_duplicates
from tilevitals.llm.jaccard_join import find_near_duplicates
from tilevitals.llm.licenses import scan_licenses
from tilevitals.llm.lm_scoring import cross_entropy_difference
from tilevitals.llm.mixing import compute_mix, cyclic_weights
from tilevitals.llm.secret_scan import find_secrets
from tilevitals.llm.token_counts import count_tokens
from tilevitals.llm.token_records import read_records, write_records
from tilevitals.llm.tokenizing import resolve_tokenizer_path
from tilevitals.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tilevitals.llm.whitening import fit_whitening, identity_error, whiten
from tilevitals.operators.joins import fits_broadcast, lookup_join
from tilevitals.sources.scratch import checkpoint, new_scratch_path, stage

SOURCE_WEIGHTS = {"source": cyclic_weights((5, 2, 1))}
RECORD_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "word_bpe_49k.json"
N_FOLDS = 5
# Embeddings are quantised to integers before whitening, using this scale (steps per unit) and zero point.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000

# Equivalent DuckDB queries.
EXACT_DUPLICATES_SQL = (
    Path(__file__).with_name("exact_duplicates.sql").read_text(encoding="utf-8")
)
SOURCE_DIVERGENCE_SQL = (
    Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")
)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity(
        table(spark, data_dir), table(spark, data_dir, "labels").where(~is_held_out())
    )


def benchmark(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    return index_benchmark(table(spark, data_dir, "benchmark"))


def write_and_verify_records(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write token records to `path` (default: a new shared scratch path), then read them back and summarise each."""
    path = path or new_scratch_path(docs.sparkSession, "token-records")
    write_records(docs, path, resolve_tokenizer_path(RECORD_TOKENIZER))
    records = read_records(docs.sparkSession, path, packed=True)
    return records.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        F.lit(path).alias("path"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between those labelled good and the full corpus; lower is better."""
    good_ids = checkpoint(
        table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    docs = lookup_join(
        table(spark, data_dir).select("doc_id", "text"),
        good_ids,
        "doc_id",
        found="is_good",
    )
    # Scoring reads the texts three times, so materialise the join if it requires a shuffle.
    return cross_entropy_difference(
        docs if fits_broadcast(good_ids) else stage(docs), F.col("is_good")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a network trained on the labels outside the holdout set."""
    scored = score_toxicity(table(spark, data_dir), toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "worst_word",
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and return the offset, length and checksum of the ids read back."""
    return write_and_verify_records(table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with sources weighted 5, 2, 1, 5, ..."""
    mixed = compute_mix(table(spark, data_dir), SOURCE_WEIGHTS)
    target = F.col("source_target").alias("target")
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        target,
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. Base labels are mentioned by name; `labels` also covers quoted notices."""
    return scan_licenses(table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    counts = count_tokens(
        table(spark, data_dir), resolve_tokenizer_path(COUNT_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarise the matching benchmark items."""
    return find_leaks(table(spark, data_dir), benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(table(spark, data_dir)).members.select(
        "doc_id", "n_shingles", "component_id", "set_id"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep in each group."""
    return find_exact_duplicates(table(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each finite embedding and project it onto the top 32 principal components, scaled to unit variance.

    `deviation` is the exact squared norm of `n * (x - mean)`, or null if that overflows 64 bits.
    """

    def quantise(x: Column) -> Column:
        scaled = GRID_STEPS * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)

    df = stage(
        table(spark, data_dir, "embeddings").select(
            "vec_id", F.transform("embedding", quantise).alias("x")
        )
    )
    model = fit_whitening(df, "x")
    df = df.where(is_valid_vector("x", len(model.mean)))
    n = F.lit(model.n).cast("bigint")
    sums = df.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col")).collect()
    sums = literal_array([total for _, total in sorted(sums)], "bigint")
    offsets = F.zip_with(
        "x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        offsets,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    whitened = whiten(df, model, "x").withColumn("deviation", deviation)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        literal_array(model.explained.tolist(), "double")[F.col("place")].alias(
            "explained"
        ),
        F.lit(identity_error(df, model, "x")).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from every other in its language, and its ten most distinctive terms."""
    return audit_sources(table(spark, data_dir))
