"""Convert raw documents into token records for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve their input columns. `sf_dir` is the
directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Null and blank texts pass every
filter, and all stages accept an empty table.
"""

import argparse
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilevitals.llm import queries
from tilevitals.llm.decontamination import remove_leaks
from tilevitals.llm.documents import PIECE_BYTES
from tilevitals.llm.jaccard_join import drop_near_duplicates
from tilevitals.llm.mixing import resample
from tilevitals.llm.toxicity import drop_toxic
from tilevitals.session import build_session, create_job_session, bind_to_session
from tilevitals.sources.scratch import stage, stage_temporarily
from tilevitals.sources.store import has_complete_version, read_table, write_table

INPUT_TABLES = ("documents", "labels", "benchmark")
# Tasks process one chunk of text at a time. Larger Arrow batches only leave buffers that accumulate across stages.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(PIECE_BYTES * 7 // 8)
}


def _with_small_arrow_batches(docs: DataFrame) -> DataFrame:
    return bind_to_session(
        create_job_session(docs.sparkSession, SMALL_ARROW_BATCH_CONF), docs
    )


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a neural network trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        _with_small_arrow_batches(docs), queries.toxicity_model(spark, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of near duplicates or duplicate rows."""
    return drop_near_duplicates(_with_small_arrow_batches(docs))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that consist mostly of such passages."""
    return remove_leaks(
        _with_small_arrow_batches(docs), queries.benchmark(spark, sf_dir)
    )


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return resample(docs, queries.SOURCE_WEIGHTS)


def write_token_records(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write one record of token ids per row, and return a manifest of the records with their output path."""
    return queries.write_and_verify_records(_with_small_arrow_batches(docs), path)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", resample_sources),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each intermediate result is materialized as Parquet and deleted as soon as the next one has been written.
    """
    docs, (*filters, (_, final_stage)) = queries.table(spark, sf_dir), STAGES
    with ExitStack() as stack:
        for _, transform in filters:
            with stack.pop_all():
                docs = stack.enter_context(
                    stage_temporarily(transform(spark, docs, sf_dir))
                )
        return bind_to_session(spark, stage(final_stage(spark, docs, sf_dir)))


def export(spark: SparkSession, sf_dir: str, out: str) -> DataFrame:
    """Like `run`, but write each stage's table and the token `records` durably, so an interrupted run can resume.

    Output goes to a subdirectory of `out` named after a fingerprint of the input files' paths, sizes and modification
    times. Completed stages are skipped, and changed inputs trigger a full rerun. After changing a stage, use a
    different `out`.
    """
    run_dir = f"{out}/{_fingerprint_inputs(spark, sf_dir)}"
    docs = queries.table(spark, sf_dir)
    stages = dict(
        STAGES, token_records=partial(write_token_records, path=f"{run_dir}/records")
    )
    for name, transform in stages.items():
        path = f"{run_dir}/{name}"
        docs = (
            read_table(spark, path)
            if has_complete_version(spark, path)
            else write_table(transform(spark, docs, sf_dir), path)
        )
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    def hash_file_metadata(table_name: str) -> DataFrame:
        df = queries.table(spark, sf_dir, table_name)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            F.xxhash64(
                metadata.file_path, metadata.file_size, metadata.file_modification_time
            ).alias("hash")
        )

    digest = (
        reduce(DataFrame.union, map(hash_file_metadata, INPUT_TABLES))
        .distinct()
        .agg(F.bit_xor("hash"))
        .first()[0]
    )
    return f"inputs-{(digest or 0) % 2**64:016x}"


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token records; rerun to resume."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help=f"the folder with the Parquet tables {', '.join(INPUT_TABLES)}",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for each stage's result and the token records",
    )
    args = parser.parse_args()
    records = export(build_session(), args.tables, args.out)
    records.groupBy("path").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    ).show(1, False)


if __name__ == "__main__":
    main()
