"""Parse training run logs, `<model>/<start time>.txt`, into DataFrames.

Each log is scanned in one linear pass, so its evaluations are numbered without a shuffle. A large log in a directory
is first split into line-aligned blocks, each of which carries the context it needs from neighbouring blocks.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilevitals.functions.columns import first_match, let
from tilevitals.functions.keys import file_name, folder_name
from tilevitals.functions.numeric import parse_decimal, parse_decimals
from tilevitals.functions.vectors import all_finite
from tilevitals.sources.files import Source, repartition_chunks, read_files
from tilevitals.sources.manifest import Listing
from tilevitals.sources.ranges import map_byte_ranges, get_range_bytes
from tilevitals.sources.scratch import stage

# The prefix logged before each type of result.
ACCURACY_MARKER = "*** Accuracy on the Validation set:"
LOSS_MARKER = "*** Average batch loss on the Validation set:"
MATRIX_MARKER = "*** Confusion matrix:"
HEADING_PATTERN = r"(?dm)^Epoch: ([0-9]{1,9}), Step: ([0-9]{1,9})\r?$"

SEARCH_BYTES = 1 << 16


def _marker_line_pattern(marker: str) -> str:
    return rf"{re.escape(marker)}([^\n]*+)"


# Maps each column that counts one type of result in a log's preceding blocks to the regex matching that result.
PRIOR_COUNT_PATTERNS = {
    "earlier_accuracies": _marker_line_pattern(ACCURACY_MARKER),
    "earlier_losses": _marker_line_pattern(LOSS_MARKER),
    "earlier_matrices": re.escape(MATRIX_MARKER),
}


def read_run_logs(
    spark: SparkSession, source: Source, text_only: bool = False
) -> DataFrame:
    """Read the `path`, `model` and `content` of each log. With `text_only`, read only files with `.txt` in their name.

    A log that was split has one row per block. The `PRIOR_COUNT_PATTERNS` columns are 0 for an unsplit log.
    """
    file_filter = file_name("path").contains(".txt") | (not text_only)
    files = read_files(
        spark,
        source,
        choose=lambda candidates: candidates.where(file_filter),
        read_large=_read_blocks,
    )
    prior_counts = [
        (F.zeroifnull(name) if name in files.columns else F.lit(0)).alias(name)
        for name in PRIOR_COUNT_PATTERNS
    ]
    return files.select(
        "path",
        folder_name("path").alias("model"),
        F.col("content").cast("string"),
        *prior_counts,
    )


def _find_match_end(file: pa.NativeFile, pattern: bytes, start: int, limit: int) -> int:
    """Return the end offset of the first match of a one- or two-byte pattern in `[start, limit)`, else `limit`."""
    for offset in range(start, limit, SEARCH_BYTES):
        if match := re.search(
            pattern, file.read_at(min(SEARCH_BYTES + 1, limit - offset), offset)
        ):
            return offset + match.end()
    return limit


def read_block(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read the lines that start within a byte range, plus the remainder of any matrix they leave unclosed.

    The remainder ends at `]]` or the next `*`, so it contains no marker and is ignored in the block it overlaps.
    """
    file_size = file.size()
    limit = min(start + length, file_size)
    block_start = _find_match_end(file, rb"\n", start - 1, limit) if start else 0
    if block_start == limit:
        return b""
    block_end = _find_match_end(file, rb"\n", limit - 1, file_size)
    block = file.read_at(block_end - block_start, block_start)
    _, marker, after_marker = block.rpartition(MATRIX_MARKER.encode())
    matrix_end_pattern = rb"\*|\]\]"
    if marker and not re.search(matrix_end_pattern, after_marker):
        block += file.read_at(
            _find_match_end(file, matrix_end_pattern, block_end, file_size) - block_end,
            block_end,
        )
    return block


def _read_blocks(large: Listing) -> DataFrame:
    """Read large logs as blocks, each with its prior result counts and prefixed with the last heading before it.

    A first pass summarizes each block, so only the summaries are shuffled.
    """
    length = F.lit(get_range_bytes(large.files.sparkSession)).cast("bigint")
    start_offsets = F.explode(F.sequence(F.lit(0), F.col("size_bytes") - 1, length))
    ranges = large.files.select(
        "path", start_offsets.alias("start"), length.alias("length")
    )
    text = F.col("content").cast("string")
    headings = F.regexp_extract_all("text", F.lit(HEADING_PATTERN), 0)
    summaries = map_byte_ranges(
        large.root, ranges, read_block, "content binary"
    ).withColumn("text", text)
    summaries = summaries.select(
        *ranges.columns,
        F.try_element_at(headings, F.lit(-1)).alias("heading"),
        *(
            F.regexp_count("text", F.lit(pattern)).alias(name)
            for name, pattern in PRIOR_COUNT_PATTERNS.items()
        ),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    context_cols = {
        name: F.sum(name).over(preceding_window).cast("int")
        for name in PRIOR_COUNT_PATTERNS
    }
    context_cols["heading"] = F.last("heading", ignorenulls=True).over(preceding_window)
    blocks = map_byte_ranges(
        large.root,
        stage(summaries.withColumns(context_cols)),
        read_block,
        "content binary",
    )
    return blocks.select(
        "path",
        F.concat_ws("\n", "heading", text).cast("binary").alias("content"),
        *PRIOR_COUNT_PATTERNS,
    )


def _explode_with_eval_no(
    logs: DataFrame, results: Column, name: str, prior_count_col: str
) -> DataFrame:
    """Explode each block's results into rows, with `eval_no` numbered across the whole log."""
    df = logs.select(
        "path", "model", prior_count_col, F.posexplode(results).alias("eval_no", name)
    )
    return df.withColumn("eval_no", F.col(prior_count_col) + F.col("eval_no")).drop(
        prior_count_col
    )


def _extract_marker_lines(text: Column, marker: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_marker_line_pattern(marker)), 1)


def _parse_last_value(line: Column) -> Column:
    text = F.regexp_extract(
        F.substring_index(line, ":", -1), r"(?U)\A\s*+(\S*+)\s*+\z", 1
    )
    return let(text, parse_decimal)


def extract_logged_values(marker: str) -> Column:
    """Extract the number after the last colon of each `content` line containing `marker`, or null if not finite."""
    return F.transform(
        _extract_marker_lines(F.col("content"), marker), _parse_last_value
    )


def parse_logged_losses(logs: DataFrame) -> DataFrame:
    """Return one row per evaluation of a regression run, with its `eval_no` and validation `loss`."""
    return _explode_with_eval_no(
        logs, extract_logged_values(LOSS_MARKER), "loss", "earlier_losses"
    )


def parse_logged_accuracy(logs: DataFrame) -> DataFrame:
    """Return one row per evaluation, with `eval_no`, `accuracy`, and the preceding heading's `epoch` and `step`."""

    def extract_evaluations(section: Column) -> Column:
        epoch, step = (
            F.regexp_extract(section, HEADING_PATTERN, group).try_cast("int")
            for group in (1, 2)
        )
        lines = _extract_marker_lines(section, ACCURACY_MARKER)
        heading = F.struct(epoch.alias("epoch"), step.alias("step"))
        return let(
            heading,
            lambda heading: F.transform(
                lines, lambda line: heading.withField("line", line)
            ),
        )

    evaluations = F.flatten(
        F.transform(F.split("content", f"(?={HEADING_PATTERN})"), extract_evaluations)
    )
    df = _explode_with_eval_no(logs, evaluations, "found", "earlier_accuracies")
    accuracy = _parse_last_value(F.col("found.line")).alias("accuracy")
    return df.select("path", "model", "eval_no", "found.epoch", "found.step", accuracy)


def parse_confusion_matrices(logs: DataFrame) -> DataFrame:
    """Return one row per logged confusion matrix, with its `eval_no` and either the `matrix` or a rejection `reason`.

    Cells must be non-negative integers, in any decimal notation such as `57.` or `1.5e+03`.
    """
    raw_matrices = F.regexp_extract_all(
        "content", F.lit(rf"(?U){re.escape(MATRIX_MARKER)}\s*+(\[\[[^*]*?\]\])?"), 1
    )
    df = repartition_chunks(
        _explode_with_eval_no(logs, raw_matrices, "text", "earlier_matrices"), "eval_no"
    )
    cell_text = F.trim(F.regexp_replace("text", r"(?U)[\[\]\s]++", " "))
    df = df.withColumn("words", cell_text).withColumn(
        "numbers", parse_decimals("words", " ")
    )
    cells, k = F.col("cells"), F.col("k")
    df = df.withColumns(
        {
            "cells": F.col("numbers").try_cast("array<bigint>"),
            "k": F.sqrt(F.array_size("numbers")),
        }
    )
    all_integers = cells.cast("array<double>").eqNullSafe(F.col("numbers"))
    has_valid_cells = all_finite("numbers") & (F.array_min(cells) >= 0) & all_integers
    rejection_rules = [
        (F.col("text") == "", "cut_off"),
        (~has_valid_cells, "bad_cell"),
        ((k < 2) | (k != F.rint(k)), "not_square"),
    ]
    n_classes = k.cast("int")
    matrix = F.transform(
        F.sequence(F.lit(0), n_classes - 1),
        lambda label: F.slice(cells, label * n_classes + 1, n_classes),
    )
    df = df.withColumn("reason", first_match(rejection_rules))
    return df.select(
        "path",
        "model",
        "eval_no",
        F.when(F.col("reason").isNull(), matrix).alias("matrix"),
        "reason",
    )
