"""Parallel byte-range reads, so that no single task has to read an entire large file."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilevitals.operators.batches import map_column
from tilevitals.sources.filesystem import open_in_task
from tilevitals.sources.manifest import estimate_task_count

RANGE_BYTES_SETTING = "spark.tilevitals.rangeBytes"
DEFAULT_RANGE_BYTES = 32 << 20


def get_range_bytes(spark: SparkSession) -> int:
    """Return the split size in bytes. Larger tile files and logs are read in ranges of about this size."""
    return int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES)))


def map_byte_ranges(
    root: str,
    ranges: DataFrame,
    range_fn: Callable[[pa.NativeFile, int, int], object],
    output_ddl: str,
) -> DataFrame:
    """Apply `range_fn` to each byte range and add the result as the single column defined by `output_ddl`.

    `ranges` should be materialized, with columns `path` (relative to `root`), `start` and `length`.
    `range_fn` receives the open file, the start offset and the length, and reads the bytes it needs.
    """
    output_type = to_arrow_schema(StructType.fromDDL(output_ddl)).types[0]

    def process_range(batch: pa.StructArray) -> list[pa.Array]:
        (filesystem, base), (byte_range,) = open_in_task(root), batch.to_pylist()
        with filesystem.open_input_file(f"{base}/{byte_range['path']}") as file:
            return [
                pa.array(
                    [range_fn(file, byte_range["start"], byte_range["length"])],
                    output_type,
                )
            ]

    n_tasks = estimate_task_count(
        ranges.sparkSession,
        *ranges.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first(),
    )
    return map_column(
        ranges.repartition(n_tasks),
        F.struct("path", "start", "length"),
        process_range,
        output_ddl,
        max_rows=1,
    )
