"""Store token ids in files of length-delimited records, with an index for random access.

Each record holds one document and uses TFRecord framing:

    payload length (8 bytes) | masked CRC-32C of the length (4) | payload | masked CRC-32C of the payload (4)

The payload is the document's ids followed by the end id, two bytes each, or four for a vocabulary larger than
65,536. All numbers are little-endian. Files cover consecutive ranges of `doc_id` and are written in parallel.

The index is a Parquet table stored alongside them. Each task attempt writes a uniquely named file, and only the
successful attempt's index rows are committed, so a lost executor leaves at most an orphaned file.
"""

import posixpath
import re
import struct
from collections.abc import Iterator
from itertools import accumulate, batched, chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tilevitals.functions.columns import literal_array
from tilevitals.kernels.tfrecord import MaskedCrc32c
from tilevitals.llm.arrays import lengths_to_offsets, find_run_starts
from tilevitals.llm.documents import (
    PIECE_BYTES,
    document_id,
    pieces,
    share,
    sanitize_text,
)
from tilevitals.llm.tokenizing import (
    BYTE_LEVEL,
    PUNCTUATION,
    ChunkTokenizer,
    to_byte_alphabet,
)
from tilevitals.llm.words import to_flat_bytes, from_flat_bytes
from tilevitals.llm.workspace import Workspace, get_shuffle_partitions
from tilevitals.sources.filesystem import open_in_task
from tilevitals.sources.store import get_current_version, create_version

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard int, file string, offset bigint"
FRAME_BYTES = 16

# Latin and Cyrillic letters, and their leading bytes as represented in a byte-level vocabulary.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏА-я]"
LETTER_LEADS = "[A-Za-zÃ-Ñ]"
SEPARATOR = "\0"
WORDS_PER_LINE = 128


class RecordEncoder(ChunkTokenizer):
    def __init__(self, path: str, end_id: int) -> None:
        super().__init__(path)
        vocabulary = self.library.get_vocab()
        self.id_type = "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        self._end = np.array([end_id], self.id_type).tobytes()
        self._separator_id = vocabulary.get(to_byte_alphabet(SEPARATOR))
        self._plain_word = re.compile(self._plain_word_pattern(" ".join(vocabulary)))

    def _plain_word_pattern(self, tokens: str) -> str:
        """Build a regex for chunks that can skip pre-tokenization.

        These are runs of letters, optionally preceded by a space or by a delimiter that never merges with them.
        The regex matches nothing unless the model is plain BPE and never merges the separator.
        """
        model = self.library.model
        options = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        is_plain_bpe = isinstance(model, BPE) and not any(
            getattr(model, option) for option in options
        )
        has_safe_separator = (
            self._separator_id is not None
            and tokens.count(to_byte_alphabet(SEPARATOR)) == 1
        )
        delimiters = [
            c
            for c in "\n" + PUNCTUATION
            if not re.search(re.escape(to_byte_alphabet(c)) + LETTER_LEADS, tokens)
        ]
        prefix = f"[ {re.escape(''.join(delimiters))}]?"
        matches_special = any(
            re.fullmatch(f"{prefix}{LETTERS}*", special) for special in self.specials
        )
        is_safe = (
            self.may_cut
            and self.set_up == BYTE_LEVEL
            and is_plain_bpe
            and has_safe_separator
            and not matches_special
        )
        return f"{prefix}{LETTERS}+" if is_safe else "(?!)"

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self.id_type) for encoding in encodings]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Join plain words into lines, encode them with only the BPE model, and split the ids at the separators."""
        lines = [
            to_byte_alphabet(SEPARATOR.join(line) + SEPARATOR)
            for line in batched(words, WORDS_PER_LINE)
        ]
        for ids in self._ids(Tokenizer(self.library.model), lines):
            data, start = ids.tobytes(), 0
            for end in (
                ids.itemsize * np.flatnonzero(ids == self._separator_id)
            ).tolist():
                yield data[start:end]
                start = end + ids.itemsize

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        plain_mask = list(map(self._plain_word.fullmatch, chunks))
        encoded_words = self._encode_words(list(compress(chunks, plain_mask)))
        other_ids = iter(
            self._ids(
                self.library,
                [chunk for chunk, is_plain in zip(chunks, plain_mask) if not is_plain],
            )
        )
        return [
            next(encoded_words) if is_plain else next(other_ids).tobytes()
            for is_plain in plain_mask
        ]

    def payloads(self, texts: pa.Array) -> list[bytes]:
        encoded, indices, text_offsets = self.by_chunk(texts, self._encode_chunks)
        data, offsets = to_flat_bytes(encoded.take(indices))
        bounds = offsets[text_offsets].tolist()
        return [
            b"".join((data[start:end], self._end))
            for start, end in zip(bounds, bounds[1:])
        ]


class Framing:
    def __init__(self) -> None:
        self._checksum = MaskedCrc32c()

    def _checked(self, parts: list[bytes]) -> list[bytes]:
        return [
            part + struct.pack("<I", crc)
            for part, crc in zip(parts, self._checksum.of_each(parts))
        ]

    def frame(self, payloads: list[bytes]) -> list[bytes]:
        headers = self._checked(
            [struct.pack("<Q", len(payload)) for payload in payloads]
        )
        return [header + body for header, body in zip(headers, self._checked(payloads))]

    def payloads(self, records: list[bytes]) -> list[bytes | None]:
        """Return each record's payload, or None if its length or either checksum is invalid."""
        extracted = [record[12:-4] for record in records]
        return [
            payload if framed == record else None
            for payload, framed, record in zip(
                extracted, self.frame(extracted), records
            )
        ]


def write_records(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, write it as a record in ascending `doc_id` order, and return the index.

    Ids match the `tokenizers` library for the given file, with no tokens added except `end_id`. One file is written
    per shuffle partition. A rerun replaces the output atomically.

    Every row produces a record: a null or empty text contains only the end id, rows with the same id are ordered by
    text hash, and rows with a null id come last. Other columns are not stored.
    """
    spark = docs.sparkSession
    encoder = RecordEncoder(tokenizer_path, end_id)
    shared_encoder = share(spark, encoder)
    id_bytes = np.dtype(encoder.id_type).itemsize
    metadata = {"id_type": encoder.id_type}
    texts = docs.select(
        document_id().alias("doc_id"), sanitize_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("tie")]
    with create_version(spark, path, metadata) as folder, Workspace(spark) as workspace:
        (folder / "records").make_folder()
        records_uri = (folder / "records").qualified()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            task, (fs, root), framing = (
                TaskContext.get(),
                open_in_task(records_uri),
                Framing(),
            )
            filename = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}.records"
            start = 0
            with fs.open_output_stream(
                posixpath.join(root, filename), compression=None
            ) as stream:
                for sub_batch in (
                    batch[part]
                    for batch in chain([first_batch], batches)
                    for part in pieces(batch["text"])
                ):
                    payloads = shared_encoder.value.payloads(sub_batch["text"])
                    lengths = np.array([len(payload) for payload in payloads])
                    offsets = stream.tell() + lengths_to_offsets(lengths + FRAME_BYTES)
                    starts = start + lengths_to_offsets(lengths // id_bytes)
                    stream.write(b"".join(framing.frame(payloads)))
                    shard = np.full(len(sub_batch), task.partitionId(), np.int32)
                    entries = [
                        sub_batch["doc_id"],
                        starts[:-1],
                        np.diff(starts),
                        shard,
                        [filename] * len(sub_batch),
                        offsets[:-1],
                    ]
                    yield pa.record_batch(
                        entries,
                        ["doc_id", "start", "n_tokens", "shard", "file", "offset"],
                    )
                    start = starts[-1]

        sorted_texts = (
            workspace.own(texts)
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        sorted_texts.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(
            (folder / "index").path
        )
        index = spark.read.schema(INDEX_SCHEMA).parquet((folder / "index").path)
        totals = dict(index.groupBy("shard").sum("n_tokens").collect())
        metadata["shard_tokens"] = [
            totals.get(shard, 0) for shard in range(max(totals, default=-1) + 1)
        ]
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index, which has one row per record.

    Its columns are `doc_id`; `start`, the number of ids in all preceding records; `n_tokens`, including the end id;
    and the `shard`, `file` and byte `offset` that locate the record.
    """
    version = get_current_version(spark, path)
    shard_starts = literal_array(
        accumulate(version.details()["shard_tokens"], initial=0), "bigint"
    )
    index = spark.read.schema(INDEX_SCHEMA).parquet((version.folder / "index").path)
    return index.withColumn("start", F.col("start") + shard_starts[F.col("shard")])


def read_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` of all records via the index. A corrupt record raises an error.

    Each file is read sequentially. With a `shuffle_seed`, only the index is shuffled, and records are fetched in
    that order. `ids` is an array, or a binary column of little-endian 32-bit integers if `packed` is set.
    """
    version = get_current_version(spark, path)
    index = read_index(spark, path)
    n_partitions = get_shuffle_partitions(spark)
    records_uri = (version.folder / "records").qualified()
    id_type = np.dtype(version.details()["id_type"])
    if shuffle_seed is None:
        index = index.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "start"
        )
    else:
        shuffle_key = F.xxhash64(F.lit(shuffle_seed), "start")
        index = index.repartition(n_partitions, shuffle_key).sortWithinPartitions(
            shuffle_key
        )

    def fetch_records(entries: pa.RecordBatch, framing: Framing) -> pa.RecordBatch:
        (fs, root), payloads = open_in_task(records_uri), [b""] * len(entries)
        offsets = entries["offset"].to_numpy()
        lengths = entries["n_tokens"].to_numpy() * id_type.itemsize
        file_order = np.argsort(entries["start"].to_numpy())
        for rows in np.split(
            file_order, find_run_starts(entries["shard"].to_numpy()[file_order])[1:]
        ):
            filename = entries["file"][rows[0]].as_py()
            with fs.open_input_file(posixpath.join(root, filename)) as file:
                records = list(
                    _read_ranges(file, offsets[rows], lengths[rows] + FRAME_BYTES)
                )
            for row, payload in zip(rows, framing.payloads(records)):
                if payload is None:
                    raise OSError(
                        f"The record at byte {offsets[row]} of {filename} is damaged"
                    )
                payloads[row] = payload
        ids = np.frombuffer(b"".join(payloads), id_type).astype("<i4")
        bounds = lengths_to_offsets(
            [len(payload) // id_type.itemsize for payload in payloads]
        )
        if packed:
            ids_column = from_flat_bytes(ids, 4 * bounds, pa.large_binary()).cast(
                pa.binary()
            )
        else:
            ids_column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        columns = [entries["doc_id"], entries["start"], np.diff(bounds), ids_column]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        framing = Framing()
        for batch in batches:
            bounds = [
                *find_run_starts(
                    batch["n_tokens"].to_numpy().cumsum()
                    * id_type.itemsize
                    // PIECE_BYTES
                ),
                len(batch),
            ]
            for start, end in zip(bounds, bounds[1:]):
                yield fetch_records(batch[start:end], framing)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return index.mapInArrow(read_partition, schema)


def _read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Read byte ranges given in ascending order, coalescing adjacent ranges into one request."""
    bounds = lengths_to_offsets(lengths)
    runs = [*find_run_starts(offsets - bounds[:-1]), len(offsets)]
    for first, end in zip(runs, runs[1:]):
        split_points = (bounds[first : end + 1] - bounds[first]).tolist()
        data = file.read_at(split_points[-1], offsets[first])
        yield from (
            data[start:stop] for start, stop in zip(split_points, split_points[1:])
        )
