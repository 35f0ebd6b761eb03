"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in a given order, each followed by an EOS token, and packed into sequences.
Each file is an Arrow stream of record batches plus a footer for random access. Its columns are:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them.
- `attention_mask`: a fixed-size list of booleans, false only for the padding in a file's last sequence.
- `doc_ids` and `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

Each task attempt writes to a unique file name. The `manifest` Parquet table, committed by Spark,
lists the valid files, so failed or retried tasks cannot corrupt or duplicate data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspec.llm.batches import iter_chunks, sanitise_text
from parcelspec.llm.characters import offsets
from parcelspec.llm.pieces import CHUNK_BYTES
from parcelspec.llm.tokenizing import Encoder
from parcelspec.storage.files import HadoopFileSystem, escape_glob

# Target amount of text per file, which also determines how much work a task retry repeats.
TEXT_BYTES_PER_FILE = 512 << 20
_MANIFEST_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)


@dataclass(frozen=True)
class TokenLayout:
    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 512
    padding_id: int = 0


def estimate_file_count(
    docs: DataFrame, text_bytes_per_file: int = TEXT_BYTES_PER_FILE
) -> int:
    """Return the number of files needed to average at most `text_bytes_per_file`. Scans the `text` column."""
    (total_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    return -(-total_bytes // text_bytes_per_file)


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    layout: TokenLayout,
    order_by: str = "doc_id",
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize all rows, write them sorted by the `order_by` column, and return the manifest.

    `folder` must be accessible to all executors and contain no previous output. Each range partition becomes one
    file. The session's shuffle partition count is used unless `n_files` (default: `estimate_file_count(docs)`)
    is larger. Null or empty text produces only the EOS token; long text spans as many sequences as needed.
    Tied rows are all written, ordered by id and then by text hash; nulls sort last. Empty input writes no token files.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(folder)
    sort_cols = list(dict.fromkeys([order_by, "doc_id"]))
    text_df = docs.withColumn("doc_id", F.col("doc_id").cast("long")).select(
        *sort_cols, sanitise_text("text").alias("text")
    )
    sort_keys = [*map(F.asc_nulls_last, sort_cols), F.xxhash64("text")]
    n_files = estimate_file_count(text_df) if n_files is None else n_files
    # Spark only coalesces small partitions when no explicit partition count is given.
    partition_args = (
        [n_files]
        if n_files > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    # Use the source partition id as the last range key so that even identical rows are spread out.
    partitioned_df = text_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*partition_args, *sort_keys, "origin")
    write_shard = partial(
        _write_shard, folder=fs.qualified(folder), encoder=encoder, layout=layout
    )
    partitioned_df.drop("origin").sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its counts and `start`, the number of tokens in all preceding files."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob(f"{folder}/manifest")
    )
    return manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start`, `n_tokens`, `ids` and `file`.

    `start` is the number of tokens in all preceding documents, excluding padding. `ids` holds the
    document's token ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder)
    read_shards = partial(
        _read_shards, folder=HadoopFileSystem(spark, folder).qualified(folder)
    )
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary, file string"
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, path: str) -> None:
        fs, fs_path = _resolve_filesystem(path)
        self._source = (
            pa.memory_map(fs_path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(fs_path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._per_batch
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask. `ids.to_numpy()` is also a zero-copy view."""
        batch_idx, row_idx = divmod(index, self._per_batch)
        if not 0 <= batch_idx < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values,
            batch["attention_mask"][row_idx].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


class _SequencePacker:
    """Packs a stream of documents into full record batches, buffering only the incomplete batch."""

    def __init__(self, layout: TokenLayout, dtype: type) -> None:
        self.layout = layout
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(dtype), layout.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
        self.schema = pa.schema(
            fields, {name: str(value) for name, value in vars(layout).items()}
        )
        self.documents = self.tokens = 0
        self._ids = np.zeros(0, dtype)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        self.documents += len(doc_ids)
        self.tokens += len(token_ids) + len(doc_ids)
        self._ends = np.concatenate(
            [self._ends, len(self._ids) + offsets(np.diff(doc_offsets) + 1)[1:]]
        )
        self._ids = np.concatenate(
            [self._ids, np.insert(token_ids, doc_offsets[1:], self.layout.end_id)]
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        tokens_per_batch = self.layout.sequence_length * self.layout.sequences_per_batch
        while len(self._ids) >= tokens_per_batch:
            yield self._take(tokens_per_batch)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        seq_len = self.layout.sequence_length
        token_ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self.layout.padding_id,
        )
        mask = np.pad(np.ones(n_tokens, bool), (0, -n_tokens % seq_len))
        list_offsets = np.searchsorted(
            self._ends, np.arange(0, len(token_ids) + 1, seq_len), "right"
        )
        n_complete_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(token_ids), seq_len),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_complete_docs]),
            pa.ListArray.from_arrays(
                list_offsets,
                ((self._ends[:n_complete_docs] - 1) % seq_len + 1).astype(np.int32),
            ),
        ]
        self._ids, self._ends, self._doc_ids = (
            self._ids[n_tokens:],
            self._ends[n_complete_docs:] - n_tokens,
            self._doc_ids[n_complete_docs:],
        )
        return pa.record_batch(columns, schema=self.schema)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    layout: TokenLayout,
) -> Iterator[pa.RecordBatch]:
    dtype = (
        np.uint16
        if max(encoder.largest_id, layout.end_id, layout.padding_id) < 1 << 16
        else np.uint32
    )
    packer = _SequencePacker(layout, dtype)
    shard_id = TaskContext.get().partitionId()
    file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
    full_batches = (
        packed_batch
        for batch in batches
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES)
        for row_slice, token_ids, doc_offsets in encoder.encode(
            batch["text"][chunk], dtype
        )
        for packed_batch in packer.add(
            batch["doc_id"][chunk][row_slice], token_ids, doc_offsets
        )
    )
    with ExitStack() as stack:
        writer = None
        for packed_batch in chain(full_batches, packer.finish()):
            if writer is None:
                fs, path = _resolve_filesystem(f"{folder}/{file_name}")
                sink = stack.enter_context(fs.open_output_stream(path))
                writer = stack.enter_context(pa.ipc.new_file(sink, packer.schema))
            writer.write_batch(packed_batch)
    if packer.documents:
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "file": [file_name],
                "n_documents": [packer.documents],
                "n_tokens": [packer.tokens],
                "n_sequences": [-(-packer.tokens // layout.sequence_length)],
            }
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with TokenFile(f"{folder}/{shard['file']}") as token_file:
            yield from _unpack_documents(token_file, shard["start"], shard["file"])


def _unpack_documents(
    token_file: TokenFile, start: int, file_name: str
) -> Iterator[pa.RecordBatch]:
    """Yield a file's documents, reassembled across sequence and batch boundaries."""
    remainder = np.zeros(0, "<u4")
    for batch in token_file.batches():
        sequences = batch["input_ids"]
        doc_ends = batch["doc_ends"]
        end_offsets = (
            doc_ends.value_parent_indices().to_numpy() * sequences.type.list_size
            + doc_ends.flatten().to_numpy()
        )
        doc_offsets = np.concatenate([[0], len(remainder) + end_offsets])
        unpadded_ids = sequences.flatten().filter(batch["attention_mask"].flatten())
        token_ids = np.concatenate([remainder, unpadded_ids.to_numpy()], dtype="<u4")
        buffers = [
            None,
            pa.py_buffer((doc_offsets * token_ids.itemsize).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers),
                "file": pa.repeat(file_name, len(end_offsets)),
            }
        )
        start = start + doc_offsets[-1]
        remainder = token_ids[doc_offsets[-1] :]
