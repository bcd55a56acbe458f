"""Read and write token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A token directory holds one Arrow IPC file per range of document ids, and a Parquet ``manifest`` that lists
them in order. Documents are stored contiguously, and only a file's last sequence is padded. Each
row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``documents``: ``(doc_id, start, n_tokens)`` for each document that starts in this sequence, where ``start``
  is the token offset within the file.

All record batches but the last have the same row count, so any sequence can be located by integer division.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from eventlens.llm.batches import sizes_to_offsets, list_array, slice_batches
from eventlens.llm.documents import text_or_empty
from eventlens.llm.tokens import ENCODED_BYTES, Vocabulary, id_bytes
from eventlens.paths import SharedPath

BATCH_TOKENS = 1 << 20

_DOCUMENT_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize all texts into a new ``output_dir``, in ascending ``doc_id`` order, and return its manifest.

    The manifest has ``(shard, file, n_documents, n_tokens, first_token)``. Each task attempt streams to a uniquely
    named file, and Spark commits only one attempt's row to the manifest, so orphaned files from a lost executor
    are never read. The directory must be on a file system accessible to both Spark and PyArrow.

    Null or empty text is encoded as just the EOS id, and long texts span as many sequences as needed. Null ids
    sort last. Rows with duplicate ids are all written, ordered by text hash. Empty input produces no token files.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    output_path = SharedPath(spark, output_dir)
    output_path.make_folder()
    base_uri = output_path.uri()
    get_encoder = vocabulary.ship(spark)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, ENCODED_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = get_encoder()
        shard_id = TaskContext.get().partitionId()
        filename = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        id_type = np.dtype(np.uint16 if encoder.largest_id < 1 << 16 else np.uint32)
        filesystem, path = _resolve_filesystem(f"{base_uri}/{filename}")
        with filesystem.open_output_stream(path) as sink:
            writer = _SequenceWriter(
                sink, id_type, sequence_length, max(batch_tokens // sequence_length, 1)
            )
            for batch in chain([first_chunk], chunks):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
            writer.finish()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard_id,
                    "file": filename,
                    "n_documents": writer.n_documents,
                    "n_tokens": writer.n_tokens,
                }
            ]
        )

    # Identical rows can be in any order, so salt with the input partition id to spread heavy duplicates across files.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    shards = (
        docs.select(
            col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shard,
            "shard BIGINT, file STRING, n_documents BIGINT, n_tokens BIGINT",
        )
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("first_token", first_token).write.parquet(f"{base_uri}/manifest")
    return spark.read.parquet(f"{base_uri}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents in a token directory as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the global token offset, excluding padding. ``ids`` includes the EOS id.
    """
    base_uri = SharedPath(spark, input_dir).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{base_uri}/{shard['file']}") as file:
                for documents in filter(len, file.documents()):
                    starts, sizes = (
                        documents.field("start").to_numpy(),
                        documents.field("n_tokens").to_numpy(),
                    )
                    ids = id_bytes(
                        file.ids(int(starts[0]), int(sizes.sum())),
                        sizes_to_offsets(sizes),
                    )
                    columns = [
                        documents.field("doc_id"),
                        starts + shard["first_token"],
                        sizes,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.parquet(f"{base_uri}/manifest")
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._source = filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = int(self._reader.schema.metadata[b"batch_rows"])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return one sequence's token ids and attention mask as views of the file."""
        batch_index, row = divmod(index, self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return a copy of ``count`` consecutive token ids, which may span sequences and batches."""
        batch_tokens = self._batch_rows * self.sequence_length
        chunks = []
        for batch_index in range(
            start // batch_tokens, (start + count - 1) // batch_tokens + 1
        ):
            values = self._reader.get_batch(batch_index)["input_ids"].values.to_numpy()
            chunks.append(
                values[
                    max(start - batch_index * batch_tokens, 0) : start
                    + count
                    - batch_index * batch_tokens
                ]
            )
        return np.concatenate(chunks)

    def documents(self) -> Iterator[pa.StructArray]:
        """Yield, for each batch, the metadata of the documents that start in it."""
        return (
            self._reader.get_batch(batch_index)["documents"].flatten()
            for batch_index in range(self._reader.num_record_batches)
        )


class _SequenceWriter:
    """Writes a stream of documents as batches of sequences, buffering less than one batch between calls."""

    def __init__(
        self,
        sink: pa.NativeFile,
        id_type: np.dtype,
        sequence_length: int,
        batch_rows: int,
    ):
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT_ARROW_TYPE),
        }
        self._schema = pa.schema(fields, {"batch_rows": str(batch_rows)})
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = sequence_length
        self._batch_tokens = batch_rows * sequence_length
        self._ids = np.empty(0, id_type)
        self._documents = pa.array([], _DOCUMENT_ARROW_TYPE)
        self.n_documents = 0
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        new_documents = pa.StructArray.from_arrays(
            [doc_ids, self.n_tokens + offsets[:-1], np.diff(offsets)],
            fields=list(_DOCUMENT_ARROW_TYPE),
        )
        self._documents = pa.concat_arrays([self._documents, new_documents])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def finish(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._file.close()

    def _write(self, count: int) -> None:
        """Flush the first ``count`` buffered token ids as one batch."""
        ids = np.pad(self._ids[:count], (0, -count % self._length))
        mask = np.pad(np.ones(count, bool), (0, len(ids) - count))
        sequence_offsets = (
            self.n_tokens - len(self._ids) + np.arange(0, len(ids) + 1, self._length)
        )
        doc_offsets = np.searchsorted(
            self._documents.field("start").to_numpy(), sequence_offsets
        )
        n_docs = int(doc_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (ids, mask)
        ]
        self._file.write(
            pa.record_batch(
                [*columns, list_array(doc_offsets, self._documents[:n_docs])],
                self._schema,
            )
        )
        self._ids, self._documents = self._ids[count:], self._documents[n_docs:]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)
