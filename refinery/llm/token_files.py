"""Store a tokenized corpus as Arrow IPC stream files that a trainer can memory-map for random access.

Each file (shard) contains whole documents, concatenated and packed into fixed-length rows:

    input_ids       fixed-size list of uint16 (uint32 for larger vocabularies); a shard's last row is padded with 0
    attention_mask  fixed-size list of booleans, false for padding
    doc_ids         ids of the documents that start in this row
    doc_lengths     token count of each of those documents, including tokens in subsequent rows

The `manifest` Parquet table in the same folder lists the shards in order. Files missing from the manifest are
not part of the corpus, and a folder without a manifest is not considered a corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64, zeroifnull

from refinery import files
from refinery.llm import task_files
from refinery.llm.batches import (
    sizes_to_offsets,
    map_batches,
    cache_per_worker,
    split_batches,
    sanitize_text,
)
from refinery.llm.tokens import ID_TYPE, DocumentTokenizer, ids_to_binary

MANIFEST = "manifest"
OPEN_SHARDS = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    *,
    sequence_length: int = 1024,
    shard_tokens: int = 2**27,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize `docs` and write them in ascending integer id order to `folder`, which must not contain a corpus.

    Documents are range-partitioned in a single shuffle. Each task streams its partition through the tokenizer
    and rolls over to a new shard once the current one reaches `shard_tokens`.

    A null or empty text is stored as just the end-of-text token, and a long text spans multiple rows. Null ids
    sort first. Rows with duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a corpus")
    files.make_folder(spark, folder)
    output_uri = task_files.folder_uri(spark, folder)
    token_dtype = np.dtype(np.uint16 if tokenizer.highest_id < 2**16 else np.uint32)
    get_encoder = cache_per_worker(spark, tokenizer.encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encode = get_encoder()
        chunks = split_batches(batches, "text")
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_chunk in zip(count(), chunks):
            file_name = task_files.unique_file_name(
                f"tokens-{partition_id:06d}-{shard_index:04d}", "arrows"
            )
            with task_files.create(output_uri, file_name) as sink:
                writer = _ShardWriter(sink, sequence_length, token_dtype)
                for chunk in chain([first_chunk], chunks):
                    writer.append(chunk["doc_id"], *encode(chunk["text"]))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield [partition_id], [shard_index], [file_name], [writer.n_tokens], [
                writer.n_sequences
            ]

    # The last two keys reduce skew by spreading rows with the same id across partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_batches(
        sorted_docs,
        "task int, number int, file string, n_tokens long, n_sequences long",
        write_partition,
    )
    preceding_shards = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.select(
        "file",
        zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("first_token"),
        "n_tokens",
        zeroifnull(F.sum("n_sequences").over(preceding_shards)).alias("first_sequence"),
        "n_sequences",
    ).write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`."""
    input_uri = task_files.folder_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_memory_mapped(input_uri, shard["file"]) as stream:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(stream), shard["first_token"]
                )

    shards = spark.read.parquet(f"{folder}/{MANIFEST}")
    partitioned_shards = shards.repartitionByRange(
        max(shards.count(), 1), "first_token"
    )
    return map_batches(
        partitioned_shards,
        "doc_id long, start long, n_tokens long, ids binary",
        read_shards,
    )


class TokenSequences:
    """Random access to the stored sequences for a training data loader. Does not require a Spark session.

    `sequences[i]` returns the token ids (NumPy) and attention mask (Arrow) as zero-copy views of the mapped file.
    `folder` is an absolute path or a URI; remote shards are fetched on first access.
    """

    def __init__(self, folder: str):
        manifest = pq.read_table(f"{folder}/{MANIFEST}").sort_by("first_sequence")
        self._folder = folder
        self._files = manifest["file"].to_pylist()
        self._bounds = sizes_to_offsets(manifest["n_sequences"].to_numpy()).tolist()
        self._shard = lru_cache(OPEN_SHARDS)(self._map_shard)

    def __len__(self) -> int:
        return self._bounds[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        index = range(len(self))[index]
        shard_index = bisect_right(self._bounds, index) - 1
        shard = self._shard(shard_index)
        row = index - self._bounds[shard_index]
        return (
            shard["input_ids"][row].values.to_numpy(zero_copy_only=True),
            shard["attention_mask"][row].values,
        )

    def _map_shard(self, shard_index: int) -> pa.Table:
        with task_files.open_memory_mapped(
            self._folder, self._files[shard_index]
        ) as stream:
            return pa.ipc.open_stream(stream).read_all()


class _ShardWriter:
    """Streaming writer that packs documents into fixed-length rows, buffering only the last incomplete row."""

    def __init__(self, sink: pa.NativeFile, row_length: int, token_dtype: np.dtype):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(token_dtype), row_length),
                "attention_mask": pa.list_(pa.bool_(), row_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_lengths": pa.list_(pa.int64()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._row_length = row_length
        self._ids = np.empty(0, token_dtype)
        self._docs = pa.record_batch(
            {name: pa.array([], pa.int64()) for name in ("id", "start", "length")}
        )
        self.n_tokens = self.n_sequences = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        new_docs = pa.record_batch(
            [doc_ids, self.n_tokens + offsets[:-1], np.diff(offsets)],
            schema=self._docs.schema,
        )
        self._docs = pa.concat_batches([self._docs, new_docs])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self.n_tokens += len(token_ids)
        self._write(len(self._ids) // self._row_length)

    def finish(self) -> None:
        self._write(1 if len(self._ids) else 0)
        self._stream.close()

    def _write(self, n_rows: int) -> None:
        if not n_rows:
            return
        size = n_rows * self._row_length
        token_ids, self._ids = self._ids[:size], self._ids[size:]
        padding = (0, size - len(token_ids))
        padded_arrays = [
            np.pad(token_ids, padding),
            np.pad(np.ones(len(token_ids), bool), padding),
        ]

        row_starts = (self.n_sequences + np.arange(n_rows + 1)) * self._row_length
        doc_offsets = np.searchsorted(
            self._docs["start"].to_numpy(), row_starts
        ).astype(np.int32)
        started_docs, self._docs = (
            self._docs[: doc_offsets[-1]],
            self._docs[doc_offsets[-1] :],
        )

        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._row_length)
            for values in padded_arrays
        ]
        columns += [
            pa.ListArray.from_arrays(doc_offsets, started_docs[name])
            for name in ("id", "length")
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += n_rows


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], start: int
) -> Iterator[list]:
    """Reassemble the documents in a shard, yielding each one as soon as its last row has been read."""
    token_ids = np.empty(0, ID_TYPE)
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    for batch in batches:
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        token_ids = np.concatenate([token_ids, unpadded.to_numpy()])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        lengths = np.concatenate([lengths, batch["doc_lengths"].flatten().to_numpy()])

        offsets = sizes_to_offsets(lengths)
        n_complete = np.searchsorted(offsets, len(token_ids), side="right") - 1
        yield doc_ids[:n_complete], start + offsets[:n_complete], lengths[
            :n_complete
        ], ids_to_binary(token_ids, offsets[: n_complete + 1])
        token_ids = token_ids[offsets[n_complete] :]
        doc_ids = doc_ids[n_complete:]
        lengths = lengths[n_complete:]
        start = start + offsets[n_complete]
