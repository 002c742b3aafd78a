"""Token ids on disk as shuffled byte planes.

Documents are encoded in ascending ``doc_id`` order and cut into chunks of whole documents. A
chunk's ids are taken in blocks of fixed size; of each block the lowest bytes of all ids are stored
together, then the next bytes, and so on, and each such plane is compressed with Zstandard. Planes
of equal or similar bytes compress far better than ids in a row.

The files are Parquet, so Spark commits them as a whole and any reader of the store finds them. The
columns beside the planes are the chunk index: place in the file, and each document's id and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.lake import run_folder, table_path
from orderlake.llm.encoding import encoder, tokenizer_definition

END_ID = 2
BLOCK_IDS = 1 << 16
ID_BYTES = 4
CHUNK_SCHEMA = "file int, before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"


def packed(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of ``ids``, block after block, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
        planes += [compress(np.ascontiguousarray(block[:, i]).tobytes()) for i in range(ID_BYTES)]
    return planes


def unpacked(planes: list[bytes]) -> np.ndarray:
    """The ids whose planes ``packed`` has made."""
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = []
    for start in range(0, len(planes), ID_BYTES):
        rows = [np.frombuffer(decompress(p), np.uint8) for p in planes[start : start + ID_BYTES]]
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _chunks(definition: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(definition).all_ids, np.array([end_id], "<u4").tobytes()
    context = TaskContext.get()
    file, before = context.partitionId() if context else 0, 0
    doc_ids: list[int | None] = []
    texts: list[bytes] = []
    size = 0

    def chunk() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        row = [file, before, len(ids), doc_ids, [len(t) // ID_BYTES for t in texts], packed(ids)]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        names = ["file", "before", "n_ids", "doc_ids", "lengths", "planes"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        encoded = encode(text.as_py() or "" for text in batch.column("text"))
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            doc_ids.append(doc_id)
            texts.append(ids + end)
            size += len(texts[-1]) // ID_BYTES
            if size >= BLOCK_IDS:
                yield chunk()
                before, size, doc_ids, texts = before + size, 0, [], []
    if doc_ids:
        yield chunk()


def write_token_blocks(documents: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode the documents and write their ids as a new table at ``path``.

    Null texts count as empty, and every document ends with ``end_id``. Rows of equal ``doc_id``
    follow each other; those without one come first.
    """
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda batches: _chunks(definition, end_id, batches), CHUNK_SCHEMA)
        .write.option("compression", "uncompressed")
        .parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = unpacked(row["planes"]), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            each = [ids[b - n : b].tobytes() for b, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(each, pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a table of token blocks, from its files alone.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian unsigned 32-bit
    integers, ``n_tokens`` of them.
    """
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = (  # one row per file, so their order is no task's burden
        chunks.groupBy("file")
        .agg(F.sum("n_ids").alias("file_ids"), F.min(F.when(F.col("before") == 0, F.col("doc_ids")[0])).alias("first"))
        .select("file", F.coalesce(F.sum("file_ids").over(earlier), F.lit(0)).alias("file_start"))
    )
    return (
        chunks.join(F.broadcast(files), "file")
        .select((F.col("file_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "planes")
        .mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )


def token_blocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, write the ids, and read back each document's place and checksum."""
    path = run_folder(spark, "token-blocks")
    write_token_blocks(spark.read.parquet(table_path(tables_dir, "documents")), path, tokenizer_definition())
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
