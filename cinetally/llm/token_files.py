"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A folder holds, for each part of the corpus in ascending document order:

* `<part>.ids`: the ids of its documents in a row, little-endian unsigned 16-bit integers
  if the vocabulary allows it, else 32-bit ones;
* `<part>.idx`: for each document its id and the end of its ids within the part, as
  little-endian signed 64-bit integers;

and `parts`, a Parquet table with each part's file name, integer width, sizes and `base`, the
number of ids in all parts before it. Every attempt at a task writes under a name of its own
and only `parts` says which files count, so failed attempts do no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cinetally.llm.word_ids import encoder

#: Stands for a null document id in index files.
NO_ID = -(2**63)
BATCH_BYTES = 8_000_000


def write(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int | None = None, parts: int = 0) -> None:
    """Encode every text and write the files to a new folder that all executors reach.

    Null texts count as empty; null document ids come first. Rows with the same id are all
    kept, in the order of their texts. `end_id` follows each document's ids. Without
    `parts`, the session's number of shuffle partitions is used.
    """
    spark = docs.sparkSession
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        filesystem, path = FileSystem.from_uri(folder)
        size = rows = 0
        with (
            encoder(tokenizer_json) as words,
            filesystem.open_output_stream(f"{path}/{name}.ids") as ids,
            filesystem.open_output_stream(f"{path}/{name}.idx") as index,
        ):
            width = np.dtype(words.kind).itemsize
            end = b"" if end_id is None else np.array([end_id], words.kind).tobytes()
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    size += ids.write(words.encode(text.as_py()) + end) // width
                    index.write(np.array([NO_ID if doc_id is None else doc_id, size], "<i8").tobytes())
                    rows += 1
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "width": [width], "documents": [rows], "tokens": [size]}
        )

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = "part long, name string, width long, documents long, tokens long"
    saved = sorted(ordered.mapInArrow(save, schema).collect())
    bases = accumulate((row.tokens for row in saved), initial=0)
    rows = [(*row, base) for row, base in zip(saved, bases, strict=False)]
    spark.createDataFrame(rows, f"{schema}, base long").coalesce(1).write.parquet(f"{folder}/parts")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before), n_tokens, ids.

    `ids` is binary: little-endian unsigned 32-bit integers. Local files are memory-mapped.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            if not part["documents"]:
                continue
            with (
                filesystem.open_input_file(f"{path}/{part['name']}.idx") as index,
                pa.memory_map(f"{path}/{part['name']}.ids")
                if isinstance(filesystem, LocalFileSystem) and part["tokens"]
                else filesystem.open_input_file(f"{path}/{part['name']}.ids") as ids,
            ):
                doc_ids, ends = np.frombuffer(index.read(), "<i8").reshape(-1, 2).T
                starts = np.concatenate([[0], ends[:-1]])
                first = 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + BATCH_BYTES // 4)))
                    ids.seek(int(starts[first]) * part["width"])
                    data = ids.read(int(ends[last - 1] - starts[first]) * part["width"])
                    wide = np.frombuffer(data, f"<u{part['width']}").astype("<u4")
                    offsets = 4 * np.append(starts[first:last], ends[last - 1]) - 4 * starts[first]
                    binary = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(wide)]
                    )
                    own = doc_ids[first:last]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, mask=own == NO_ID),
                        "start": part["base"] + starts[first:last],
                        "n_tokens": ends[first:last] - starts[first:last],
                        "ids": binary.cast(pa.binary()),
                    })
                    first = last

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(load, "doc_id long, start long, n_tokens long, ids binary")
