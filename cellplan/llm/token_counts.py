"""Document lengths from flat files of token ids without an index.

Files are cut into blocks that are read on their own. Each block finds its end-of-document ids in one vectorised
comparison; a running maximum over the blocks of a file then tells where the document that a block begins in started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that a task reads at once.
BLOCK_BYTES = 8_000_000


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI or of an absolute path."""
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file:///" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path and length in bytes of the files in a folder; their content is not read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def document_lengths(files: DataFrame, separator: int, dtype: str = "uint16", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns path, place (0, 1, ... within the file), start and n_tokens of every document.

    files: path and length in bytes. Every document but the last of a file must end with ``separator``, which is not
    counted. Documents may span any number of blocks. Empty documents have 0 tokens; an empty file has no document.
    """
    width = np.dtype(dtype).itemsize
    block_bytes -= block_bytes % width

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, offset in zip(*(batch.column(c).to_pylist() for c in ("path", "length", "offset"))):
                store, name = open_folder(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, length - offset), offset), dtype)
                ends = np.flatnonzero(ids == separator) + offset // width
                if offset + block_bytes >= length and ids[-1] != separator:
                    ends = np.append(ends, length // width)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([offset]), pa.array([ends], pa.list_(pa.int64()))], ["path", "offset", "ends"])

    whole = files.where(F.col("length") >= width).withColumn("length", F.col("length") - F.col("length") % width)
    count = whole.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 0
    blocks = whole.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("offset"))
    before = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    found = (blocks.repartition(int(max(1, min(count, 100_000))), "path", "offset").mapInArrow(find, "path string, offset long, ends array<long>")
             .withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)))
             .withColumn("earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))))
    starts = F.slice(F.concat(F.array("open"), F.transform("ends", lambda end: end + 1)), 1, F.size("ends"))
    return (found.select("path", "earlier", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("k", "span"))
            .select("path", (F.col("earlier") + F.col("k")).alias("place"), "span.start", (F.col("span.end") - F.col("span.start")).alias("n_tokens")))
