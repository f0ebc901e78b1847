"""Count the tokens of each document in flat token files that have no index.

A file is nothing but ids of a fixed width, each document closed by an
end-of-document id. Files are read in blocks, in parallel: a block is searched
for that id in one vectorised comparison. A document may have begun in an
earlier block, so the last end of all blocks before, a running maximum over a
few numbers for each block, gives every block's first document its beginning.

Empty files have no documents. Tokens after the last end are a document that
isn't closed. Bytes after the last whole id are left out. A document may span
any number of blocks, and one file may be as large as the store allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import staged

BLOCK_BYTES = 8 * 2**20


def document_ends(tokens: np.ndarray, separator: int) -> np.ndarray:
    """Places just after each end-of-document id."""
    return np.flatnonzero(tokens == separator) + 1


def _scan(separator: int, dtype: str):
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, block, begin, size, is_last in batch[["path", "block", "begin", "size", "is_last"]].itertuples(index=False):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(size, begin), dtype)
                ends = document_ends(tokens, separator)
                closed = np.ones(len(ends), bool)
                if is_last and (ends[-1] if len(ends) else 0) < len(tokens):
                    ends, closed = np.append(ends, len(tokens)), np.append(closed, False)
                ends = ends + begin // width
                yield pd.DataFrame({"path": path, "block": block, "start": pd.Series([None, *ends[:-1]][:len(ends)], dtype="Int64"),
                                    "end": ends, "closed": closed})

    return scan


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document in the files below `path`: path, start, n_tokens, closed.

    `start` is the place of its first token in the file; the end-of-document id
    isn't counted. A document whose id is missing at the end of a file isn't
    closed. Executors open the files through Arrow, by the paths Spark lists.
    """
    width = np.dtype(dtype).itemsize
    step = block_bytes // width * width
    whole = F.floor(F.col("length") / width) * width
    begins = F.transform(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / step)), lambda i: i * step)
    files = (spark.read.format("binaryFile").load(path)  # lists paths and lengths; contents aren't read
             .select(F.regexp_replace("path", "^file:/+", "file:///").alias("path"), whole.alias("size")).where("size > 0"))
    blocks = files.select("path", F.col("size").alias("all"), F.posexplode(begins).alias("block", "begin")).select(
        "path", "block", "begin", F.least(F.lit(step), F.col("all") - F.col("begin")).alias("size"),
        (F.col("begin") + step >= F.col("all")).alias("is_last"))
    blocks = staged(blocks, "token-blocks").repartition("path", "block")
    found = staged(blocks.mapInPandas(_scan(separator, dtype), "path string, block int, start long, end long, closed boolean"), "document-ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The first row of a block with any end, with the last end of the blocks before it.
    firsts = (found.groupBy("path", "block").agg(F.max("end").alias("last"), F.min("end").alias("end"), F.min_by("closed", "end").alias("closed"))
              .select("path", F.coalesce(F.max("last").over(before), F.lit(0)).alias("start"), "end", "closed"))
    rows = found.where(F.col("start").isNotNull()).select("path", "start", "end", "closed").unionByName(firsts)
    return rows.select("path", "start", (F.col("end") - F.col("start") - F.col("closed").cast("int")).alias("n_tokens"), "closed")
