"""Compress text columns before a shuffle, for a better ratio than the shuffle codec achieves."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.llm.arrays import slice_by_size


def compress_text(text: Column) -> Column:
    """Compress each text into a single Zstandard frame. The column must not contain nulls."""

    @F.arrow_udf("binary")
    def compress_udf(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(map(compressor.compress, texts.to_pylist()), pa.binary())

    return compress_udf(text.cast("binary"))


def decompress_in_batches(
    frames: pa.Array, batch_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices with their decompressed values, about ``batch_bytes`` bytes at a time."""
    frame_list = frames.to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    sizes = np.fromiter(map(zstandard.frame_content_size, frame_list), np.int64)
    for rows in slice_by_size(sizes, batch_bytes):
        yield rows, [decompressor.decompress(frame) for frame in frame_list[rows]]
