"""Helpers for running Arrow and NumPy code on a text column in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from vitalake.llm import ragged
from vitalake.shipping import ship_library

# Bytes of text a task processes at once. Its working memory is tens of times larger.
SLICE_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and set the Arrow batch size to ``SLICE_BYTES`` unless already configured.

    Spark's default batches are 16 times larger, and both the JVM and the Python worker hold several copies per task.
    The setting must stay in place because results are evaluated lazily, after the operator has returned.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD. All operators read text this way."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(sizes: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that exceed ``slice_bytes`` by at most their last row, freeing unused Arrow memory after each."""
    starts = np.flatnonzero(
        np.diff(
            ragged.lengths_to_offsets(sizes.to_numpy())[:-1] // slice_bytes, prepend=-1
        )
    )
    for start, stop in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of sanitized text in an Arrow UDF. It must return one ``return_type`` value per text."""
    prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(pc.binary_length(texts), slice_bytes):
                yield func(texts[row_slice])

    return process_batches(sanitize_text(text))
