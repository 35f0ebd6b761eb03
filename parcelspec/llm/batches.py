"""Apply vectorised functions to whole texts in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes of text. A longer text is kept whole in an oversized chunk."""
    if not len(texts):
        return
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_offsets = np.linspace(
        0, end_offsets[-1], max(1, round(end_offsets[-1] / chunk_bytes)) + 1
    )[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(end_offsets, split_offsets, "right"), len(texts)]
    )
    for start, stop in pairwise(boundaries.tolist()):
        yield slice(start, stop)


def release_memory() -> None:
    """Return unused memory to the OS. In reused workers, the Arrow and NumPy allocators would each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    text: Column | str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to a struct matching `schema_ddl`. `batch_fn` maps an array of texts to one sequence per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_chunk(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(texts), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            process_chunk(texts[rows]) for rows in iter_chunks(texts, chunk_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so that Spark does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(sanitise_text(text))


def broadcast_cached(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object so that workers reuse it, and its internal caches, across tasks."""

    class CloudpickleWrapper:
        """Serialise with cloudpickle: a plain broadcast pickles classes by reference, and executors may lack them."""

        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def select_document_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Select `doc_id` and expand the fields of `struct_col` into top-level columns."""
    return docs.select("doc_id", struct_col.alias("found")).select("doc_id", "found.*")
