"""Map-side summaries of many numeric columns at once.

Exploding a hundred columns into long format and aggregating costs several times more than sorting each
column of a bounded chunk of rows. Each task therefore summarises its chunks, and Spark merges the results.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.values import quoted
from riskframe.runtime import ship_package

CHUNK_BYTES = 64 * 2**20


def iter_table_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer record batches and yield them as Arrow tables of about ``CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def summarise_numeric_chunks(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[int, np.ndarray], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Summarise ``columns`` per chunk, returning ``slot`` (the column index) and the ``schema_ddl`` fields.

    ``summarise(column_index, values)`` receives the chunk's finite values in ascending order and is
    skipped if there are none. It must return one scalar or array for each field in ``schema_ddl``.
    """
    schema = StructType.fromDDL(f"slot int, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_table_chunks(batches):
            for column_index, column in enumerate(chunk.columns):
                values = column.to_numpy().astype(float)
                values = np.sort(values[np.isfinite(values)])
                if len(values):
                    arrays = np.broadcast_arrays(
                        [column_index], *summarise(column_index, values)
                    )
                    yield pa.record_batch(list(arrays), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.selectExpr(*map(quoted, columns)).mapInArrow(summarise_partition, schema)
