"""Stream a partition's rows through a Python generator, for steps that read or write files."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from gatetally.llm.transfer import limit_arrow_batch_size

_BATCH_ROWS = 1024
_BATCH_BYTES = 8 * 2**20


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_columns: Mapping[str, pa.DataType],
) -> DataFrame:
    """Call ``partition_fn`` once per partition, transferring input and output rows in Arrow batches of bounded size."""
    schema = pa.schema(output_columns)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in partition_fn(_iter_row_tuples(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(buffer) == _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return limit_arrow_batch_size(df).mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def _iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _BATCH_ROWS).columns
                )
            )
