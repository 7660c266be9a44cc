"""Functions of whole text columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_PER_OUTPUT = 500


def map_arrow(
    docs: DataFrame, source: str, columns: dict[str, str], build: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """Replace the binary column ``source`` by ``columns`` (types by name),
    which a function of that column makes.  ``build`` returns the function and
    runs once per task.  Rows go back a few hundred at a time, so that results
    of long texts don't pile up; all other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_OUTPUT):
                part = batch.slice(at, ROWS_PER_OUTPUT)
                found = work(part.column(len(rest)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], [*rest, *columns])

    rest = [c for c in docs.columns if c != source]
    types = {c: docs.schema[c].dataType.simpleString() for c in rest} | columns
    return docs.select(*rest, source).mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in types.items()))
