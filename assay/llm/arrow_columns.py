"""New columns computed in Arrow batches from some columns, beside the columns a table has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assay.llm.columns import free_name

#: Rows computed and handed back together, so that what long texts give doesn't pile up on either side.
ROWS_TOGETHER = 1024


def with_arrow_columns(df: DataFrame, inputs: list[str], new: StructType,
                       make: Callable[[], Callable[..., list[pa.Array]]], keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) and the columns ``new``, computed from ``inputs``.

    Only the inputs are sent to Python, and only the new columns come back. ``make`` is called once per
    task and returns the function from a batch's input arrays to the new arrays. A new column takes the
    place of a kept one of its name; the others come last.
    """
    names = new.names
    order = list(dict.fromkeys([*(df.columns if keep is None else keep), *names]))
    made = free_name(df, "made")

    @F.arrow_udf(new)
    def computed(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        compute = make()
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            for first in range(0, len(columns[0]), ROWS_TOGETHER):
                yield pa.StructArray.from_arrays(compute(*[c.slice(first, ROWS_TOGETHER) for c in columns]), names)
        pa.default_memory_pool().release_unused()

    # Declared so, a function isn't run once more for each filter on what it gives.
    both = df.select(*[F.col(f"`{name}`") for name in order if name not in names],
                     computed.asNondeterministic()(*[F.col(f"`{name}`") for name in inputs]).alias(made))
    return both.select(*[F.col(made)[name].alias(name) if name in names else F.col(f"`{name}`") for name in order])
