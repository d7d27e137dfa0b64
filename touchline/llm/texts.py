"""Reading and rewriting the text column, and running Python over it in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Text that Python works on at a time. A longer text makes its chunk longer; it is never cut.
CHUNK_SIZE = 512 * 1024


def sanitized_text() -> Column:
    """The `text` column as valid UTF-8, with null as the empty text."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    return sanitized_text().cast("binary")


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """Return a name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    return next(
        name for number in count() if (name := f"_{stem}_{number}") not in taken
    )


def iter_chunk_slices(sizes: Sequence[int] | pa.Array) -> Iterator[slice]:
    """Divide items of the given sizes into consecutive runs of about `CHUNK_SIZE`."""
    changes = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_SIZE))
    cuts = [0, *(changes + 1).tolist(), len(sizes)]
    return map(slice, cuts, cuts[1:])


def apply_text_udf(
    compute: Callable[..., Sequence], result_type: str, text: Column, *others: Column
) -> Column:
    """A column of `compute(texts, *others)`, which takes lists and returns a value for each text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                compute(*(column[chunk].to_pylist() for column in columns)), arrow_type
            )
            for chunk in iter_chunk_slices(pc.binary_length(columns[0]))
        ]
        return pa.concat_arrays(results)

    in_chunks.__name__ = compute.__name__
    # The result is repeatable. The mark only stops the optimizer from computing it again for every filter.
    return F.arrow_udf(in_chunks, spark_type).asNondeterministic()(text, *others)


def filter_on_computed(
    docs: DataFrame, value: Column, keep: Callable[[Column], Column]
) -> DataFrame:
    """Filter documents on a costly `value`, which is computed once."""
    name = unique_column_name(docs, "value")
    return docs.withColumn(name, value).where(keep(F.col(name))).drop(name)


def update_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace the texts for which `new_text` is not null, and their `n_chars` if there is such a column."""
    name = unique_column_name(docs, "text")
    updates = {"text": F.coalesce(name, F.col("text").cast("string"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(name).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(name, new_text).withColumns(updates).drop(name)
