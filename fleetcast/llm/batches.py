"""Column functions over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Arrow types by the names used in DDL schemas.
_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL string of plain columns."""
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in ddl.split(","))])


def map_texts(docs: DataFrame, function: Callable[[list[str | None]], list], added: str) -> DataFrame:
    """``doc_id`` and the columns ``added``, which ``function`` makes from a batch's texts.

    Identifiers pass through untouched, so null ids stay null.  Only ``doc_id`` and
    ``text`` are read, whatever else ``docs`` holds.
    """
    ddl = f"doc_id long, {added}"
    schema = arrow_schema(ddl)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch.column("text").to_pylist())
            made = [pa.array(c, field.type) for c, field in zip(columns, list(schema)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, ddl)
