"""Add columns computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(df: DataFrame, text: str, keep: list[str], added: str,
              build: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The ``keep`` columns of every row and the ``added`` ones (a DDL list) that ``build`` makes from its text.

    ``build`` gets the text column of a batch and returns one array for each
    added column.  A kept column whose name is also added gives way to it.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    keep = [c for c in keep if c.lower() not in names]
    source = uuid.uuid4().hex
    chosen = df.select(*[df[f"`{c}`"] for c in keep], df[f"`{text}`"].cast("string").alias(source))
    schema = StructType([*chosen.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *build(batch.columns[-1])], schema.names)

    return chosen.mapInArrow(run, schema)


def in_fold(doc_id: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a document belongs to the part kept out of training: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
