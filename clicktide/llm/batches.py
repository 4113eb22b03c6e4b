"""Add columns that Python computes from a text column, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from clicktide.llm.words import slices, utf8


def text_parts(batch: pa.RecordBatch, *places: int) -> Iterator[tuple]:
    """Consecutive rows of a batch, with the texts of some columns as lists in UTF-8.

    Only a few megabytes of texts become Python objects at a time, not the whole batch's.
    """
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
                for place in places)
    for part in slices(sizes.tolist()):
        rows = batch.slice(part.start, part.stop - part.start)
        yield rows, *(utf8(rows.column(place).to_pylist()) for place in places)


def add_from_text(docs: DataFrame, columns: T.StructType,
                  compute: Callable[[list[bytes]], list]) -> DataFrame:
    """``docs`` with ``columns``, which ``compute`` gives for lists of texts in UTF-8.

    ``compute`` returns one sequence per column.  A null text is passed as an empty one.  A
    column of ``docs`` that has the name of a new one is replaced.
    """
    kept = docs.drop(*columns.names)
    names = kept.columns + columns.names
    place = kept.columns.index("text")
    types = [to_arrow_type(field.dataType) for field in columns]

    def run(batches):
        for batch in batches:
            for rows, texts in text_parts(batch, place):
                found = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    rows.columns + [pa.array(v, t) for v, t in zip(found, types)], names)

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + columns.fields))


def remainder(column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int):
    """Texts and labels of at most ``size`` labelled documents of either label, as pandas.

    The ids are drawn by their hash from the label table and sent to the documents, whose
    texts are not shuffled.  Equal texts come once.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(size) for value in (0, 1)]
    ids = drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"])
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toPandas()
    found["text"] = utf8(found["text"].tolist())
    return found.sort_values("doc_id").drop_duplicates("text")
