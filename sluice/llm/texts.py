"""Shared helpers: running a function over whole document texts, and splitting texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows handled at a time within an Arrow batch, so that a run of very long texts stays small in memory.
ROWS_AT_A_TIME = 256

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_ALNUM = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("a"), ord("z") + 1))
_WORD_BYTES = bytes(
    b + 32 if b in _UPPER else b if b in _ALNUM or b >= 0x80 else 0x20 for b in range(256)
)
_WORD_AND_LINE_BYTES = _WORD_BYTES[:10] + b"\n" + _WORD_BYTES[11:]
_LOWER_BYTES = bytes(b + 32 if b in _UPPER else b for b in range(256))


def alnum_words(text: str) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def words_and_lines(texts: list[str]) -> bytes:
    """The texts below each other, with the words of :func:`alnum_words`, newlines, and spaces for all else."""
    return "\n".join(texts).encode("utf-8", "surrogatepass").translate(_WORD_AND_LINE_BYTES)


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and every other character, and so every position, unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER_BYTES).decode("utf-8", "surrogatepass")


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list, list[str]], Iterable[dict | None]]],
              schema: str, id_col: str = "doc_id", text_col: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply a function to whole texts, in Arrow batches where the rows lie, without a shuffle.

    ``start()`` runs once per task and returns ``f(ids, texts, *extra columns)``, which yields
    result rows as dicts. NULL texts arrive as empty strings. ``extra`` names further columns to pass.
    """
    columns = [F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
               *[F.col(f"`{c}`").alias(f"x{i}") for i, c in enumerate(extra)]]
    arrow = _arrow_schema(docs, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                rows = [r for r in work(*[c.to_pylist() for c in part.columns]) if r is not None]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return docs.select(*columns).mapInArrow(run, schema)


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], Iterable[bool]]],
               text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, for whose whole text ``start()(texts)`` is true; no join, no shuffle."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                texts = [t or "" for t in part.column(place).to_pylist()]
                yield part.filter(pa.array([bool(k) for k in keep(texts)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
