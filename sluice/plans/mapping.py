"""Datasets declared by a configuration mapping alone, as read from YAML or JSON.

::

    {"name": "returns", "delimiter": ";", "header": True,
     "columns": {"return_id": "bigint", "returned_at": "string", "reason": "string"},
     "validation": {"mandatory_columns": ["return_id"], "duplicate_keys": ["return_id"],
                    "max_bad_records_percent": 5},
     "transformations": [{"type": "trim"},
                         {"type": "date_normalizer", "columns": ["returned_at"], "formats": ["dd/MM/yyyy HH:mm"]},
                         {"type": "standardization", "mappings": {"reason": {"broken": "Damaged"}}}]}

``columns`` are the fields of the files in order. Only they and ``name`` are needed. The mapping is
checked as a whole, and every fault in it is named in one error, before any file is read or written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.time import parse_timestamp
from sluice.functions.values import clean_mapping
from sluice.operators.cleanse import STEP_TYPES
from sluice.plans.datasets import DatasetSpec

KEYS = {"name", "columns", "delimiter", "header", "validation", "transformations"}
VALIDATION_KEYS = {"mandatory_columns", "duplicate_keys", "max_bad_records_percent"}
STEP_KEYS = {"trim": {"columns"}, "email_normalizer": {"column"}, "date_normalizer": {"columns", "formats"},
             "standardization": {"mappings"}}


class MappingError(ValueError):
    """The mapping of a dataset is faulty; ``faults`` lists everything wrong with it."""

    def __init__(self, name: object, faults: list[str]):
        super().__init__(f"dataset {name!r}: " + "; ".join(faults))
        self.faults = faults


def _column_type(text: object) -> T.DataType | None:
    """The type that a DDL name stands for, or None. Files hold only single values, so nested types are refused."""
    try:
        parsed = T.DataType.fromDDL(text) if isinstance(text, str) else None
    except Exception:  # Spark reports a bad type as one of several parser errors
        return None
    return None if isinstance(parsed, (T.ArrayType, T.MapType, T.StructType)) else parsed


def _unknown_columns(named: object, columns: Mapping, what: str) -> list[str]:
    if not isinstance(named, Sequence) or isinstance(named, str):
        return [f"{what} is not a list"]
    return [f"{what} names unknown column {c!r}" for c in named if c not in columns]


def _format_faults(spark: SparkSession, formats: object) -> list[str]:
    if not isinstance(formats, Sequence) or isinstance(formats, str):
        return ["formats is not a list"]
    faults = []
    for pattern in formats:
        try:
            spark.range(1).select(parse_timestamp(F.lit("x"), [pattern])).collect()
        except Exception:  # Spark reports a bad pattern as one of several errors
            faults.append(f"unknown date format {pattern!r}")
    return faults


def _step_faults(spark: SparkSession, step: object, types: Mapping[str, T.DataType | None]) -> list[str]:
    if not isinstance(step, Mapping) or step.get("type") not in STEP_TYPES:
        kind = step.get("type") if isinstance(step, Mapping) else step
        return [f"unknown step type {kind!r}; known: {', '.join(STEP_TYPES)}"]
    kind = step["type"]
    faults = [f"step {kind} has unknown key {k!r}" for k in sorted(set(step) - STEP_KEYS[kind] - {"type"}, key=str)]
    if kind == "email_normalizer":
        return faults + _unknown_columns([step.get("column", "email")], types, f"step {kind}")
    if kind == "standardization":
        mappings = step.get("mappings", {})
        if not isinstance(mappings, Mapping) or not all(isinstance(m, Mapping) for m in mappings.values()):
            return faults + [f"step {kind}: mappings must give each column its spellings"]
        faults += _unknown_columns(list(mappings), types, f"step {kind}")
        faults += [f"step {kind}: column {c!r} is not text" for c in mappings
                   if c in types and not isinstance(types[c], T.StringType)]
        for spellings in mappings.values():
            try:
                clean_mapping(spellings)
            except ValueError as error:
                faults.append(f"step {kind}: {error}")
        return faults
    return (faults + _unknown_columns(step.get("columns", []), types, f"step {kind}")
            + _format_faults(spark, step.get("formats", [])))


def dataset_from_mapping(spark: SparkSession, mapping: Mapping) -> DatasetSpec:
    """Build a dataset from its mapping, or raise :class:`MappingError` with all of its faults.

    Of repeated keys the first line by file and line stays.
    """
    name, columns = mapping.get("name"), mapping.get("columns")
    faults = [f"unknown key {k!r}" for k in sorted(set(mapping) - KEYS, key=str)]
    if not isinstance(name, str) or not name.strip() or "/" in name:
        faults.append("name must be text without a slash")
    if not isinstance(columns, Mapping) or not columns:
        raise MappingError(name, [*faults, "columns must give each field its type"])
    types = {c: _column_type(t) for c, t in columns.items()}
    faults += [f"column {c!r} has unknown type {columns[c]!r}" for c, t in types.items() if t is None]
    sep, header = mapping.get("delimiter", ","), mapping.get("header", True)
    if not isinstance(sep, str) or len(sep) != 1 or sep in '"\r\n':
        faults.append("delimiter must be one character other than a quote")
    if not isinstance(header, bool):
        faults.append("header must be true or false")

    validation, steps = mapping.get("validation", {}), mapping.get("transformations", [])
    if not isinstance(validation, Mapping) or not isinstance(steps, Sequence) or isinstance(steps, str):
        raise MappingError(name, [*faults, "validation must be a mapping and transformations a list"])
    faults += [f"unknown validation key {k!r}" for k in sorted(set(validation) - VALIDATION_KEYS, key=str)]
    mandatory, keys = validation.get("mandatory_columns", []), validation.get("duplicate_keys", [])
    faults += _unknown_columns(mandatory, types, "mandatory_columns") + _unknown_columns(keys, types, "duplicate_keys")
    limit = validation.get("max_bad_records_percent")
    if limit is not None and (isinstance(limit, bool) or not isinstance(limit, (int, float)) or not 0 <= limit <= 100):
        faults.append("max_bad_records_percent must be a number from 0 to 100")
    for step in steps:
        faults += _step_faults(spark, step, types)
    if faults:
        raise MappingError(name, faults)

    checks = [{"type": "required", "columns": list(mandatory)}] if mandatory else []
    if keys:
        checks.append({"type": "unique", "keys": list(keys), "order_by": ["source_file", "line_no"]})
    return DatasetSpec(name=name, bronze_table=name, checks=tuple(checks), steps=tuple(steps),
                       schema=T.StructType([T.StructField(c, t) for c, t in types.items()]),
                       max_bad_records_percent=limit, sep=sep, header=header)
