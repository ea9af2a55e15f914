"""Cleansing steps: each is a ``DataFrame -> DataFrame`` function that adds one projection.

* :func:`trim_strings`        - every top-level string column loses leading/trailing U+0020.
* :func:`normalize_email`     - trim and lower-case one column (missing column: error).
* :func:`parse_timestamps`    - listed text columns become UTC timestamps (missing: skipped).
* :func:`standardize_values`  - per column, map spellings to canonical values (missing: skipped).
* :func:`cleanse_chain`       - run a declared, ordered list of steps, given as dicts or callables.

Steps only project, so a whole chain collapses into one ``Project`` inside the scan's codegen
stage; none of them shuffles or calls Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sluice.functions.text import normalize_email_value, trim_spaces
from sluice.functions.time import parse_timestamp
from sluice.functions.values import map_values
from sluice.operators.checks import qcol

Step = Callable[[DataFrame], DataFrame]


def _replace_columns(df: DataFrame, replacements: Mapping[str, object]) -> DataFrame:
    """One select that swaps the named columns in place, keeping column order."""
    if not replacements:
        return df
    return df.select(*[replacements[c].alias(c) if c in replacements else qcol(c) for c in df.columns])


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim U+0020 from every top-level ``string`` column (or the listed ones that are strings).

    Tabs, newlines and no-break spaces stay; a value of only spaces becomes '' (not NULL); nested
    strings and non-string columns are untouched. Idempotent.
    """
    wanted = set(columns) if columns is not None else None
    targets = {
        f.name: trim_spaces(qcol(f.name))
        for f in df.schema.fields
        if f.dataType.simpleString() == "string" and (wanted is None or f.name in wanted)
    }
    return _replace_columns(df, targets)


def normalize_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Trim and lower-case ``column``; NULL stays NULL. The format is not validated."""
    if column not in df.columns:
        raise ValueError(f"email column not found: {column!r}")
    return _replace_columns(df, {column: normalize_email_value(qcol(column))})


def parse_timestamps(df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()) -> DataFrame:
    """Turn the listed text columns into UTC timestamps (strict ISO shapes or a declared format, else NULL).

    Missing columns are skipped; columns that already hold timestamps are left as they are.
    """
    targets = {}
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in types:
            continue
        if isinstance(types[name], (T.TimestampType, T.TimestampNTZType)):
            continue
        targets[name] = parse_timestamp(qcol(name), formats)
    return _replace_columns(df, targets)


def standardize_values(df: DataFrame, mappings: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace spellings with canonical values, column by column.

    Cells are looked up trimmed and lower-cased; a miss keeps the original, untrimmed value and
    NULL stays NULL. Missing columns and empty mappings are skipped; mapping a non-string column
    raises ``ValueError``. Idempotent when canonical values map to themselves or to nothing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = {}
    for name, mapping in mappings.items():
        if name not in types or not mapping:
            continue
        if types[name].simpleString() != "string":
            raise ValueError(f"value map on non-text column {name!r} ({types[name].simpleString()})")
        targets[name] = map_values(qcol(name), mapping)
    return _replace_columns(df, targets)


# --------------------------------------------------------------------------- chain

STEP_TYPES = ("trim", "email_normalizer", "date_normalizer", "standardization")


def step_from_dict(spec: Mapping) -> Step:
    """Build a step from a declarative dict; ``type`` selects it, the other keys are its arguments.

    ``{"type": "trim"}``, ``{"type": "email_normalizer", "column": "email"}``,
    ``{"type": "date_normalizer", "columns": [...], "formats": ["dd/MM/yyyy HH:mm"]}`` (formats are optional),
    ``{"type": "standardization", "mappings": {column: {spelling: value}}}``.
    """
    if "type" not in spec:
        raise ValueError("cleansing step without 'type'")
    kind = spec["type"]
    args = {k: v for k, v in spec.items() if k != "type"}
    if kind == "trim":
        columns = args.get("columns")
        return lambda df: trim_strings(df, columns)
    if kind == "email_normalizer":
        column = args.get("column", "email")
        return lambda df: normalize_email(df, column)
    if kind == "date_normalizer":
        columns = list(args.get("columns", []))
        formats = list(args.get("formats", []))
        return lambda df: parse_timestamps(df, columns, formats)
    if kind == "standardization":
        mappings = args.get("mappings", {})
        return lambda df: standardize_values(df, mappings)
    raise ValueError(f"unknown cleansing step type: {kind!r}; known: {', '.join(STEP_TYPES)}")


def cleanse_chain(df: DataFrame, steps: Sequence[Mapping | Step]) -> DataFrame:
    """Apply steps in list order. Dicts are declarative steps; callables are user steps."""
    resolved = [s if callable(s) else step_from_dict(s) for s in steps]
    for step in resolved:
        df = step(df)
    return df
