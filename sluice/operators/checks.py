"""Row checks that tag rejected rows instead of splitting tables.

Every check fills one nullable text column, ``validation_reason``, where it is still NULL, so a
row is rejected once, by the first check it fails, and later checks never see it. Valid rows,
rejected rows and reject counts are lazy filters and aggregates over that single tagged table;
nothing here runs a Spark action.

Checks, in the order a chain usually runs them:

* :func:`required_check` - a required column is NULL or empty after trimming U+0020.
* :func:`unique_check`   - among live rows, keep the first row per key (by an explicit order) and
  reject the rest.
* :func:`rule_check`     - a user's own Boolean rule with its own reason.

:func:`check_chain` runs a list of checks, given as :class:`Check` objects or as dicts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sluice.functions.text import is_blank
from sluice.operators.skew import own_shuffle

REASON_COLUMN = "validation_reason"
REQUIRED_REASON = "Mandatory field is null or empty"
DUPLICATE_REASON_PREFIX = "Duplicate record based on key(s): "


def duplicate_reason(keys: Sequence[str]) -> str:
    return DUPLICATE_REASON_PREFIX + ", ".join(keys)


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} columns not found: {missing}")


def with_reason_column(df: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """Add an all-NULL reason column when the table has none yet."""
    if reason_col in df.columns:
        return df
    return df.withColumn(reason_col, F.lit(None).cast("string"))


def _tag(df: DataFrame, failing: Column, reason: str | Column, reason_col: str) -> DataFrame:
    df = with_reason_column(df, reason_col)
    reason_value = F.lit(reason) if isinstance(reason, str) else reason
    current = qcol(reason_col)
    return df.withColumn(reason_col, F.when(current.isNull() & failing, reason_value).otherwise(current))


# --------------------------------------------------------------------------- required


def required_check(df: DataFrame, columns: Sequence[str], reason_col: str = REASON_COLUMN,
                   reason: str = REQUIRED_REASON) -> DataFrame:
    """Reject rows where any required column is blank (NULL, or empty once trimmed of U+0020).

    A tab, ``false``, ``0``, NaN or an empty array is not blank. With no columns every row
    passes. Absent columns raise one ``ValueError`` naming them all (names match exactly).
    """
    df = with_reason_column(df, reason_col)
    if not columns:
        return df
    _require_columns(df, columns, "Required")
    failing = F.lit(False)
    for name in columns:
        failing = failing | is_blank(qcol(name))
    return _tag(df, failing, reason, reason_col)


# --------------------------------------------------------------------------- rule


def rule_check(df: DataFrame, fails: Column | str, reason: str, reason_col: str = REASON_COLUMN) -> DataFrame:
    """A user rule: rows where ``fails`` is true get ``reason``; a NULL outcome passes."""
    condition = F.expr(fails) if isinstance(fails, str) else fails
    return _tag(df, F.coalesce(condition, F.lit(False)), reason, reason_col)


# --------------------------------------------------------------------------- unique


def row_identity(df: DataFrame) -> Column | None:
    """A deterministic identity of each physical input row, when the scan provides one.

    Parquet scans expose ``_metadata.file_path`` and ``_metadata.row_index``; the pair is stable
    when a task is recomputed, unlike ids numbered after a shuffle.
    """
    try:
        df.select(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return None
    return F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))


def _order_column(o: Column | str) -> Column:
    return qcol(o) if isinstance(o, str) else o


def unique_check(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = (),
                 reason_col: str = REASON_COLUMN, row_id: Sequence[Column | str] | None = None,
                 reason: str | None = None) -> DataFrame:
    """Keep the first live row per key and reject the other live rows of that key.

    * ``keys``: one or more column names; NULL keys equal each other, case and padding count.
    * ``order_by``: ascending sort columns that define "first" (NULLs first). Ties are broken by
      ``row_id`` (columns that identify a row), else by the scan's file position for Parquet
      input; rows still tied are exact copies and exactly one of them is kept.
    * Rows already rejected by an earlier check take no part and keep their reason.

    With a row identity the plan finds the keys that repeat and the first row of each (combined
    map-side) and joins only those back. Adaptive execution broadcasts them when they are small, and
    otherwise splits a key that holds a large part of the rows. Without one, a ``row_number`` window
    ranks each key's live rows.
    """
    any_rejected = reason_col in df.columns
    df = with_reason_column(df, reason_col)
    if not keys:
        return df
    _require_columns(df, keys, "Unique key")
    text = reason or duplicate_reason(keys)
    order_cols = [_order_column(o) for o in order_by]
    live = qcol(reason_col).isNull()

    if row_id is not None:
        identity = F.struct(*[_order_column(c) for c in row_id]) if row_id else None
    else:
        identity = row_identity(df)

    if identity is None:
        return _unique_by_window(df, keys, order_cols, live, text, reason_col)

    cols = df.columns
    rank = F.struct(*order_cols, identity.alias("_id")) if order_cols else F.struct(identity.alias("_id"))
    base = df.withColumn("_uc_rank", rank).withColumn("_uc_live", live)
    # Rejected rows never match a winner; give them a spread-out join key instead of their own key
    # so that many rejected rows sharing one key (often NULL) do not meet in one task.
    base = base.withColumn(
        "_uc_disc", F.when(F.col("_uc_live"), F.lit(0)).otherwise(F.xxhash64(F.col("_uc_rank")).bitwiseOR(F.lit(1)))
    )
    normalized = _null_safe_keys(df, keys)
    if normalized is not None:
        # Keys as (is NULL, value or a typed default): plain equality on them matches NULL keys
        # with each other. The discriminator is 0 for every live row.
        base = base.withColumns(normalized)
        # Without an earlier check every row is live and the discriminator is constant 0.
        join_keys = [*normalized, "_uc_disc"] if any_rejected else list(normalized)
        winners = base.where(F.col("_uc_live")).groupBy(*join_keys).agg(
            F.min("_uc_rank").alias("_uc_win"), F.count("*").alias("_uc_n"))
        joined = base.join(own_shuffle(winners.where("_uc_n > 1").drop("_uc_n")), join_keys, "left")
    else:
        key_alias = [f"_uc_k{i}" for i in range(len(keys))]
        # The winners' discriminator is an aggregate (always 0 for live rows) rather than a
        # literal, so it stays an equi-join key instead of being folded into a post-join filter.
        winners = (
            base.where(F.col("_uc_live"))
            .groupBy(*[qcol(k).alias(a) for k, a in zip(keys, key_alias)])
            .agg(F.min("_uc_rank").alias("_uc_win"), F.max("_uc_disc").alias("_uc_wdisc"), F.count("*").alias("_uc_n"))
        )
        winners = own_shuffle(winners.where("_uc_n > 1").drop("_uc_n"))
        cond = [base[f"`{k}`"].eqNullSafe(winners[a]) for k, a in zip(keys, key_alias)]
        cond.append(base["_uc_disc"] == winners["_uc_wdisc"])
        joined = base.join(winners, cond, "left")
    loser = F.col("_uc_live") & F.col("_uc_win").isNotNull() & (F.col("_uc_rank") != F.col("_uc_win"))
    current = qcol(reason_col)
    out = joined.withColumn(reason_col, F.when(current.isNull() & loser, F.lit(text)).otherwise(current))
    return out.select(*[qcol(c) for c in cols])


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, Column] | None:
    """Null-safe join columns for keys of simple types, or None when a key type has no default."""
    from pyspark.sql import types as T

    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, Column] = {}
    for i, k in enumerate(keys):
        dtype = types[k]
        if dtype.simpleString() == "string":
            default = F.lit("")
        elif isinstance(dtype, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            default = F.lit(0).cast(dtype) if not isinstance(dtype, (T.DateType, T.TimestampType,
                                                                       T.TimestampNTZType)) \
                else F.lit("1970-01-01").cast(dtype)
        else:
            return None
        out[f"_uc_n{i}"] = qcol(k).isNull()
        out[f"_uc_v{i}"] = F.coalesce(qcol(k), default)
    return out


def _unique_by_window(df: DataFrame, keys: Sequence[str], order_cols: list[Column], live: Column, text: str,
                      reason_col: str) -> DataFrame:
    from pyspark.sql import Window

    cols = df.columns
    content = F.xxhash64(*[qcol(c) for c in cols if c != reason_col])
    disc = F.when(live, F.lit(0)).otherwise(content.bitwiseOR(F.lit(1)))
    base = df.withColumn("_uc_disc", disc)
    window = Window.partitionBy(*[qcol(k) for k in keys], F.col("_uc_disc")).orderBy(*order_cols, content)
    ranked = base.withColumn("_uc_rn", F.row_number().over(window))
    current = qcol(reason_col)
    out = ranked.withColumn(
        reason_col, F.when(current.isNull() & (F.col("_uc_rn") > 1), F.lit(text)).otherwise(current)
    )
    return out.select(*[qcol(c) for c in cols])


# --------------------------------------------------------------------------- chain


@dataclass(frozen=True)
class Check:
    """One step of a check chain: a function that tags rows of a table in ``reason_col``."""

    name: str
    reason: str
    tag: Callable[[DataFrame, str], DataFrame] = field(compare=False)

    def __call__(self, df: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
        return self.tag(df, reason_col)


def required(columns: Sequence[str]) -> Check:
    cols = list(columns)
    return Check("required", REQUIRED_REASON, lambda df, rc: required_check(df, cols, rc))


def unique(keys: Sequence[str], order_by: Sequence[Column | str] = (),
           row_id: Sequence[Column | str] | None = None) -> Check:
    ks, order = list(keys), list(order_by)
    rid = None if row_id is None else list(row_id)
    return Check("unique", duplicate_reason(ks), lambda df, rc: unique_check(df, ks, order, rc, rid))


def rule(fails: Column | str, reason: str, name: str = "rule") -> Check:
    return Check(name, reason, lambda df, rc: rule_check(df, fails, reason, rc))


def check_from_dict(spec: Mapping) -> Check:
    """Build a check from a declarative dict: ``{"type": "required", "columns": [...]}``,
    ``{"type": "unique", "keys": [...], "order_by": [...]}`` or
    ``{"type": "rule", "fails": "<SQL predicate>", "reason": "..."}``."""
    kind = spec.get("type")
    if kind == "required":
        return required(spec.get("columns", []))
    if kind == "unique":
        return unique(spec.get("keys", []), spec.get("order_by", []), spec.get("row_id"))
    if kind == "rule":
        if "fails" not in spec or "reason" not in spec:
            raise ValueError("a rule check needs 'fails' and 'reason'")
        return rule(spec["fails"], spec["reason"], spec.get("name", "rule"))
    raise ValueError(f"unknown check type: {kind!r}")


def check_chain(df: DataFrame, checks: Sequence[Check | Mapping], reason_col: str = REASON_COLUMN) -> DataFrame:
    """Run checks in order on one tagged table. An empty list tags nothing."""
    tagged = with_reason_column(df, reason_col)
    for check in checks:
        step = check if isinstance(check, Check) else check_from_dict(check)
        tagged = step(tagged, reason_col)
    return tagged


def valid_rows(tagged: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """Rows no check rejected, without the reason column."""
    return tagged.where(qcol(reason_col).isNull()).drop(reason_col)


def rejected_rows(tagged: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """Rejected rows, unchanged, with their reason. Always has the reason column."""
    return tagged.where(qcol(reason_col).isNotNull())


def reject_counts(tagged: DataFrame, reason_col: str = REASON_COLUMN, total_label: str | None = "TOTAL") -> DataFrame:
    """Rejected rows per reason, plus a total row (the sum of the others) unless disabled.

    Reasons that reject nothing have no row. One partial aggregation over the tagged table.
    """
    per_reason = (
        tagged.where(qcol(reason_col).isNotNull())
        .groupBy(qcol(reason_col).alias("validation_reason"))
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    if total_label is None:
        return per_reason
    total = per_reason.agg(F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"))
    total = total.select(F.lit(total_label).alias("validation_reason"), "rejected_rows")
    return per_reason.unionByName(total)


def outcome_counts(tagged: DataFrame, reasons: Mapping[str, str], reason_col: str = REASON_COLUMN) -> DataFrame:
    """One row of counts: ``total_rows``, one column per named reason and ``rejected_rows``."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, text in reasons.items():
        aggs.append(F.count_if(qcol(reason_col) == F.lit(text)).alias(name))
    aggs.append(F.count_if(qcol(reason_col).isNotNull()).alias("rejected_rows"))
    return tagged.agg(*aggs)
