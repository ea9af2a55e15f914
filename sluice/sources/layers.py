"""Named layers of a dataset (bronze, silver, quarantine, gold) with atomic replacement.

A layer is a folder. Each write goes to a fresh version folder below it and becomes visible
only when a small commit marker naming that version is written afterwards::

    <layer>/v_<millis>_<id>/part-*.parquet     data of one write (Spark's committer, _SUCCESS)
    <layer>/_commits/v_<millis>_<id>.json       commit marker, written last, by rename

Readers take the newest committed version, so a reader during a rewrite sees the old complete
layer or the new complete layer, never a mix, and a job that dies mid-write leaves no visible
partial data: rerunning it simply commits a newer version. Replacing never appends. The marker
can carry a small JSON document (for example, which input batches a merged table holds), which
commits atomically with the data. Listing and renames go through Hadoop's FileSystem API, so the
same code runs on local disks, HDFS or object stores.

Several layers of one folder can be replaced together (:func:`publish_together`): one record names
the new version of each, so readers see all old layers or all new ones::

    <folder>/_releases/v_<millis>_<id>.json     {"layers": {name: version, ...}}

Older versions stay in place as history, so long-running readers can finish. A job may remove the
superseded versions that it wrote itself (:func:`remove_superseded`); versions of earlier runs are left to
the storage's retention rules.

Programs that know nothing of versions need a folder that holds the data itself. A layer declared
*plain* is such a folder (:func:`replace_folder`).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
RELEASES = "_releases"

#: Version folders that this process wrote: the only ones it may remove.
_own_versions: set[str] = set()


class PublishError(RuntimeError):
    """A layer of a joint release could not be built; none of the layers changed."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _new_version() -> str:
    return f"v_{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed versions of a layer, oldest first (empty when the layer was never written)."""
    fs, _, jvm = _fs(spark, path)
    commits = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return sorted(n[: -len(".json")] for n in names if n.endswith(".json") and not n.startswith("."))


def _released_version(spark: SparkSession, path: str) -> str | None:
    """The version that the newest release of the parent folder gives this layer, if any does."""
    folder, _, name = path.rstrip("/").rpartition("/")
    fs, releases, jvm = _fs(spark, f"{folder}/{RELEASES}")
    if not folder or not fs.exists(releases):
        return None
    records = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(releases))
                     if n.endswith(".json") and not n.startswith("."))
    for record in reversed(records):
        layers = _read_json(spark, f"{folder}/{RELEASES}/{record}")["layers"]
        if name in layers:
            return layers[name]
    return None


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest version that the layer's own commits or a joint release make visible."""
    newest = [v for v in (committed_versions(spark, path)[-1:] + [_released_version(spark, path)]) if v]
    return max(newest) if newest else None


def layer_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def layer_meta(spark: SparkSession, path: str) -> dict | None:
    """The JSON document committed with the current version, or None."""
    version = current_version(spark, path)
    if version is None:
        return None
    marker = f"{path.rstrip('/')}/{COMMITS}/{version}.json"
    fs, marker_path, _ = _fs(spark, marker)
    return _read_json(spark, marker) if fs.exists(marker_path) else {}


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, file, jvm = _fs(spark, path)
    stream = fs.open(file)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines) or "{}")


def _write_record(spark: SparkSession, folder: str, version: str, content: Mapping | None) -> None:
    """Write ``<folder>/<version>.json`` so that it appears whole or not at all."""
    fs, root, jvm = _fs(spark, folder)
    final = jvm.org.apache.hadoop.fs.Path(f"{folder}/{version}.json")
    temp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{version}.json.tmp")
    fs.mkdirs(root)
    out = fs.create(temp, True)
    try:
        out.write(bytearray(json.dumps(dict(content or {}), sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(temp, final):
        raise OSError(f"could not write {final}")


def _write_version(df: DataFrame, path: str, version: str, partition_by: list[str] | None = None) -> None:
    folder = f"{path.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _own_versions.add(folder)
    writer.parquet(folder)


def write_layer(df: DataFrame, path: str, meta: Mapping | None = None, partition_by: list[str] | None = None,
                fail_before_commit: bool = False) -> str:
    """Replace the layer at ``path`` with ``df`` as one atomic step; returns the new version.

    ``fail_before_commit`` stops after the data is written and before the marker: the state a
    crash at that point leaves behind (used to rehearse restarts).
    """
    spark = df.sparkSession
    version = _new_version()
    _write_version(df, path, version, partition_by)
    if fail_before_commit:
        raise InterruptedError(f"stopped before committing {path}")
    _write_record(spark, f"{path.rstrip('/')}/{COMMITS}", version, meta)
    return version


def publish_together(spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]) -> str:
    """Replace the layers ``<folder>/<name>`` as one step; returns the new version.

    Every table is built and written first, side by side. Only if all succeed does one record make the
    new versions visible, so readers never see a mix. Otherwise all layers stay as they were, what was
    written is removed, and :class:`PublishError` names each layer that failed and why.
    """
    version = _new_version()

    def build(name: str) -> str | None:
        try:
            _write_version(tables[name](), f"{folder.rstrip('/')}/{name}", version)
        except Exception as error:
            return f"{name}: {error}"
        return None

    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        failures = [f for f in pool.map(build, tables) if f]
    if failures:
        for name in tables:
            _remove_own(spark, f"{folder.rstrip('/')}/{name}/{version}")
        raise PublishError("nothing published; could not build " + "; ".join(failures))
    _write_record(spark, f"{folder.rstrip('/')}/{RELEASES}", version, {"layers": {name: version for name in tables}})
    return version


def _remove_own(spark: SparkSession, folder: str) -> bool:
    """Remove a version folder if this process wrote it; says whether it is gone."""
    if folder not in _own_versions:
        return False
    fs, path, _ = _fs(spark, folder)
    gone = not fs.exists(path) or fs.delete(path, True)
    _own_versions.discard(folder)
    return gone


def remove_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove the layer's versions other than the current one that this process wrote.

    Returns the folders of versions that other runs wrote. They still hold the old rows, and only the owner
    of the storage may remove them. Readers that started on a removed version fail.
    """
    current, root = current_version(spark, path), path.rstrip("/")
    fs, folder, _ = _fs(spark, root)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    old = [f"{root}/{n}" for n in names if n.startswith("v_") and n != current]
    return sorted(v for v in old if not _remove_own(spark, v))


def replace_folder(df: DataFrame, path: str) -> None:
    """Replace an ordinary Parquet folder, for readers that know nothing of layers.

    The rows are first written beside the folder, then the two change names. A reader that opens the folder
    finds all old rows or all new ones; in the moment between the two renames it finds no folder and fails.
    If the job dies in that moment, the next call puts the old folder back before it writes.
    The replaced folder stays beside the new one as ``_<name>.<version>.old``. ``df`` may read the folder itself.
    """
    spark = df.sparkSession
    fs, target, jvm = _fs(spark, path.rstrip("/"))
    parent, name, version = target.getParent(), target.getName(), _new_version()
    if not fs.exists(target) and fs.exists(parent):
        retired = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(parent))
                         if n.startswith(f"_{name}.v_") and n.endswith(".old"))
        if retired:
            fs.rename(jvm.org.apache.hadoop.fs.Path(parent, retired[-1]), target)
    staged = jvm.org.apache.hadoop.fs.Path(parent, f"_{name}.{version}.new")
    old = jvm.org.apache.hadoop.fs.Path(parent, f"_{name}.{version}.old")
    df.write.mode("errorifexists").parquet(staged.toString())
    if fs.exists(target) and not fs.rename(target, old):
        raise OSError(f"could not set the old rows of {path} aside")
    if not fs.rename(staged, target):
        raise OSError(f"could not put the new rows of {path} in place")


def _is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Whether Parquet data lies at the path itself: a file, part files, or ``column=value`` folders."""
    fs, folder, _ = _fs(spark, path)
    if not fs.exists(folder):
        return False
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return any(n.endswith(".parquet") or ("=" in n and not n.startswith(("_", "."))) for n in names)


def read_layer(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """Read the newest committed version of a layer (or a named one).

    A folder without commits that holds ordinary Parquet data, written by any other tool, is read as it is.
    """
    chosen = version or current_version(spark, path)
    if chosen is None and _is_plain_parquet(spark, path):
        return spark.read.parquet(path)
    if chosen is None:
        raise FileNotFoundError(f"layer has no committed version: {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{chosen}")


# --------------------------------------------------------------------------- datasets


@dataclass(frozen=True)
class DatasetLayers:
    """Where a dataset's layers live. ``source`` is read-only input; the others are writable.

    Layers named in ``plain`` are ordinary Parquet folders that any program can read by their path.
    """

    name: str
    paths: Mapping[str, str] = field(default_factory=dict)
    plain: tuple[str, ...] = ()

    def path(self, layer: str) -> str:
        if layer not in self.paths:
            raise ValueError(f"dataset {self.name!r} has no layer {layer!r}; configured: {sorted(self.paths)}")
        return self.paths[layer]

    def writable_path(self, layer: str) -> str:
        if layer == "source":
            raise ValueError(f"the source layer of dataset {self.name!r} is read-only")
        return self.path(layer)

    def write(self, df: DataFrame, layer: str, meta: Mapping | None = None) -> str | None:
        """Replace a layer; returns its new version, or None for a plain layer."""
        path = self.writable_path(layer)
        if layer in self.plain:
            return replace_folder(df, path)
        return write_layer(df, path, meta)

    @classmethod
    def under(cls, root: str, name: str, layers: tuple[str, ...] = ("bronze", "silver", "quarantine", "gold"),
              source: str | None = None, plain: tuple[str, ...] = ()) -> DatasetLayers:
        paths = {layer: f"{root.rstrip('/')}/{layer}/{name}" for layer in layers}
        if source is not None:
            paths["source"] = source
        return cls(name, paths, plain)


def layer_scan(spark: SparkSession, dataset: DatasetLayers, layer: str) -> DataFrame:
    """Read a named layer of a dataset; an unknown layer fails before any I/O."""
    return read_layer(spark, dataset.path(layer))


def layer_overwrite(df: DataFrame, dataset: DatasetLayers, layer: str, meta: Mapping | None = None) -> str | None:
    """Replace a named layer; an unknown layer or the source layer fails before any I/O."""
    return dataset.write(df, layer, meta)
