"""Whole-or-nothing table versions on plain Parquet.

A table is a folder of versions, ``<root>/<table>/w<wave>-<token>``. Each
version is written once, to a folder nobody has used before, by an ordinary
Spark Parquet write; the job commit's ``_SUCCESS`` marker is what makes it
visible. A write that stopped part-way leaves a folder without the marker,
which readers skip and later runs leave alone. Nothing is overwritten in
place, so a reader never sees half a table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from emporium.session import _as_uri


@dataclass(frozen=True, order=True)
class Version:
    wave: int
    name: str
    path: str


def _fs(path: str):
    return pafs.FileSystem.from_uri(_as_uri(path))


def committed_versions(root: str, table: str) -> list[Version]:
    """Committed versions of a table, oldest wave first."""
    base = f"{root.rstrip('/')}/{table}"
    filesystem, inner = _fs(base)
    info = filesystem.get_file_info(inner)
    if info.type == pafs.FileType.NotFound:
        return []
    out = []
    for entry in filesystem.get_file_info(pafs.FileSelector(inner)):
        name = entry.base_name
        if entry.type != pafs.FileType.Directory or not name.startswith("w"):
            continue
        marker = filesystem.get_file_info(f"{entry.path}/_SUCCESS")
        if marker.type == pafs.FileType.NotFound:
            continue
        wave = int(name[1:].split("-", 1)[0])
        out.append(Version(wave, name, f"{base}/{name}"))
    return sorted(out)


def latest(root: str, table: str, at_most: int | None = None) -> Version | None:
    """The newest committed version (optionally no newer than a wave)."""
    vs = [v for v in committed_versions(root, table) if at_most is None or v.wave <= at_most]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.parquet(version.path)


def tagged(root: str, table: str, tag: str) -> Version | None:
    """The committed version that was written with a tag."""
    return next((v for v in committed_versions(root, table) if f"-{tag}-" in v.name), None)


def write_version(df: DataFrame, root: str, table: str, wave: int, tag: str = "") -> Version:
    """Write a new version into a fresh folder; visible only once committed."""
    name = f"w{wave:06d}-{tag}{'-' if tag else ''}{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{table}/{name}"
    # Most columns are keys of hexadecimal digits, which zstd halves and faster codecs don't.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return Version(wave, name, path)
