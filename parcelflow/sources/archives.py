"""Reading named members straight out of compressed ``.zip`` archives.

Spark's file sources cannot open zip archives, and a compressed member cannot be
split, so parallelism is one task per ``(archive, member)``.  The member list is read
from each archive's central directory on the driver (metadata only); each task then
streams its member through ``mapInArrow`` in bounded batches of lines, so no member is
ever held whole in memory.  Lines end at LF only: a CR is kept and byte 0x85 stays
inside its line.  Paths may be local or any URI that ``pyarrow.fs`` opens (HDFS, S3,
GCS), so executors read the archives in place.
"""

from __future__ import annotations

import hashlib
import os
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "archive string, member string, line_no bigint, line binary"
_ARROW_SCHEMA = pa.schema([("archive", pa.string()), ("member", pa.string()),
                           ("line_no", pa.int64()), ("line", pa.binary())])


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    return filesystem.open_input_file(inner)


def normalize_member(name: str) -> str:
    """Member names use a backslash between family and file, however they were stored."""
    return name.replace("/", "\\")


def list_members(paths, members=None):
    """``[(path, archive, stored_name, member)]`` for the wanted members of each archive."""
    wanted = None if members is None else {normalize_member(m) for m in members}
    items = []
    for path in paths:
        with _open(path) as fh, zipfile.ZipFile(fh) as zf:
            for info in zf.infolist():
                member = normalize_member(info.filename)
                if info.is_dir() or (wanted is not None and member not in wanted):
                    continue
                items.append((path, os.path.basename(path.rstrip("/")), info.filename, member))
    return items


def fingerprint(path: str) -> str:
    """What an archive holds: a digest of its members' names, sizes and checksums, all of which
    stand in the archive's directory, so no member is read."""
    with _open(path) as fh, zipfile.ZipFile(fh) as zf:
        members = sorted((normalize_member(i.filename), i.file_size, i.CRC) for i in zf.infolist())
    return hashlib.sha256(repr(members).encode()).hexdigest()


def _read_members(batches, batch_lines: int):
    for batch in batches:
        for path, archive, stored, member in zip(*[batch.column(i).to_pylist() for i in range(4)]):
            lines, numbers = [], []
            with _open(path) as fh, zipfile.ZipFile(fh) as zf, zf.open(stored) as src:
                for number, raw in enumerate(src, 1):
                    lines.append(raw[:-1] if raw.endswith(b"\n") else raw)
                    numbers.append(number)
                    if len(lines) >= batch_lines:
                        yield _batch(archive, member, numbers, lines)
                        lines, numbers = [], []
            if lines:
                yield _batch(archive, member, numbers, lines)


def _batch(archive, member, numbers, lines):
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([archive] * n, pa.string()), pa.array([member] * n, pa.string()),
         pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())], schema=_ARROW_SCHEMA)


def read_archive_members(spark: SparkSession, paths, members=None, batch_lines: int = 65536) -> DataFrame:
    """Numbered raw lines ``(archive, member, line_no, line)`` of the members of ``paths``.

    ``members`` limits the read to the given member names (either separator).
    """
    items = list_members(list(paths), members)
    if not items:
        return spark.createDataFrame([], LINE_SCHEMA)
    work = spark.createDataFrame(items, "path string, archive string, stored string, member string")
    work = work.repartition(len(items))
    return work.mapInArrow(lambda it: _read_members(it, batch_lines), LINE_SCHEMA)


def archive_lines_text(lines: DataFrame) -> DataFrame:
    """``(archive, member, line_no, line_text)``: lines decoded ISO-8859-1, CR kept."""
    return lines.select("archive", "member", "line_no", F.decode("line", "ISO-8859-1").alias("line_text"))
