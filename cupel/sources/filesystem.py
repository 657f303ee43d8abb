"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the name of any non-hidden entry in ``folder``, or None, without a full listing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return None
    entries = filesystem.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return name
    return None


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if it is empty."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(filesystem.getConf()).getCodec(hadoop_path)
    with closing(filesystem.open(hadoop_path)) as stream:
        input_stream = stream if codec is None else codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(input_stream, "UTF-8")
        return getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by ``write_line``, returning None if it is missing or empty."""
    return read_first_line(spark, path) if exists(spark, path) else None


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line to ``path``, overwriting any existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(f"{line}\n".encode())


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)
