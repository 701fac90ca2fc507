"""Small-file I/O and directory listings on any Hadoop file system available to the session."""

from __future__ import annotations

import errno
import os
import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop option and path capability for a conditional write, which the store rejects if the object exists.
CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


def normalize_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format of ``Location.address``."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))


class Location:
    """A path on HDFS, an object store or a local file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.address: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.address}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def hides_accented_names(self) -> bool:
        """Return whether listings silently skip non-ASCII names, as on local paths without a UTF-8 JVM locale."""
        return (
            self.address.startswith("file:")
            and self._spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        )

    def folder_names(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path)
            if entry.isDirectory()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a file. With concurrent writers, one succeeds and the rest get ``FileExistsError``.

        The store enforces exclusivity: by a conditional write where supported (e.g. S3), by a hard link on local file
        systems, where a rename would overwrite, and otherwise by a rename, which HDFS rejects if the target exists.
        """
        if self._files.hasPathCapability(self._path, CONDITIONAL_CREATE):
            try:
                _write_and_close(
                    self._files.createFile(self._path)
                    .must(CONDITIONAL_CREATE, True)
                    .build(),
                    content,
                )
            except Py4JJavaError as exc:
                raise (FileExistsError if self.exists() else OSError)(
                    f"cannot create {self.address}"
                ) from exc
            return
        temp_file = Location(self._spark, f"{self.address}.{uuid.uuid4().hex}.draft")
        _write_and_close(self._files.create(temp_file._path, False), content)
        try:
            if not (
                self.address.startswith("file:")
                and _try_hard_link(temp_file.address, self.address)
            ):
                temp_file.move_to(self)
        finally:
            self._files.delete(temp_file._path, False)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot move {self.address} to {target.address}"
            )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._files.deleteOnExit(folder._path)
        return folder


def _try_hard_link(source: str, target: str) -> bool:
    """Create a hard link to a local file. Return False if the file system does not support hard links."""
    try:
        os.link(source.removeprefix("file:"), target.removeprefix("file:"))
    except OSError as exc:
        if exc.errno in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
            return False
        raise
    return True


def _write_and_close(stream: JavaObject, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()
