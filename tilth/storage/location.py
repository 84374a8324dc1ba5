"""Path operations on any file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the Hadoop FileSystem API for consistency with Spark's writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @cached_property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self._qualified.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._qualified.toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names directly under this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subfolders."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.children()
            if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._file_system.mkdirs(self._path)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a unique subfolder path that cannot collide with earlier or concurrent runs."""
        return ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def read_json(self) -> dict:
        """Read a small JSON file, returning an empty dict if it does not exist."""
        if not self.exists():
            return {}
        with closing(self._file_system.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: dict) -> None:
        """Replace this small JSON file by renaming a temporary file, so readers never see a partial write."""
        if content == self.read_json():
            return
        temp_file = self._draft()
        with closing(self._file_system.create(temp_file._path)) as stream:
            stream.write(json.dumps(content).encode())
        temp_file.move_to(self)

    def copy_from(self, source: Location) -> None:
        """Atomically replace this file with a copy of ``source``, which may be on another file system."""
        temp_file = self._draft()
        copy = self._hadoop("FileUtil").copy
        copy(
            source._file_system,
            source._path,
            self._file_system,
            temp_file._path,
            False,
            self._configuration,
        )
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder, atomically overwriting any existing file at ``target``."""
        file_system = self._file_system
        file_system.mkdirs(target._qualified.getParent())
        if file_system.getScheme() == "file":
            # Hadoop's LocalFileSystem overwrites on rename, but the proxy that Spark may wrap it in does not.
            file_system = self._hadoop("LocalFileSystem")()
            file_system.initialize(self._file_system.getUri(), self._configuration)
        elif target.exists():
            rename_enum = self._hadoop("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                file_system.getUri(), self._configuration
            )
            context.rename(self._qualified, target._qualified, options)
            return
        if not file_system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def _draft(self) -> Location:
        if self._file_system.isDirectory(self._path):
            raise IsADirectoryError(self.path)
        return self.parent / f".{self.name}.{uuid.uuid4().hex}"

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @property
    def _configuration(self) -> JavaObject:
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self._configuration)

    @property
    def _qualified(self) -> JavaObject:
        return self._file_system.makeQualified(self._path)


class ManagedFolder(Location):
    """A folder returned by :meth:`Location.new_folder`. These are the only folders the library deletes."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)
