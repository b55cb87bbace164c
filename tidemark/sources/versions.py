"""Versions of a stored table: numbered lists of the folders that make it up.

Readers take the list with the highest number, so they see all of a commit or none of it,
however many folders it adds and drops.  A commit writes the next list under a name of its
own and renames it to its number.  If another commit took that number first, the rename
fails and the commit starts again from the newer list.  Folders that no list names, such as
those of a write that failed, are never read.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Older lists that a process keeps of those it wrote, for readers that just began.
KEPT = 20


class Versions:
    """The lists in one folder, each a mapping of kinds (rows, side tables) to folders."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path("").getFileSystem(self._conf)
        self._made: list[str] = []

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def latest(self) -> tuple[int, dict[str, list[str]]]:
        """The highest number and its list; 0 and nothing before the first commit."""
        found = self._fs.globStatus(self._path("[0-9]*")) or []
        numbers = [int(f.getPath().getName()) for f in found]
        if not numbers:
            return 0, {}
        stream = self._fs.open(self._path(f"{max(numbers):012d}"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, add: dict[str, list[str]], drop: set[str] = frozenset()) -> int:
        """Add and drop folders in one step; returns the new version's number."""
        own = f".{uuid.uuid4().hex}"
        while True:
            number, held = self.latest()
            new = {kind: [f for f in held.get(kind, []) if f not in drop] + add.get(kind, []) for kind in {**held, **add}}
            stream = self._fs.create(self._path(own), True)
            stream.write(json.dumps(new).encode())
            stream.close()
            if self._renamed(own, f"{number + 1:012d}"):
                break
        self._made.append(f"{number + 1:012d}")
        while len(self._made) > KEPT:
            self._fs.delete(self._path(self._made.pop(0)), False)
        return number + 1

    def _renamed(self, own: str, name: str) -> bool:
        """Whether the file got the name; false if there is such a file."""
        fs = self._jvm.org.apache.hadoop.fs
        context = fs.FileContext.getFileContext(self._path("").toUri(), self._conf)
        options = self._jvm.java.lang.reflect.Array.newInstance(getattr(fs, "Options$Rename").NONE.getClass(), 0)
        try:
            context.rename(self._path(own), self._path(name), options)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
                return False
            raise
        return True
