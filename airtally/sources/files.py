"""Storage-agnostic file utilities built on the Hadoop FileSystem API."""

from collections.abc import Collection
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        """Return a subdirectory that reuses this directory's FileSystem instance."""
        child = object.__new__(Folder)
        vars(child).update(vars(self), path=f"{self.path}/{name}")
        return child

    def names(self) -> list[str]:
        """Return sorted entry names visible to Spark, or an empty list for a missing directory."""
        if not self.exists() or not len(
            statuses := self._storage.listStatus(self._entry())
        ):
            return []
        # Fetch all paths as one "{path,path}" string to keep the number of JVM calls constant.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].toString().rpartition("/")[0]
        names = f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._storage.exists(self._entry())

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._storage.exists(self._entry(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._storage.mkdirs(self._entry())

    def move(self, name: str, destination: "Folder") -> None:
        """Move an entry into ``destination``, which must exist and not already contain ``name``."""
        if not self._storage.rename(self._entry(name), destination._entry(name)):
            raise OSError(f"could not move {self.path}/{name} to {destination.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._storage.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> "OwnFile":
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.has(name) or not self._storage.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
        return OwnFile(self, name)

    def _entry(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")


class OwnFile:
    """A file created by the current run and therefore safe for it to delete."""

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name

    def remove(self) -> None:
        """Delete the file."""
        self._folder._storage.delete(self._folder._entry(self._name), False)


class UniqueFolder(Folder):
    """A uniquely named subdirectory.

    Unlike a plain ``Folder``, it is safe to delete because it only contains this run's files.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def publish_as(self, name: str) -> None:
        """Rename the completed directory to ``name`` so all its files become visible at once."""
        if not self._storage.rename(
            self._entry(), self._to_path(self._entry().getParent(), name)
        ):
            raise OSError(f"could not rename {self.path} to {name}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._storage.delete(self._entry(), True)


class StagedSwap:
    """Replaces entries of a directory with entries from a staging area hidden from readers.

    The swap uses only renames and can be resumed after an interruption at any point. Replaced
    entries end up under ``_retired``.
    """

    STAGED, RETIRED = "_staged", "_retired"

    def __init__(self, target: Folder, name: str, outgoing: Collection[str]) -> None:
        self.name = name
        self.incoming = target / f"{self.STAGED}/{name}/incoming"
        self._taken_out = target / f"{self.STAGED}/{name}/replaced"
        self._target = target
        self._outgoing = set(outgoing)

    def is_pending(self) -> bool:
        """Return whether the swap is staged but not yet finalized."""
        return (self._target / self.STAGED).has(self.name)

    def still_outgoing(self) -> set[str]:
        """Return the outgoing entries that have not yet been moved out of the target."""
        return self._outgoing - set(self._taken_out.names())

    def exchange(self) -> None:
        """Swap the entries, merging incoming directories into retained ones of the same name."""
        outgoing = self.still_outgoing()
        existing = set(self._target.names())
        incoming = self.incoming.names()
        if outgoing:
            self._taken_out.create()
        for name in outgoing.difference(incoming):
            self._target.move(name, self._taken_out)
        for name in incoming:
            if name in outgoing:
                self._target.move(name, self._taken_out)
            if name in outgoing or name not in existing:
                self.incoming.move(name, self._target)
            else:
                for file in (self.incoming / name).names():
                    (self.incoming / name).move(file, self._target / name)

    def retire(self) -> None:
        """Finalize the swap, preserving the replaced entries under ``_retired``."""
        (self._target / self.RETIRED).create()
        (self._target / self.STAGED).move(self.name, self._target / self.RETIRED)
