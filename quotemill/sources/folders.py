"""Directory operations on the cluster's shared file system, using Spark's Hadoop client."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """Metadata operations under a root directory. All paths are relative to that root."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        # Looking up a class by its fully qualified name takes one Py4J call instead of one per name segment.
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._fs.makeQualified(root).toString().rstrip("/")

    def url_of(self, path: str) -> str:
        """Return the fully qualified URL of ``path``, for use with Spark readers and writers."""
        return f"{self.url}/{path}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path(""))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the sorted child names of ``path``, excluding hidden and metadata files. Empty if it is missing."""
        if not self.exists(path):
            return []
        entries = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(path))
        )
        # Concatenate in the JVM to fetch all names in one Py4J call instead of several per entry.
        urls = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(entries)
            .mkString("\n")
        )
        names = (url.rsplit("/", 1)[-1] for url in urls.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to ``target``, which must not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"cannot move {self.url_of(source)} to {self.url_of(target)}")

    def supersede(self, source: str, target: str) -> None:
        """Atomically rename a small file to ``target``, overwriting any existing file."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._fs.getConf())
        context.rename(self._path(source), destination, options)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def _path(self, path: str) -> JavaObject:
        return self._path_class(self.url_of(path))


class OwnFolder:
    """A uniquely named subdirectory. This is the only kind of directory that the library ever deletes."""

    def __init__(self, parent: Folder, label: str):
        self._parent = parent
        self.path = f"{label}-{uuid.uuid4().hex}"
        self.url = parent.url_of(self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._parent._fs.delete(self._parent._path(self.path), True)
