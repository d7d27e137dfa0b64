"""Directory operations on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, because one Py4J call per entry is slow for large directories.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def numbered(self) -> list[str]:
        """Return the sorted entry names that contain only digits."""
        return [name for name in self.names() if name.isdigit()]

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self.child(name)._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory, failing if the file already exists."""
        with closing(self._files.create(self.child(name)._location, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Folder") -> None:
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
