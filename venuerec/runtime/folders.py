"""Hadoop file system operations that Spark's reader and writer APIs do not expose."""

from contextlib import closing

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession, name: str) -> str:
    return spark._jsc.hadoopConfiguration().get(name)


class Folder:
    """A directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        statuses = self._files.globStatus(self._hadoop_path(self.child(pattern)))
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n"))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._hadoop_path(self.child(name)))) as stream:
            return (
                getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
                .readFullyToByteArray(stream)
                .decode()
            )

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._hadoop_path(self.child(name)))) as stream:
            stream.write(text.encode())

    def create(self, name: str) -> None:
        self._files.mkdirs(self._hadoop_path(self.child(name)))

    def rename(self, name: str, new_name: str) -> None:
        source = self.child(name)
        target = self.child(new_name)
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names that they generated and wrote themselves."""
        self._files.delete(self._hadoop_path(self.child(name)), True)

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        temp_path = self._hadoop_path(self.child(name))
        if self._files.exists(temp_path):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return self.child(name)
