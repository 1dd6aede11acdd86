"""Directory listing and small text file I/O on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.system = self.path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self.system.exists(self.path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self.system.makeQualified(self.path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self.system.listStatus(self.path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def create_folder(self, path: str) -> tuple[str, str]:
        """Create a directory and return its resolved file system URI and path.

        A path without a scheme uses the default file system, where a mount may point to another.
        """
        self.system.mkdirs(self.path(path))
        uri = self.system.resolvePath(self.path(path)).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}", uri.getPath()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.system.open(self.path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self.path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.system.rename(temp_path, self.path(path)):
            raise OSError(f"could not create {path}")
