"""Directory operations and small metadata files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on HDFS, an object store or local disk, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries in this directory or a subdirectory; empty if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._at(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. Fails if the destination exists."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"could not move {name} to {self.path}/{new_name}")

    def claim(self, name: str) -> "OwnFolder":
        """Create a subdirectory owned by this run. Fails if it already exists."""
        if self.exists(name) or not self._fs.mkdirs(self._at(name)):
            raise FileExistsError(f"could not create {self.path}/{name}")
        return OwnFolder(self._fs, self._at(name), f"{self.path}/{name}")


class OwnFolder:
    """A directory created by this run. The library never deletes any other directory."""

    def __init__(self, fs, hadoop_path, path: str):
        self.path = path
        self._fs = fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
