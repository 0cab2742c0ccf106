"""File and directory operations on any Hadoop file system that Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store. Intended for paths and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark,
            self.file_system.makeQualified(self.hadoop_path).getParent().toString(),
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created."""
        self.file_system.delete(self.hadoop_path, True)
        self.file_system.cancelDeleteOnExit(self.hadoop_path)

    def set_modified(self, mtime_ms: int) -> None:
        self.file_system.setTimes(self.hadoop_path, mtime_ms, -1)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file, which must not exist yet, via a rename so that readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        temp_file.write_bytes(text.encode("utf-8"))
        temp_file.move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Create this file, which must not exist yet."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
