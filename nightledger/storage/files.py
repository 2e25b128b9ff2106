"""Directory and small-file operations on any file system in the session's Hadoop configuration."""

import os
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop schemes accessible from Python tasks, mapped to their pyarrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
# File systems on which publishing a file fails if a concurrent writer has just created that path.
_EXCLUSIVE_CREATE_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")
# Target size of a copy task. Each file also adds a fixed open cost, expressed in bytes.
_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 4 * 2**20


class Folder:
    """A directory identified by any path or URI that Spark's readers and writers accept."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._path_class(location)
        self.system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self.system.makeQualified(raw_path)
        self.location: str = self.path.toString()
        self.refuses_taken_names = (
            self.location.partition(":")[0] in _EXCLUSIVE_CREATE_SCHEMES
        )

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self.system.exists(self._child(name))

    def file_sizes(self) -> dict[str, int]:
        """Map top-level file names to sizes in bytes. Empty if the directory does not exist."""
        if self.location.startswith("file:"):
            # Use pyarrow because Hadoop hides files that are named like its checksum files.
            filesystem, path = fs.FileSystem.from_uri(self.arrow_uri())
            file_infos = filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            return {
                entry.base_name: entry.size for entry in file_infos if entry.is_file
            }
        entries = (
            self.system.listStatus(self.path) if self.system.exists(self.path) else []
        )
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self.system.listStatus(self.path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self.system.getContentSummary(self.path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._linked(temp_path, self._child(name)):
            self.system.delete(temp_path, False)
        elif self.holds(name) or not self.system.rename(temp_path, self._child(name)):
            self.system.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")

    def copy_files(self, target: "Folder") -> None:
        """Copy the top-level files to ``target``.

        The copy runs on the executors if pyarrow supports both file systems, else on the driver.
        """
        sizes = self.file_sizes()
        uris = (self.arrow_uri(), target.arrow_uri())
        names = list(sizes)

        def copy_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (source_fs, source_dir), (target_fs, target_dir) = map(
                fs.FileSystem.from_uri, uris
            )
            target_fs.create_dir(target_dir)
            for batch in batches:
                for name in batch["name"].to_pylist():
                    # A failed or retried task must not leave a partial file at the final path.
                    temp_path = f"{target_dir}/_draft-{uuid4().hex}"
                    fs.copy_files(
                        f"{source_dir}/{name}", temp_path, source_fs, target_fs
                    )
                    target_fs.move(temp_path, f"{target_dir}/{name}")
                yield batch

        if names and all(uris):
            total_bytes = sum(sizes.values())
            num_tasks = min(
                len(names),
                (total_bytes + len(names) * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK
                + 1,
            )
            files_df = self._spark.createDataFrame(
                pa.table({"name": names})
            ).repartition(num_tasks)
            files_df.mapInArrow(copy_partition, files_df.schema).write.format(
                "noop"
            ).mode("append").save()
            return
        hadoop_copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        for name in names:
            copy_args = (
                self.system,
                self._child(name),
                target.system,
                target._child(name),
            )
            hadoop_copy(*copy_args, False, self.system.getConf())

    def arrow_uri(self) -> str | None:
        """Return the pyarrow URI for use in Python tasks, or None if the scheme is unsupported."""
        scheme, rest = self.path.toUri().toASCIIString().split(":", 1)
        return f"{_ARROW_SCHEMES[scheme]}:{rest}" if scheme in _ARROW_SCHEMES else None

    def _linked(self, source, target) -> bool:
        """Try to hard-link a local file. Unlike a local rename, this never overwrites."""
        if not self.location.startswith("file:"):
            return False
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
        except OSError:
            return False
        return True

    def _child(self, name: str):
        return self._path_class(self.path, name)
