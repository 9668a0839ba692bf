"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_PARALLEL_CALLS = 32


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._as_path(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)

    @property
    def path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._root.toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self._fs.mkdirs(self._root)

    def exists(self, name: str = ".") -> bool:
        """Return whether a relative path exists. Defaults to the folder itself."""
        return self._fs.exists(self._child(name))

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._fs.isFile(self._root)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target's parent must exist, and the target must not."""
        destination = self._child(target)
        if not self._fs.rename(self._child(source), destination):
            raise OSError(f"could not move {source} to {destination.toString()}")

    def move_into(self, sources: Sequence[str], target_dir: str) -> None:
        """Move files and folders of data files into `target_dir` in parallel.

        A folder is moved whole unless the target exists, in which case its files are merged in.
        """

        def plan_moves(source: str) -> list[tuple[str, str]]:
            target = f"{target_dir}/{source.rpartition('/')[2]}"
            if not self.exists(target):
                return [(source, target)]
            return [
                (file, target + file.removeprefix(source))
                for file in self.find(f"{source}/*")
            ]

        self._fs.mkdirs(self._child(target_dir))
        moves = [
            move
            for source_moves in _parallel_map(plan_moves, sources)
            for move in source_moves
        ]
        _parallel_map(lambda move: self.move(*move), moves)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing and renaming a temporary file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._as_path(self._root, name)


class ManagedFolder(Folder):
    """A uniquely named folder created on initialization. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._root)


def _parallel_map[T, R](func: Callable[[T], R], items: Sequence[T]) -> list[R]:
    # Each thread needs its own connection, so amortize that cost over several calls.
    with ThreadPoolExecutor(min(_MAX_PARALLEL_CALLS, len(items) // 4 + 1)) as pool:
        return list(pool.map(func, items))
