"""Lines of files that keep growing, as a stream that remembers how far each file was read.

A poller that appends to one log file never closes it, so the file source, which
takes whole files once, can't follow it. This source's progress is a byte position
for each file, kept in the query's checkpoint. A batch holds what was completed
since the one before; a line without its line feed waits. Only new bytes are read,
in splits that separate tasks take.

    spark.dataSource.register(GrowingLines)
    spark.readStream.format("growing_lines").load("s3://bucket/logs")
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.window import Window

from tickflow.operators import sequences
from tickflow.sources.tables import dimension

#: ``split`` is the byte position where the line's split begins, ``number`` the line's place in it from 0.
SCHEMA = "file string, split bigint, number bigint, line string"
#: Bytes read at once.
BLOCK = 1 << 20


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a local path or any URI that Arrow knows."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def _end_of_lines(store: fs.FileSystem, path: str, size: int) -> int:
    """Position behind the last line feed; 0 if there is none."""
    with store.open_input_file(path) as file:
        while size:
            start = max(0, size - BLOCK)
            file.seek(start)
            found = file.read(size - start).rfind(b"\n")
            if found >= 0:
                return start + found + 1
            size = start
    return 0


def lines_from(store: fs.FileSystem, path: str, start: int, end: int, first: bool) -> Iterator[list[bytes]]:
    """Lines that begin from ``start`` up to ``end``, in blocks; unless ``first``, a line begins behind a line feed only."""
    with store.open_input_file(path) as file:
        # From the byte before, the rest of an earlier line is what comes first, be it only its line feed.
        position = start if first else start - 1
        file.seek(position)
        rest, skip = b"", not first
        while position < end:
            block = file.read(BLOCK)
            if not block:
                if rest and not skip:  # a finished file may lack its last line feed
                    yield [rest]
                return
            *whole, rest = (rest + block).split(b"\n")
            if skip and whole:
                position, skip, whole = position + len(whole[0]) + 1, False, whole[1:]
            if skip:
                continue
            taken = []
            for line in whole:
                if position >= end:
                    break
                taken.append(line)
                position += len(line) + 1
            yield taken


@dataclass
class Split(InputPartition):
    file: str
    start: int
    end: int
    first: bool


class _Files:
    """The files of one folder, and the lines in parts of them."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.split_bytes = options["path"], int(options.get("splitBytes", 64 << 20))

    def _sizes(self) -> dict[str, int]:
        store, folder = opened(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return {x.path: x.size for x in found if x.is_file and not x.base_name.startswith((".", "_"))}

    def _splits(self, start: dict, end: dict) -> list[Split]:
        return [Split(file, place, min(place + self.split_bytes, stop), place == start.get(file, 0))
                for file, stop in sorted(end.items()) for place in range(start.get(file, 0), stop, self.split_bytes)]

    def read(self, partition: Split) -> Iterator[pa.RecordBatch]:
        store, _ = opened(self.folder)
        number = 0
        for lines in lines_from(store, partition.file, partition.start, partition.end, partition.first):
            n = len(lines)
            columns = [pa.array([partition.file] * n, pa.string()), pa.array([partition.start] * n, pa.int64()),
                       pa.array(range(number, number + n), pa.int64()), pa.array([x.decode(errors="replace") for x in lines], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "split", "number", "line"])
            number += n


class _StreamReader(_Files, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, _ = opened(self.folder)
        return {path: _end_of_lines(store, path, size) for path, size in self._sizes().items()}

    def partitions(self, start: dict, end: dict) -> list[Split]:
        return self._splits(start, end)


class _TableReader(_Files, DataSourceReader):
    def partitions(self) -> list[Split]:
        return self._splits({}, self._sizes())


class GrowingLines(DataSource):
    """Source ``growing_lines`` of streams and tables; options: the folder as path, and splitBytes."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)

    def reader(self, schema) -> DataSourceReader:
        return _TableReader(self.options)


def read_growing(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """A stream of the completed lines of all files under ``folder``."""
    spark.dataSource.register(GrowingLines)
    return spark.readStream.format("growing_lines").option("splitBytes", split_bytes).load(folder)


def read_log_files(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Finished JSON Lines log files as log rows: log_file, line_no (1-based), feed, line.

    Files are read in splits, whatever their size. The feed is the folder after
    ``raw/`` in the path. Carriage returns at the end of lines are dropped.
    """
    spark.dataSource.register(GrowingLines)
    lines = sequences.materialize(spark.read.format("growing_lines").option("splitBytes", split_bytes).load(folder))
    return with_positions(lines).select(
        F.regexp_extract("file", r"(raw/.*)$", 1).alias("log_file"), F.col("position").alias("line_no"),
        F.regexp_extract("file", r"raw/([^/]+)/", 1).alias("feed"), F.regexp_replace("line", r"\r$", "").alias("line"))


def with_positions(lines: DataFrame) -> DataFrame:
    """Adds ``position``, the number of each line in its file from 1, to all lines read so far.

    Lines are counted by split, and only these counts are put in order.
    """
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file", "split").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(dimension(before), ["file", "split"]).withColumn("position", F.col("before") + F.col("number") + 1).drop("before")
