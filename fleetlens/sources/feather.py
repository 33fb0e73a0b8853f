"""Feather files, written and read by the executors through a Spark data source.

A run's files are named ``<run>-<number>.feather``, numbered from 0. Every task streams its rows into
a file in a temporary folder of the run; when all have ended well the files get their numbers, and
when the run fails the folder goes with whatever is in it. Paths may be local or in any store that Arrow can open by its address.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import IntegerType, StructType

SUFFIX = ".feather"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it for an address such as ``file:/shared/out`` or ``s3://bucket/out``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def files_of(path: str, run: str) -> list[tuple[int, str]]:
    """Number and path of each file of ``run``, in order."""
    store, folder = opened(path)
    named = re.compile(re.escape(run) + r"-(\d+)" + re.escape(SUFFIX))
    found = [(named.fullmatch(f.base_name), f.path) for f in store.get_file_info(fs.FileSelector(folder, allow_not_found=True))]
    return sorted((int(match[1]), file) for match, file in found if match)


def remove(folder: str) -> None:
    """Remove a temporary folder that a run made; tasks that still write to it fail."""
    store, path = opened(folder)
    if store.get_file_info(path).type == fs.FileType.Directory:
        store.delete_dir(path)


@dataclass
class Written(WriterCommitMessage):
    """The temporary file of a task; None when it had no rows."""

    file: str | None


class FeatherWriter(DataSourceArrowWriter):
    def __init__(self, path: str, run: str, scratch: str) -> None:
        self.path, self.run, self.scratch = path, run, scratch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = opened(self.scratch)
        file, writer = f"{folder}/{uuid.uuid4().hex}", None
        for batch in iterator:
            if writer is None and batch.num_rows:
                stream = store.open_output_stream(file)
                writer = pa.ipc.new_file(stream, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
            if writer:
                writer.write_batch(batch)
        if writer is None:
            return Written(None)
        writer.close()
        stream.close()
        return Written(file)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = opened(self.path)
        for number, file in enumerate(sorted(m.file for m in messages if m and m.file)):
            store.move(file, f"{folder}/{self.run}-{number}{SUFFIX}")
        remove(self.scratch)  # with what is left by tasks that were run twice

    def abort(self, messages: list[Written | None]) -> None:
        # The run began without files of its own, so those that have a number already are this attempt's, too.
        for _, file in files_of(self.path, self.run):
            opened(self.path)[0].delete_file(file)
        remove(self.scratch)


@dataclass
class NumberedFile(InputPartition):
    number: int
    file: str


class FeatherReader(DataSourceReader):
    def __init__(self, path: str, run: str) -> None:
        self.path, self.run = path, run

    def partitions(self) -> list[NumberedFile]:
        return [NumberedFile(*f) for f in files_of(self.path, self.run)]

    def read(self, partition: NumberedFile) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, NumberedFile):  # a run without rows has no files
            return
        with opened(self.path)[0].open_input_file(partition.file) as source:
            reader = pa.ipc.open_file(source)
            for i in range(reader.num_record_batches):
                batch = reader.get_batch(i)
                yield batch.append_column("part", pa.array([partition.number] * batch.num_rows, pa.int32()))


class FeatherSource(DataSource):
    """Format ``feather-run`` with the options ``path`` and ``run``; reading adds the file's number as ``part``."""

    @classmethod
    def name(cls) -> str:
        return "feather-run"

    def writer(self, schema: StructType, overwrite: bool) -> FeatherWriter:
        return FeatherWriter(self.options["path"], self.options["run"], self.options["scratch"])

    def reader(self, schema: StructType) -> FeatherReader:
        return FeatherReader(self.options["path"], self.options["run"])


def write(rows: DataFrame, path: str, run: str) -> None:
    """Write ``rows`` as the numbered files of ``run`` in the folder ``path``; a run is written only once."""
    if files_of(path, run):
        raise FileExistsError(f"{path} already holds files of {run}")
    scratch = f"{path}/.{run}-{uuid.uuid4().hex}"
    store, folder = opened(scratch)
    store.create_dir(folder, recursive=True)
    rows.sparkSession.dataSource.register(FeatherSource)
    try:
        rows.write.format(FeatherSource.name()).options(path=path, run=run, scratch=scratch).mode("append").save()
    finally:
        remove(scratch)


def read(spark: SparkSession, path: str, run: str, schema: StructType) -> DataFrame:
    """The rows of a run, with ``part``, the number of the file that holds each."""
    spark.dataSource.register(FeatherSource)
    columns = StructType(list(schema.fields)).add("part", IntegerType())
    return spark.read.format(FeatherSource.name()).schema(columns).options(path=path, run=run).load()
