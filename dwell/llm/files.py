"""Binary files in the shared folder, written and read by tasks.

Each task writes files under names of its own and reports where every record
lies. Only reported files count, so what a lost or repeated task leaves behind
is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder name or URI."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


class RecordWriter:
    """Appends records to one new file; ``add`` returns the file name, offset and length."""

    def __init__(self, folder: str, suffix: str):
        store, path = located(folder)
        store.create_dir(path)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self.stream, self.offset = store.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        self.stream.write(record)
        self.offset += len(record)
        return self.name, self.offset - len(record), len(record)

    def close(self) -> None:
        self.stream.close()


def read_records(folder: str, batches: Iterator[pa.RecordBatch], most: int = 4 << 20, gap: int = 64 << 10) -> Iterator[tuple[dict, bytes]]:
    """``(row, record)`` for index rows with ``file``, ``offset`` and ``length``, sorted by file and offset.

    Neighbouring records are fetched in one read of up to ``most`` bytes, which
    may skip over ``gap`` unwanted bytes.
    """
    store, path = located(folder)
    name, stream, waiting = None, None, []

    def fetch() -> Iterator[tuple[dict, bytes]]:
        if waiting:
            begin = waiting[0]["offset"]
            stream.seek(begin)
            data = stream.read(waiting[-1]["offset"] + waiting[-1]["length"] - begin)
            for row in waiting:
                yield row, data[row["offset"] - begin : row["offset"] - begin + row["length"]]
            waiting.clear()

    for batch in batches:
        for row in batch.to_pylist():
            end = row["offset"] + row["length"]
            if waiting and (row["file"] != name or end - waiting[0]["offset"] > most or row["offset"] - waiting[-1]["offset"] - waiting[-1]["length"] > gap):
                yield from fetch()
            if row["file"] != name:
                if stream:
                    stream.close()
                name, stream = row["file"], store.open_input_file(f"{path}/{row['file']}")
            waiting.append(row)
    yield from fetch()
    if stream:
        stream.close()
