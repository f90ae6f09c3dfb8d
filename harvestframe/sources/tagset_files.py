"""Writing request files from the executors.

``DataFrameWriter.text`` appends a final newline and chooses its own file names, while a
request file must hold exactly its body under a fixed name. Each task therefore writes its own
rows' files through the Arrow file-system layer (local, HDFS or object stores), first to a
temporary name and then renamed, so a retried task rewrites the same file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from harvestframe.functions.shipping import ship_by_value
from harvestframe.session import local_path

ship_by_value(__name__)

MANIFEST_SCHEMA = "file_name string, path string, n_bytes bigint"


def _writer(dest: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(dest) if "://" in dest else (
            pafs.LocalFileSystem(), dest)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            names, paths, sizes = [], [], []
            # One body at a time becomes a Python string.
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                data = (body.as_py() or "").encode("utf-8")
                final = f"{root.rstrip('/')}/{name}"
                tmp = f"{final}.tmp-{abs(hash((name, len(data))))}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, final)
                names.append(name)
                paths.append(final)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(paths, pa.string()), pa.array(sizes, pa.int64())],
                ["file_name", "path", "n_bytes"])

    return run


def write_bodies(bodies: DataFrame, dest: str) -> DataFrame:
    """Write each row's ``body`` to ``dest/<file_name>``; returns a manifest DataFrame.

    The manifest is lazy: the files are written when it is evaluated.
    """
    return bodies.select("file_name", "body").mapInArrow(
        _writer(local_path(dest) or dest), MANIFEST_SCHEMA)
