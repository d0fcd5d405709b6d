"""Restore files that are archived as table rows."""

import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame

from tillbook.sources.files import Folder


def unpack_files(archive: DataFrame, name: Column, content: Column, folder: str) -> str:
    """Write each row's ``content`` byte for byte to the file ``name`` under ``folder``.

    Executors write to a temporary file and rename it once complete, so failed tasks are safe
    to retry. Returns the folder's fully qualified URI.
    """
    target = Folder(archive.sparkSession, folder)
    target.create()
    uri = urllib.parse.quote(target.path, safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        for batch in batches:
            for relative_path, data in zip(batch["name"].to_pylist(), batch["content"]):
                if ".." in relative_path.split("/"):
                    raise ValueError(
                        f"the file name {relative_path!r} leads out of the folder"
                    )
                parent = f"{root}/{relative_path}".rpartition("/")[0]
                filesystem.create_dir(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(data.as_py())
                filesystem.move(temp_path, f"{root}/{relative_path}")
            yield batch.select(["name"])

    files = archive.select(name.alias("name"), content.cast("binary").alias("content"))
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return uri
