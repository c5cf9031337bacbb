"""Incremental test sources: bucket uploads and a Parquet directory read as a stream."""

from pathlib import Path

import pyarrow.parquet as pq

from paytally.schemas import to_storage_schema
from tests.support.records import to_arrow_table


def upload(bucket, file_name, *lines):
    path = Path(bucket.folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + bucket.line_end for line in lines).encode())


class ParquetStreamSource:
    def __init__(self, spark, folder, schema):
        self._spark = spark
        self.folder = folder
        self._schema = schema
        folder.mkdir()

    def add(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            to_arrow_table(rows, self._schema), self.folder / f"{file_index}.parquet"
        )

    def stream(self):
        return self._spark.readStream.schema(to_storage_schema(*self._schema)).parquet(
            str(self.folder)
        )
