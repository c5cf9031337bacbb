"""Small test corpora. All text is synthetic."""

import hashlib
from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document spans hits ids kept score group root digest salt payload Word a.b".split()
)


def generate_text(seed, words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
        for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (10_001, None),
    (10_002, ""),
    (10_003, " \t\r\n\v\f "),
    (10_004, "12 345"),
    (None, generate_text(1, 120)),
    (None, generate_text(2, 120)),
    (None, None),
    (10_005, generate_text(2, 120)),
    (10_006, generate_text(3, 150)),
    (10_006, generate_text(3, 150)),
    (10_007, generate_text(4, 90)),
    (10_007, generate_text(5, 90)),
    (-5, generate_text(6, 40_000)),
    (10_008, "x" * 20_000),
    (10_009, "ab " * 300),
    (10_010, "ΟΔΟΣ İ ß é ́x a b c\x00d 🙂日本語 it's<|endoftext|>I'LL\x1cz"),
    (2**62, "One Two"),
    (10_011, "one\ntwo"),
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def utf8(text):
    return (text or "").encode()


def collect_row_counts(df, *columns):
    """Collect the rows into a Counter of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


class Tables:
    """Writes Parquet test tables with extra columns that collide with internal column names."""

    def __init__(self, spark, folder):
        self._spark, self.folder = spark, str(folder)

    def _write(self, table_name, rows, **schema):
        columns = {
            column: pa.array([row[i] if i < len(row) else None for row in rows], dtype)
            for i, (column, dtype) in enumerate(schema.items())
        }
        extra_columns = {
            column: pa.array(["extra"] * len(rows), pa.string())
            for column in CONFLICTING_COLUMNS
        }
        path = f"{self.folder}/{table_name}.parquet"
        pq.write_table(pa.table(columns | extra_columns), path)
        return self._spark.read.parquet(path)

    def documents(self, rows):
        schema = {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
        }
        return self._write("documents", rows, **schema, n_chars="int64")

    def pages(self, rows):
        return self._write("pages", rows, page_id="int64", html="string", url="string")

    def benchmark(self, rows):
        return self._write("benchmark", rows, item_id="int64", text="string")

    def files(self, rows):
        schema = {
            "doc_id": "int64",
            "repository": "string",
            "path": "string",
            "text": "string",
        }
        return self._write("files", rows, **schema)
