from dataclasses import replace

import pytest

from paytally.sources.bucket import s3_options
from tests.support.feeds import upload
from tests.support.results import values

OBJECT_NAMES = [
    *[
        "2022/10/batch 1.csv",
        "a+b",
        "a+b%20.csv",
        "a,b#.csv",
        "b[1]{2}*?.csv",
        "day=1/c.csv",
    ],
    *[
        "_batch 2%.csv",
        ".batch_3",
        "_late/batch_4.csv",
        "at 12:00 [é].csv",
        "b.csv._COPYING_",
    ],
]


def test_preserves_file_names_and_lists_empty_files(bucket):
    for name in OBJECT_NAMES:
        upload(bucket, name, name)
    upload(bucket, "empty.csv")
    assert list(bucket.contents()) == sorted([*OBJECT_NAMES, "empty.csv"])
    assert values(bucket.read_lines()) == sorted((name, name) for name in OBJECT_NAMES)
    assert values(bucket.read_lines({"a+b": ["a+b"]}), "file_name") == ["a+b"]


def test_excludes_only_files_matching_ignore_pattern(bucket):
    for name in (".batch.csv", "batch.csv.tmp"):
        upload(bucket, name)
    assert list(replace(bucket, ignore="*.tmp").contents()) == [".batch.csv"]


def test_reads_directory_with_success_marker_as_one_file(bucket):
    for name in ("batch.csv", "_in/batch:2.csv"):
        upload(bucket, f"{name}/_SUCCESS")
        upload(bucket, f"{name}/part-0", "a")
        upload(bucket, f"{name}/part-1", "b")
    upload(bucket, "plain/part-0", "c")
    assert values(bucket.read_lines()) == [
        *[(name, line) for name in ("_in/batch:2.csv", "batch.csv") for line in "ab"],
        ("plain/part-0", "c"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_lines_verbatim(bucket, line_end):
    bucket = replace(bucket, line_end=line_end)
    lines = ["", " a ", '"b,', "c\rd", "x" * 100_000, "é"]
    upload(bucket, "file", *lines)
    assert values(bucket.read_lines(), "line_text") == lines


@pytest.mark.parametrize("name", ["file", "_file"])
def test_splits_large_file_into_multiple_partitions(bucket, configure, name):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    lines = [f"{i:05}" for i in range(4_000)]
    upload(bucket, name, *lines)
    assert bucket.read_lines().rdd.getNumPartitions() > 4
    assert values(bucket.read_lines(), "line_text") == lines

    lines_with_bom = ["\N{BOM}first", *lines]
    upload(bucket, name, *lines_with_bom)
    assert values(bucket.read_lines(), "line_text") == sorted(lines_with_bom)


def test_empty_bucket_lists_no_files_and_missing_bucket_raises(bucket):
    assert values(bucket.listing()) == values(bucket.read_lines({})) == []
    with pytest.raises(FileNotFoundError):
        replace(bucket, folder=f"{bucket.folder}/mistyped").contents()


def test_credentials_are_set_in_s3_options_and_omitted_from_repr(bucket):
    # The endpoint and credentials are dummy values.
    options = s3_options("https://store.example", "made-up-id", "made-up-secret")
    assert options["fs.s3a.endpoint"] == "https://store.example"
    assert options["fs.s3a.secret.key"] == "made-up-secret"
    configured_bucket = replace(bucket, options=options)
    assert configured_bucket.contents() == {} and "made-up" not in repr(
        configured_bucket
    )
    assert s3_options() == {}
    with pytest.raises(ValueError, match="both"):
        s3_options(access_key="made-up-id")
