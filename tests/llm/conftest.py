import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from paytally.llm.tokens.tokenizer import default_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, Tables


@pytest.fixture(scope="session")
def sample_documents(sample_tables):
    return pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def mixed_rows(sample_documents):
    """Return (doc_id, text) pairs for the sample corpus and the edge cases."""
    return [(row["doc_id"], row["text"]) for row in sample_documents] + EDGE_CASE_ROWS


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, tmp_path)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())
