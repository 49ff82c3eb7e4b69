import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hubward.llm.queries import TOKENIZER_FILE
from hubward.llm.tokens import Vocabulary, tokenizer_path


@pytest.fixture(scope="session")
def corpus_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """Return the test corpus documents, keyed and sorted by doc_id."""
    table = pq.read_table(f"{corpus_folder}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row for row in table.to_pylist()}


@pytest.fixture(scope="session")
def texts(corpus):
    return {doc_id: row["text"] for doc_id, row in corpus.items()}


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
