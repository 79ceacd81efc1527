import os
from functools import cache

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_documents, write_corpus
from tests.support import to_pandas


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    rows = make_edge_case_documents()
    labels = [(doc_id, doc_id % 2 if doc_id % 7 else None) for doc_id, *_ in rows]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="session", params=["given", "odd"])
def corpus(request, odd_corpus):
    """Return the corpus folder, parametrized over the standard test data and the edge cases."""
    return odd_corpus if request.param == "odd" else request.getfixturevalue("folder")


@pytest.fixture(scope="session")
def texts(corpus):
    """Return the corpus texts sorted by `doc_id`, with nulls replaced by empty strings."""
    documents = pd.read_parquet(f"{corpus}/documents.parquet")
    return documents.set_index("doc_id").text.fillna("").sort_index()


@pytest.fixture(scope="session")
def by_id(spark):
    """Return a job runner that indexes and sorts results by `doc_id`, cached per session."""
    return cache(
        lambda job, folder: to_pandas(job(spark, folder))
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def library_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files", False
        )
    return cache(
        lambda name: Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], name)
        )
    )
