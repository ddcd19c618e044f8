import pytest

from siftline.llm.corpus import DOCUMENTS
from tests.helpers import read_raw_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample_dir, DOCUMENTS)
    ]
