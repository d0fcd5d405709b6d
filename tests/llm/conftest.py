"""Fixtures for the corpus tests. ``TOKENIZER_DIR`` points to the tokenizer directory."""

from functools import cache

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that gets a text's token ids directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="session")
def generated(data_dir) -> dict[int, dict]:
    """Generated documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}
