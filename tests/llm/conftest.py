import os

import pytest

from erario.llm import queries


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizers")
    return queries.tokenizer_file().removeprefix("file://")
