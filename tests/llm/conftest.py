"""Fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest

from botsieve.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Path to the byte-level tokenizer used by the packing job."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
