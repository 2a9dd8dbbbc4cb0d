"""Fixtures for the reference tokenizer and for limits that force multi-stage shuffles."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from scholarweave.llm import parcels
from scholarweave.llm.byte_level import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER))


@pytest.fixture
def relays(monkeypatch):
    monkeypatch.setattr(parcels, "MIN_BUCKETS", 7)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
