"""Odd documents that every text operator has to get through.  All texts are made up for the tests."""

from __future__ import annotations

import pytest

from tests import conftest
from tests.conftest import spark

DOC_SCHEMA = "doc_id long, text string, lang string, score double, n_tokens long, pos string, h string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, and columns named like those of the operators."""
    story = " ".join(f"word{i % 97}x{i % 13}" for i in range(400))
    rows = [
        (5, None), (6, ""), (7, "   \n\t "), (8, story), (9, story), (9, story), (10, "Ça va\u00a0bien — 日本語 🙂\x1c x"),
        (11, "a" * 30_000), (12, "1 " * 5_000), (3, story + " end"), (None, "no id here"), (None, None), (13, "one"),
        (14, "one"), (-4, "Tail\r\nwith  double  spaces and it's <|endoftext|> "),
    ]
    return spark.createDataFrame([(i, t, "en", 0.5, 1, "p", "h") for i, t in rows], DOC_SCHEMA)


@pytest.fixture(scope="session")
def data_root() -> str:
    return conftest.data_root()
