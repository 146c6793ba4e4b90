from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CLASHING_COLUMNS, DOCUMENTS_SCHEMA
from tests.support import data_dir


@pytest.fixture(scope="session")
def cluttered(table):
    """Return a factory for DataFrames with extra columns whose names collide with the operators' own columns."""
    return lambda schema, *rows: table(schema, *rows).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("clutter"))
    )


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory for documents with colliding columns, built from ``(doc_id, text[, lang[, source]])`` tuples."""
    return lambda *rows: cluttered(
        DOCUMENTS_SCHEMA, *((*row, None, None, None)[:5] for row in rows)
    )


@pytest.fixture(scope="session")
def supplied():
    return data_dir("sf0.01")
