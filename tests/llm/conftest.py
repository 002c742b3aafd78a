"""Small document tables with odd rows, built for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (doc_id, text, source), with clashing extra columns."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, None, s, len(t or ""), 7, "extra") for i, t, s in rows], DOCUMENTS
        )

    return build
