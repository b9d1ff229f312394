"""Small tables with odd rows for the training-data operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, id string, chunk int"


@pytest.fixture()
def documents(spark):
    """Build documents from ``(doc_id, text)`` pairs, with extra columns whose names operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y", 1) for i, t in rows], SCHEMA)

    return build
