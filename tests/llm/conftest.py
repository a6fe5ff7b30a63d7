"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with extra columns whose names collide with those the operators use."""

    def build_documents(
        rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
    ) -> DataFrame:
        return table(schema, rows).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        )

    return build_documents
