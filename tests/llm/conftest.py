from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from obsforge.llm import blocks


@pytest.fixture(scope="session")
def stored_texts(tables) -> dict[int, str]:
    """Return the text of each generated document, keyed by doc_id."""
    table = pq.read_table(f"{tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def several_hops(monkeypatch):
    """Lower the fan-out limit so that blocks need multiple shuffles even with few groups."""
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 4)
