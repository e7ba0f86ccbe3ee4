import pytest

from shelfscore.llm import lookups
from shelfscore.operators import joins


@pytest.fixture
def as_for_large_data(monkeypatch, as_on_a_cluster):
    """Force the large-table code paths: disable broadcasts and treat most keys as hot keys."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
