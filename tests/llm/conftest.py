import pytest

from piptide.llm import exact_dedup, joins


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower size thresholds so small inputs take the large-table code paths: no broadcasts, and every key is hot."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "HOT_GROUPS", 4)
    monkeypatch.setattr(exact_dedup, "COMPARED_BYTES", 100)
