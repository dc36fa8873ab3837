import pytest

from tillwatch.llm import frames

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture
def no_broadcasts(monkeypatch, tiny_slices):
    """Disable broadcasting of lookup tables so that small inputs use salted shuffle joins."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
