import pytest

from tilevitals.llm import documents


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def small_pieces(monkeypatch) -> None:
    """Reduce the chunk size so that tasks split even a few short texts into multiple chunks."""
    monkeypatch.setattr(documents, "PIECE_BYTES", 200)
