from __future__ import annotations

import pytest

from tests.tables import read_rows


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}


@pytest.fixture
def many_small_blocks(monkeypatch):
    monkeypatch.setattr("beaconlake.llm.count_min.BLOCK_BYTES", 4000)
    monkeypatch.setattr("beaconlake.llm.count_min.KEYS_PER_SHARD", 500)
