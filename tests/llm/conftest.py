import os

import pytest


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with the usual columns plus extra ones whose names clash with results."""

    def make(rows):
        """``rows``: (doc_id, text) or (doc_id, text, lang)."""
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "made-up", len(r[1] or ""), "x", 1.5) for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, kept string, score double")

    return make
