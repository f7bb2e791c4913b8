"""Read the vocabulary files of public tokenizers on the Spark driver."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    return Path(path).read_bytes()
