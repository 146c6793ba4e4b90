"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(file: str) -> bytes:
    """Read a vocabulary file. A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.

    The file only needs to exist on the driver: its contents are broadcast, and their size is independent of the corpus.
    """
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return path.read_bytes()
