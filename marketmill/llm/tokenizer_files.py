"""Locate and read tokenizer files. Files are read once on the driver and shipped to executors with the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
