"""Load tokenizer files. They are read once on the driver and broadcast, so executors do not need access to them."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
