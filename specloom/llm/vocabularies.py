"""Loading of published tokenizer files. Files are read on the driver and shipped to the executors."""

import os
from pathlib import Path


def read_vocabulary_file(path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against TOKENIZER_DIR, if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
