"""Load pretrained tokenizer vocabularies. Files are read once and serialized with the tasks."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"


def read_vocabulary(file: str) -> bytes:
    """Read a vocabulary file from an absolute path or a path relative to `$TOKENIZER_DIR`."""
    path = Path(file)
    return (
        path if path.is_absolute() else os.environ["TOKENIZER_DIR"] / path
    ).read_bytes()
