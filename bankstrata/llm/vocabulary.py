"""Load a public tokenizer file once and ship its contents to executors, which need no access to its directory."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

DEFAULT_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 << 20

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file and the library that reads it."""

    library: str
    content: bytes

    @classmethod
    def load(
        cls, filename: str = DEFAULT_FILE, directory: str | None = None
    ) -> Vocabulary:
        """Read a `.model` or `.json` file from `directory` (default: the `TOKENIZER_DIR` environment variable)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"{path} is neither a SentencePiece .model nor a tokenizers .json file."
            )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor.")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 of the file content and library version, since a change to either can affect tokenization."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def processor(self) -> SentencePieceProcessor:
        if self.library != "sentencepiece":
            raise ValueError("This needs a SentencePiece .model file.")
        return SentencePieceProcessor(model_proto=self.content)

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = self.processor()
            return lambda text: len(processor.encode(text))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
