"""Public tokenizer files, read once by the caller and sent to the tasks that need them."""

from __future__ import annotations

import base64
import os

#: Folder of the vocabulary files where no path is given.
FOLDER_VARIABLE = "TOKENIZER_DIR"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of 'base64 rank' lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Memo(dict):
    """Remembers a function's results by key, up to `limit` keys; then it starts afresh.

    Words repeat so often that most lookups end here, in C code.
    """

    def __init__(self, function, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value
