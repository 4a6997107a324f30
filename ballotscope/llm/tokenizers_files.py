"""Reading public tokenizer files as the byte-level vocabularies they hold."""

from __future__ import annotations

import itertools
import json
import os

#: Default folder of the tokenizer files on every machine.
FOLDER_VARIABLE = "TOKENIZER_DIR"

#: How byte-level vocabularies spell the 256 bytes: printable ones as they are, the rest from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPARE = itertools.count(256)
BYTE_SYMBOLS = [chr(b if b in _PRINTABLE else next(_SPARE)) for b in range(256)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that the environment names."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


def load_json(path: str) -> dict:
    """The parsed tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)


def special_ids(spec: dict) -> dict[str, int]:
    """The special strings of a tokenizer and their ids."""
    return {t["content"]: t["id"] for t in spec["added_tokens"]}
