"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import numpy as np

# How the vocabulary's texts are split before merging: contractions, words, numbers, other signs,
# white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content, to be sent to the executors with the task."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


def token_bytes(vocabulary: str) -> dict[bytes, int]:
    """The vocabulary's tokens as bytes, without the special ones.

    Files of this kind write each byte as a character: printable Latin-1 ones as themselves, the
    others as the characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    tokens = json.loads(vocabulary)["model"]["vocab"]
    special = special_tokens(vocabulary)
    return {bytes(byte_of[c] for c in token): i for token, i in tokens.items() if token not in special}


def special_tokens(vocabulary: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"] if t["special"]}


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str, special: bool = True
            ) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the ids of all texts in a row, and where those of each text end.

    The ids are those of the ``tokenizers`` library with ``add_special_tokens=False``: the name of a
    special token in a text becomes that token.  With ``special=False`` it is ordinary text.  A
    worker process keeps the encoder from task to task.
    """
    import tiktoken

    encoding = tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=token_bytes(vocabulary),
                                 special_tokens=special_tokens(vocabulary))
    how = {"allowed_special": "all"} if special else {"disallowed_special": ()}

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros(0, np.uint32), *(encoding.encode_to_numpy(text, **how) for text in texts)]
        return np.concatenate(found).astype(np.int32), np.cumsum([len(x) for x in found[1:]], dtype=np.int64)

    return encode
