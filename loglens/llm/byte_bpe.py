"""Byte-level BPE encoding with the vocabulary of a ``tokenizers`` JSON file.

The file's merges are in the order of the ids they make, so its vocabulary is
also a table of ranks, and ``tiktoken`` gives the same ids in a fraction of
the time. A file for which that does not hold is refused.

The split pattern backtracks over white space and gives up on very long runs
of it, so these are cut out beforehand, as the pattern would cut them.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE with its usual regular expression.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern has it, in runs from this length on.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{4096,}}")
# Bytes that stand for themselves in the vocabulary; the others follow from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def tokenizer_spec(path: str | None = None) -> str:
    """The JSON of a tokenizer file; ``byte_bpe_50k.json`` in ``TOKENIZER_DIR`` unless named."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class ByteBpe:
    """Encodes whole texts.

    Special strings inside a text become their special token, or with
    ``special=False`` are encoded like any other text.
    """

    def __init__(self, spec: str, special: bool = True):
        parts = json.loads(spec)
        model, splitter = parts["model"], parts["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or parts["normalizer"]:
            raise ValueError("only plain byte-level BPE files are supported")
        others = (b for b in range(256) if b not in PRINTABLE)
        byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
        specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in specials}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in pairs]
        if made != sorted(made):
            raise ValueError("the merges of this file are not in the order of their ids")
        specials = specials if special else {}
        self.special, self.ranks = tuple(specials), ranks
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=specials)
        self.whole_runs = tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max([*ranks.values(), *specials.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in specials.items())]:
            self.widths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text.

        Before other text, the last character of a run of white space belongs
        to what follows, and the rest of the run is a pre-token of its own.
        """
        done, start = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or text.startswith(self.special, run.end())
            end = run.end() if last else run.end() - 1
            done += [self._encode_part(text[start : run.start()]), self.whole_runs.encode_to_numpy(text[run.start() : end])]
            start = end
        return np.concatenate([*done, self._encode_part(text[start:])]) if done else self._encode_part(text)

    def _encode_part(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=2)
def load_bpe(spec: str, special: bool = True) -> ByteBpe:
    """The encoder of a tokenizer file, built once in each worker process."""
    return ByteBpe(spec, special)
