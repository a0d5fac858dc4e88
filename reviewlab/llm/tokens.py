"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

#: How the vocabulary splits text before merging bytes, as published with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONG_RUN = 10_000
LONG_SPACE = regex.compile(rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{LONG_RUN},}}+")


def load_encoder(vocabulary: str = DEFAULT_VOCABULARY) -> tiktoken.Encoding:
    """The encoder of a rank file: an absolute path, or a name under this process's TOKENIZER_DIR.

    Its added tokens come from the JSON file of the same name beside it.
    """
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as settings:
        added = {token["content"]: token["id"] for token in json.load(settings)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text; an added token that stands in it, such as ``<|endoftext|>``, is one id.

    A very long run of white space exceeds the split pattern's backtracking
    limit. Such a run is encoded by itself, without its last character, which
    the pattern leaves to what follows.
    """
    text = text or ""
    if len(text) < LONG_RUN:
        return encoder.encode_to_numpy(text, allowed_special="all")
    parts, begin = [], 0
    for run in LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() if alone else run.end() - 1
        parts += [encoder.encode_to_numpy(text[begin:run.start()], allowed_special="all"),
                  unsplit(encoder).encode_to_numpy(text[run.start():end])]
        begin = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[begin:], allowed_special="all")])


@lru_cache(maxsize=4)
def unsplit(encoder: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary for a text that is one piece."""
    return tiktoken.Encoding(f"{encoder.name}_unsplit", pat_str=r"[\s\S]+", mergeable_ranks=encoder._mergeable_ranks, special_tokens={})
