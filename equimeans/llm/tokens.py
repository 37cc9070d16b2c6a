"""Fast byte-level BPE of Arrow text columns, for use inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from equimeans.llm.words import text_bytes

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The one control token that the vocabulary has; its string stands for it in texts too.
CONTROL_TOKEN = "<|endoftext|>"

#: White space beyond ASCII, which the split treats like a blank.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    control = {CONTROL_TOKEN: len(lengths)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=control), np.append(lengths, len(CONTROL_TOKEN))


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start and end.

    The split never joins what an ASCII blank separates, so texts are cut in
    front of white space and each distinct piece is encoded once. Texts with
    wide white space, to which this does not apply, are encoded whole. The string
    of the vocabulary's control token is that token; others are ordinary text.
    """
    encoding, lengths = encoder(path)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, _WIDE_SPACE)
    data, offsets = text_bytes(pc.if_else(whole, "", texts))
    pieces, first = _pieces(data, offsets)
    found = pieces.dictionary_encode()
    ids, at = _encode_pieces(found.dictionary, encoding, lengths)
    codes = found.indices.to_numpy().astype(np.int64)
    counts = at[codes + 1] - at[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    tokens = ids[np.repeat(at[codes] - ends[:-1], counts) + np.arange(ends[-1])]
    starts = ends[first]
    if not pc.any(whole).as_py():
        return tokens, starts
    own = [tokens[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        own[k] = encoding.encode_to_numpy(texts[k].as_py(), allowed_special="all")
    return np.concatenate(own).astype(np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in own])])


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where white space begins, and the first piece of each text."""
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(offsets), dtype=np.int64)
    space = _ASCII_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, offsets)


def _encode_pieces(pieces: pa.Array, encoding: tiktoken.Encoding, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each piece. Those that begin with one blank and end in text are encoded in one go."""
    data, offsets = text_bytes(pieces)
    if not len(data):
        return np.zeros(0, dtype=np.uint32), np.zeros(len(pieces) + 1, dtype=np.int64)
    joined = _ASCII_SPACE[data[offsets[:-1]]] & ~_ASCII_SPACE[data[offsets[1:] - 1]]
    group = pieces.filter(pa.array(joined))
    group_data, group_offsets = text_bytes(group)
    ids = encoding.encode_to_numpy(group_data.tobytes().decode(), allowed_special="all")
    cuts = np.searchsorted(np.concatenate([[0], np.cumsum(lengths[ids])]), group_offsets)
    others = [encoding.encode_to_numpy(p, allowed_special="all") for p in pieces.filter(pa.array(~joined)).to_pylist()]
    counts = np.zeros(len(pieces), dtype=np.int64)
    counts[joined], counts[~joined] = np.diff(cuts), [len(x) for x in others]
    at = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(at[-1], dtype=np.uint32)
    inner = np.repeat(joined, counts)
    out[inner] = ids
    if others:
        out[~inner] = np.concatenate(others)
    return out, at
