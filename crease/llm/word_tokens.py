"""Token ids of whole texts, each different word encoded once.

For tokenizers that drop white space, lower-case letters and end words with
``</w>``, a text's ids are those of its words one after the other.  Words are
told apart by hash with array operations; only new words reach an encoder.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from crease.llm.text_arrays import token_words, word_hashes

CACHED_WORDS = 400_000
_END = "\x01"  # stands for </w> in the rank table; words that hold it take the plain path


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words; Latin words go through a rank table, about ten times as fast as the tokenizer.

    In such a vocabulary a merged token's id grows with the merge's order, so
    the ids serve as ranks.  A word is cut where letters, single digits and
    punctuation meet; apostrophes, marks and other scripts are left to the
    tokenizer itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        letters, ranks = byte_letters(), {}
        special = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
        for token, i in json.loads(tokenizer_json)["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix("</w>") or token
                ranks[bytes(letters[c] for c in stem) + (b"\x01" if stem != token else b"")] = i
        self.ranks = tiktoken.Encoding("words", pat_str=r"[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(b"\x01") and len(token) > 1]] = True
        self.latin = re.compile(r"[a-z0-9ß-öø-ÿ!-&(-/:-@\[-`{-~]+")
        self.parts = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")

    def encode(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after the other, and how many each word has."""
        pieces, counts, rest = [], [], []
        for i, word in enumerate(new):
            if word.isascii() and word.isalpha():
                pieces.append(word)
                counts.append(1)
            elif self.latin.fullmatch(word := word.lower()):
                own = self.parts.findall(word)
                pieces += own
                counts.append(len(own))
            else:
                rest.append(i)
                counts.append(0)
        ids = np.array(self.ranks.encode_ordinary(_END.join(pieces) + _END) if pieces else [], "<u4")
        last = np.append(0, np.flatnonzero(self.ends[ids]) + 1)[np.cumsum(counts)]
        sizes = np.diff(last, prepend=0)
        if rest:
            found = self.tokenizer.encode_batch([new[i] for i in rest], add_special_tokens=False)
            sizes_rest = [len(e.ids) for e in found]
            ids = np.insert(ids, np.repeat(last[rest], sizes_rest), np.array([x for e in found for x in e.ids], "<u4"))
            sizes[rest] = sizes_rest
        return ids, sizes


class TextEncoder:
    """Encodes slices of a text column; remembers words between calls."""

    def __init__(self, tokenizer_json: str) -> None:
        self.words = WordEncoder(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def learn(self, hashes: np.ndarray, new: list[str]) -> None:
        ids, sizes = self.words.encode(new)
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.append(self.ids, ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` last."""
        raw = data.tobytes()
        if b"<|" in raw:  # special tokens count only as spelled, and the hashes ignore case
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return [np.array([*e.ids, end_id], "<u4") for e in self.words.tokenizer.encode_batch(texts, add_special_tokens=False)]
        raw, found = raw.lower(), token_words(data, offsets)
        hashes, first, which = np.unique(word_hashes(data, found), return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.keys, assume_unique=True))
        if len(new):
            spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)
            self.learn(hashes[new], [raw[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.keys, hashes)[which]
        counts = self.sizes[at]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[at] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[found.first]
        return [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
