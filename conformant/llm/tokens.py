"""Token ids of whole texts by a byte-level BPE tokenizer file.

Such a tokenizer first cuts a text into words, numbers, marks and white space, and then encodes each piece by itself.
Most pieces recur, so the cuts are found for many texts at once, and the tokenizer sees each distinct piece once.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np

from conformant.llm.arrays import hash_powers, mix

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 500_000
EDGE_POINT = 0x110000


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Kind of each code point; the one past the last marks the edge of a text."""
    first = [unicodedata.category(chr(i))[0] for i in range(0x110000)]
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(c, OTHER) for c in first] + [EDGE], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def _cuts(points: np.ndarray) -> np.ndarray:
    """Where pieces begin among the code points of texts that edges surround; edges are pieces too."""
    kinds = _kinds()[points]
    change = np.ones(len(points), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change |= kinds == EDGE
    blank = points == 0x20
    # white space before a word leaves its last character to the word if that is a blank, or else as a piece of its own
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != EDGE))
    change[last] = True
    change[last[blank[last]] + 1] = False
    # a contraction is a piece if its apostrophe begins one
    quotes = np.flatnonzero((points == ord("'")) & change)
    for text in CONTRACTIONS:
        fits = quotes
        for i, letter in enumerate(text[1:], 1):
            fits = fits[points[np.minimum(fits + i, len(points) - 1)] == ord(letter)]
        change[fits + 1] = False
        change[fits + len(text)] = True
    return np.flatnonzero(change)


def _byte_names() -> dict[str, int]:
    """The characters by which tokenizer files name bytes: visible ones stand for themselves, the rest follow from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts as the ``tokenizers`` library does with the same file and without adding special tokens.

    Args:
        path: File of a byte-level BPE tokenizer that cuts texts as GPT-2 does.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model = json.loads(self.tokenizer.to_str())["model"]
        names = _byte_names()
        spell = lambda token: bytes(names[c] for c in token)
        merged = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = list(dict.fromkeys([*names, *("".join(m) for m in merged)]))
        self.ids = np.array([model["vocab"][t] for t in order], np.uint32)
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks={spell(t): i for i, t in enumerate(order)}, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        """No piece is known: ascending hashes, each with where its ids begin in the flat array and their number."""
        self.hashes, self.begins, self.lengths, self.flat = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = [self.pieces.encode_ordinary(x) for x in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.flat) + np.cumsum(lengths) - lengths)
        self.lengths, self.hashes = np.insert(self.lengths, at, lengths), np.insert(self.hashes, at, hashes)
        self.flat = np.append(self.flat, self.ids[np.fromiter(chain.from_iterable(found), np.int64, lengths.sum())])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (uint32), and the number of ids of each text."""
        odd = {i: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for i, t in enumerate(texts) if any(s in t for s in self.special)}
        plain = ["" if i in odd else t for i, t in enumerate(texts)]
        joined = "\n" + "\n".join(plain) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        edge = np.cumsum([0] + [len(t) + 1 for t in plain])
        points[edge] = EDGE_POINT
        starts = _cuts(points)
        ends = np.append(starts[1:], len(points))
        keep = points[starts] != EDGE_POINT
        starts, ends = starts[keep], ends[keep]

        powers = hash_powers.get(len(points))
        sums = np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * powers[0][: len(points)])
        hashes, first, places = np.unique(mix((sums[ends - 1] - sums[starts - 1]) * powers[1][starts]), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_PIECES:
            self._forget()
        near = np.searchsorted(self.hashes, hashes)
        known = near < len(self.hashes)
        known[known] = self.hashes[near[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            self._learn(hashes[new], [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])

        at = np.searchsorted(self.hashes, hashes)[places]
        n = self.lengths[at]
        upto = np.concatenate([[0], np.cumsum(n)])
        flat = self.flat[np.repeat(self.begins[at] - upto[:-1], n) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(starts, edge)]
        counts = np.diff(bounds)
        if odd:
            own = np.split(flat, bounds[1:-1])
            for i, x in odd.items():
                own[i], counts[i] = x, len(x)
            flat = np.concatenate(own)
        return flat, counts
