"""Byte-level token ids of whole texts, with known words looked up instead of encoded again.

The tokenizer never joins a space or line break with what stands before it, nor
marks behind a word with the word. All texts of a batch are cut there, each
different piece is looked up once, and numpy puts the ids of all pieces in
place. A worker keeps the pieces it meets most; all others are encoded when
they come.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.common import end_to_end, tokenizer_file

KNOWN_PIECES = 450_000
LONGEST_KNOWN = 40
WHITE, SPACE, BREAK, OTHER, LETTER, MARK = range(6)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*range(9, 14), *range(28, 32)]] = WHITE
KINDS[0x20], KINDS[0x0A] = SPACE, BREAK
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[[*b".,;:!?"]] = MARK

def _unit_chars() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves, others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in own)}


_UNIT_CHARS = _unit_chars()
WHITE_CHARS = "\u0085                 　"


def _code(chars: np.ndarray) -> np.ndarray:
    """Three bytes as one number; only the first two count for characters of two bytes."""
    first, second, third = (chars[..., k].astype(np.int64) for k in range(3))
    return first << 16 | second << 8 | np.where(first < 0xE0, 0, third)


_WHITE_CODES = _code(np.array([[*c.encode().ljust(3, b"\0")] for c in WHITE_CHARS]))


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer is sure to begin a new token, whatever the texts."""
    kinds = np.append(KINDS[data], np.uint8([WHITE, WHITE]))
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(lead):
        following = np.append(data, np.uint8([0, 0]))
        found = lead[np.isin(_code(np.stack([following[lead], following[lead + 1], following[lead + 2]], -1)), _WHITE_CODES)]
        for k in range(3):
            kinds[found + k] = WHITE  # also the byte behind a character of two, which only saves a cut
    kinds = kinds[:-1]
    solid, gap = kinds >= OTHER, (kinds == SPACE) | (kinds == BREAK)
    out = np.zeros(len(data), bool)
    out[1:] = gap[1:-1] & solid[:-2]
    out[2:] |= solid[2:-1] & (kinds[1:-2] == BREAK) & solid[:-3]
    out[1:] |= (kinds[1:-1] == MARK) & (kinds[:-2] == LETTER) & gap[2:]
    return out


class ByteTokens:
    """Encodes texts to unsigned 32-bit ids, as the tokenizer library gives them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.zero = self.tokenizer.token_to_id(_UNIT_CHARS[0])
        self.known = pa.array([], pa.binary())  # the kept pieces, far smaller here than as Python objects,
        self.ids = np.zeros(0, np.uint32)  # ids of all of them end to end,
        self.limits = np.zeros(1, np.int64)  # where each one's end,
        self.uses = np.zeros(0, np.int64)  # and how often it came

    def _letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids end to end and their number for words of letters, with or without a space before them.

        The words are merged in one run. The zero byte between them is never
        merged with a letter or space.
        """
        ids = np.zeros(0, np.uint32)
        for at in range(0, len(texts), 500):
            units = "\0".join([*texts[at:at + 500], ""]).encode().decode("latin-1").translate(_UNIT_CHARS)
            ids = np.concatenate([ids, np.array([t.id for t in self.tokenizer.model.tokenize(units)], np.uint32)])
        ends = np.flatnonzero(ids == self.zero)
        return ids[ids != self.zero], np.diff(ends, prepend=-1) - 1

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Add the ids of new pieces; returns the number of each."""
        texts = [p.decode() for p in pieces.to_pylist()]
        plain = np.fromiter((t.removeprefix(" ").isalpha() for t in texts), bool, len(texts))
        words, rest = np.flatnonzero(plain), np.flatnonzero(~plain).tolist()
        ids, sizes = self._letters([texts[k] for k in words.tolist()])
        others = []
        for at in range(0, len(rest), 1000):  # the library's results are far larger than the ids in them
            found = self.tokenizer.encode_batch_fast([texts[k] for k in rest[at:at + 1000]], add_special_tokens=False)
            others += [np.array(x.ids, np.uint32) for x in found]
        order = np.concatenate([words, np.array(rest, np.int64)])
        numbers = np.empty(len(texts), np.int64)
        numbers[order] = len(self.uses) + np.arange(len(texts))
        self.known = pa.concat_arrays([self.known, pieces.take(pa.array(order))])
        self.ids = np.concatenate([self.ids, ids, *others])
        self.limits = np.concatenate([self.limits, self.limits[-1] + np.cumsum([*sizes, *map(len, others)], dtype=np.int64)])
        self.uses = np.concatenate([self.uses, np.zeros(len(texts), np.int64)])
        return numbers

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces in the given order, and where each piece ends."""
        starts, sizes = self.limits[numbers], self.limits[numbers + 1] - self.limits[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends

    def _keep(self, numbers: np.ndarray) -> None:
        """Forget all pieces but the given ones."""
        ids, ends = self._gather(numbers)
        self.known = self.known.take(pa.array(numbers))
        self.ids, self.limits, self.uses = ids, np.concatenate([[0], ends]), self.uses[numbers]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the limits of each text's; null counts as empty."""
        data, ends = end_to_end(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        begins = cuts(data)
        begins[ends[:-1][ends[:-1] < len(data)]] = True
        at = np.append(np.flatnonzero(begins), len(data))
        pieces = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        names = pieces.dictionary
        if len(self.known) > KNOWN_PIECES:
            self._keep(np.sort(np.argsort(-self.uses, kind="stable")[:KNOWN_PIECES * 2 // 3]))
            self.uses //= 2
        numbers = pc.index_in(names, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(numbers < 0)
        long = pc.binary_length(names.take(pa.array(missing))).to_numpy() > LONGEST_KNOWN
        for group in (missing[~long], missing[long]):
            before = len(self.uses)
            numbers[group] = self._learn(names.take(pa.array(group)))
        which = pieces.indices.to_numpy()
        self.uses[numbers] += np.bincount(which, minlength=len(names))
        ids, upto = self._gather(numbers[which])
        self.known, self.limits, self.uses = self.known[:before], self.limits[:before + 1], self.uses[:before]  # without the long ones
        self.ids = self.ids[:self.limits[-1]]
        return ids, np.concatenate([[0], upto])[np.searchsorted(at, ends)]


@functools.lru_cache(maxsize=2)
def byte_tokens(name: str = "byte_bpe_50k.json", folder: str | None = None) -> ByteTokens:
    """The worker's encoder for one tokenizer file."""
    return ByteTokens(tokenizer_file(name, folder))
