"""Token ids of whole text columns by a byte-level BPE tokenizer file.

Such a tokenizer never joins bytes across the end of a word, so a text's ids are
those of its stretches from one word end to the next.  Stretches repeat a lot:
each worker tokenises one once and looks it up by hash afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pollcount.llm.words import SAME, SPACE, Block, blocks, words

#: A worker forgets its stretches beyond this many, to bound its memory.
KNOWN = 1_500_000

#: Stretches that are tokenised as one text.
TOGETHER = 1000

_OPEN = np.int64(-1)


@lru_cache(1)
def token_ids(tokenizer: str) -> TokenIds:
    """The worker's encoder for this file, with the stretches that earlier tasks have met."""
    return TokenIds(tokenizer)


class TokenIds:
    """Encodes Arrow text columns block by block."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.type = self.width(tokenizer)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    @staticmethod
    def width(tokenizer: str) -> type:
        """The smallest unsigned numpy type that holds every id of the file."""
        return np.uint16 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else np.uint32

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.type)

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)[0].ids, self.type)

    def _learn(self, block: Block, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Tokenise stretches; those of white space and a word are joined, as that changes none of their ids."""
        raw = block.data.tobytes()
        last = block.data[ends - 1]
        is_open = np.zeros(len(starts), bool)  # space characters beyond ASCII may join the white space after them
        for i in np.flatnonzero((last >= 0x80) | ((last >= 0x1C) & (last < 0x20))):
            is_open[i] = raw[starts[i]:ends[i]].decode("utf-8", "replace")[-1].isspace()
        joins = SPACE[block.data[starts]] & ~SPACE[last] & ~is_open
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        starts, ends, hashes, is_open = starts[order], ends[order], hashes[order], is_open[order]
        found, counts = [self.ids], []
        together = int(joins.sum())
        for i in range(0, together, TOGETHER):
            own = range(i, min(i + TOGETHER, together))
            ids = self._ids(b"".join([raw[starts[j]:ends[j]] for j in own]))
            past = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(ends[own.start:own.stop] - starts[own.start:own.stop])) + 1
            found.append(ids)
            counts.append(np.diff(past, prepend=0))
        for j in range(together, len(starts)):
            found.append(self._ids(raw[starts[j]:ends[j]]))
            counts.append(np.array([len(found[-1])]))
        counts = np.concatenate(counts)
        at = len(self.ids) + np.cumsum(counts) - counts
        counts[is_open] = _OPEN
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.starts, self.counts = np.insert(self.starts, place, at[order]), np.insert(self.counts, place, counts[order])
        self.ids = np.concatenate(found)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, bounds, ids) of each block; row first + i has ids[bounds[i]:bounds[i + 1]]."""
        for block in blocks(column):
            cut = np.zeros(len(block.data) + 1, bool)
            cut[words(block, letters=SAME).ends] = cut[block.offsets] = True
            cuts = np.flatnonzero(cut)
            starts, ends = cuts[:-1], cuts[1:]
            unique, one, of = np.unique(block.hasher(SAME)(starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) + len(unique) > KNOWN:
                self._forget()
            new = np.flatnonzero(~self._knows(unique))
            if len(new):
                self._learn(block, unique[new], starts[one[new]], ends[one[new]])
            place = np.searchsorted(self.hashes, unique)
            counts, at = self.counts[place][of], self.starts[place][of]
            text = np.searchsorted(block.offsets, starts, "right") - 1
            open_texts = np.unique(text[counts == _OPEN])
            counts = np.where(counts == _OPEN, 0, counts)
            total = np.concatenate(([0], np.cumsum(counts)))
            ids = self.ids[np.repeat(at - total[:-1], counts) + np.arange(total[-1])]
            bounds = total[np.searchsorted(starts, block.offsets)]
            if len(open_texts):
                rows = [ids[bounds[i]:bounds[i + 1]] for i in range(len(block))]
                for i in open_texts:
                    rows[i] = self._ids(block.data[block.offsets[i]:block.offsets[i + 1]].tobytes())
                bounds = np.concatenate(([0], np.cumsum([len(r) for r in rows])))
                ids = np.concatenate(rows).astype(self.type)
            yield block.first, bounds, np.ascontiguousarray(ids)
