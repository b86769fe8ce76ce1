"""Fast token ids for a byte-pair vocabulary with word ends.

Such a tokenizer splits at white space before anything else, so the ids of a text are
those of its words in turn.  Words repeat: each batch encodes its different words once.
Plain words (Latin letters, digits and ASCII marks) go through a merge table in one call;
all others through the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from recwright.llm.flat import Words, ranges, text_buffer

WORD_END = "</w>"


def _byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_plain(letter: str) -> bool:
    """Letters that the tokenizer only lower-cases, one by one."""
    return ("\x80" <= letter < "ɐ" and unicodedata.category(letter)[0] == "L" and len(letter.lower()) == 1
            and unicodedata.normalize("NFC", letter) == letter)


class WordBpe:
    """Encodes batches of texts with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self._slow = Tokenizer.from_file(path)
        self._slow.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, ranks = _byte_letters(), {}
        for token, rank in vocabulary.items():
            ends = token.endswith(WORD_END)
            body = bytes(letters[c] for c in (token[: -len(WORD_END)] if ends else token))
            ranks[body + b"\0" * ends] = rank
        ranks.setdefault(b"\0", len(ranks))
        self._last = np.zeros(max(ranks.values()) + 1, bool)
        self._last[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        # a zero byte marks the end of a word; its merge with the last letter comes first
        self._fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (uint32), and the n + 1 offsets of the texts in them."""
        data, offsets = text_buffer(texts)
        words = Words(data, offsets)
        _, sample, which = np.unique(words.hash, return_index=True, return_inverse=True)
        table, first = self._encode(data, words.start[sample], words.end[sample])
        size = np.diff(first)[which]
        return table[ranges(first[:-1][which], size)], np.r_[0, np.cumsum(size)][words.first]

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of single words given by their bytes."""
        length = end - start
        joined = np.full(int((length + 1).sum()), 0x20, np.uint8)
        at = np.cumsum(length + 1) - length - 1
        joined[ranges(at, length)] = data[ranges(start, length)]
        text = joined.tobytes().decode("utf-8", "replace")
        odd = "".join(c for c in set(text) if c > "\x7f" and not _is_plain(c))
        kind = np.zeros(256, np.uint8)  # 0 mark, 1 letter, 2 digit, 3 not plain
        kind[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = 1
        kind[48:58] = 2
        kind[[*range(0, 0x20), 0x27, 0x7F]] = 3
        kinds = kind[joined]
        special = kinds == 3
        if odd:
            for letter in odd:
                mark = np.frombuffer(letter.encode(), np.uint8)
                hit = np.ones(len(joined) - len(mark) + 1, bool)
                for k, byte in enumerate(mark):
                    hit &= joined[k: len(hit) + k] == byte
                special[np.flatnonzero(hit)] = True
        slow = np.add.reduceat(special, at) > 0 if len(at) else np.zeros(0, bool)

        # plain words: cut where the kind changes and around every digit, and mark each cut
        keep = np.repeat(~slow, length + 1)
        body, kinds = joined[keep], kinds[keep]
        owner = np.repeat(np.arange(len(at)), length + 1)[keep]
        space = body == 0x20
        follows = np.r_[kinds[1:], 0]
        cut = ~space & ((follows != kinds) | (kinds == 2) | np.r_[space[1:], True])
        out = np.repeat(body, 1 + cut)
        where = np.cumsum(1 + cut) - 1
        out[where[cut]] = 0
        owner = owner[cut]
        out = out[out != 0x20]
        ids = np.array(self._fast.encode_ordinary(out.tobytes().decode("utf-8", "replace").lower()), np.int64)
        ids_owner = owner[np.r_[0, np.cumsum(self._last[ids])[:-1]]] if len(ids) else ids
        rest = np.flatnonzero(slow)
        encoded = self._slow.encode_batch_fast([data[start[i]: end[i]].tobytes().decode("utf-8", "replace") for i in rest],
                                               add_special_tokens=False)
        slow_ids = [np.array(e.ids, np.int64) for e in encoded]
        ids = np.concatenate([ids, *slow_ids])
        ids_owner = np.concatenate([ids_owner, np.repeat(rest, [len(x) for x in slow_ids])])
        order = np.argsort(ids_owner, kind="stable")
        return ids[order].astype(np.uint32), np.r_[0, np.cumsum(np.bincount(ids_owner.astype(np.int64), minlength=len(at)))]
