"""Tokenize whole text columns, each distinct word once per task.

Public BPE vocabularies split a text before they merge: between words and
white space, and between letters, digits and marks. So a text's ids are those
of its chunks in order, where a chunk starts at such a border. The chunks of a
column are found and hashed with numpy; only those not met before in the task
go through the tokenizer, and the ids of all are gathered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from ordermill.llm import words as W

#: Distinct chunks that a task remembers, at most; beyond, it starts afresh.
REMEMBERED = 1_000_000
#: The last letter, by code point, whose treatment needs no Unicode tables: the Latin blocks end there.
LAST_LATIN = "ɏ"

SPACE, LETTER, DIGIT, MARK, UNKNOWN = range(5)
_KIND = np.full(256, UNKNOWN, dtype=np.uint8)
_KIND[0x21:0x7F] = MARK
_KIND[0x30:0x3A] = DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = LETTER
_KIND[W.WHITE_SPACE] = SPACE


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte's character; Latin letters beyond ASCII are told apart, other such characters are not."""
    kind = _KIND[data]
    lead = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xC9))
    # The multiplication and division signs, C3 97 and C3 B7, lie among the letters.
    lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
    # The dotted capital I, C4 B0, is lower-cased to a letter and a mark that can join what follows.
    lead = lead[(data[lead] != 0xC4) | (data[lead + 1] != 0xB0)]
    kind[lead] = kind[lead + 1] = LETTER
    return kind


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of texts, of white space after a word, and of another kind of characters.

    White space belongs to what follows. Where it is unsure that a vocabulary
    splits, no chunk starts: around characters of unknown kind, and after
    apostrophes, which can form a unit with the letters behind them.
    """
    begins = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        kind = _kinds(data)
        now, before = kind[1:], kind[:-1]
        begins[1:] = (now != before) & (before != SPACE) & (before != UNKNOWN) & (now != UNKNOWN) \
            & ((data[:-1] != ord("'")) | (now == SPACE))
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i] + 1, ... (count[i] of them) for each i, in one array."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    It is the byte's own if printable, else the next one from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


class ChunkEncoder:
    """Encodes text columns with a byte-level tokenizer, without special tokens.

    ``folds`` says that the tokenizer lower-cases texts and drops white space.
    """

    def __init__(self, tokenizer: Tokenizer, folds: bool = False, remembered: int = REMEMBERED):
        self.tokenizer, self.folds, self.remembered, self.known = tokenizer, folds, remembered, {}
        # A word that is split no further needs the merges only; both tokenizers share them in memory.
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        self.shown = {b: c for b, c in enumerate(byte_characters()) if b != ord("\n") and chr(b) != c}
        vocabulary = self.merger.get_vocab()
        ending = tokenizer.model.end_of_word_suffix or ""
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token.removesuffix(ending))

    def _merge(self, words: list[tuple[int, bytes]], show: Callable[[bytes], str], out: list[bytes]) -> None:
        """Encode words that are split no further, all in one go, and deal out their ids by length."""
        shown = show(b"\n".join([word for _, word in words]))
        ids = np.array(self.merger.encode_batch_fast([shown], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum([len(word) for _, word in words])
        last = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 4).tolist()
        raw, at = ids.tobytes(), 0
        for (i, _), to in zip(words, last, strict=True):
            out[i], at = raw[at:to], to

    def _encode(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk as little-endian 32-bit numbers."""
        out, words, whole = [b""] * len(chunks), [], []
        for i, chunk in enumerate(chunks):
            word = chunk[1:] if chunk[:1] == b" " else chunk
            if word.isalpha():
                words.append((i, word if self.folds else chunk))
                continue
            text = chunk.decode("utf-8", "replace")
            shown = text.lower() if self.folds else text
            bare = shown.removeprefix(" ")
            if bare.isalpha() and max(text) <= LAST_LATIN:
                words.append((i, (bare if self.folds else shown).encode()))
            else:
                whole.append((i, text))
        if whole:
            found = self.tokenizer.encode_batch_fast([text for _, text in whole], add_special_tokens=False)
            for (i, _), e in zip(whole, found, strict=True):
                out[i] = np.array(e.ids, dtype="<u4").tobytes()
        plain = [(i, word) for i, word in words if word.isascii()]
        other = [(i, word) for i, word in words if not word.isascii()]
        if plain:
            self._merge(plain, lambda joined: joined.decode().replace(" ", self.shown[ord(" ")]), out)
        if other:
            self._merge(other, lambda joined: joined.decode("latin-1").translate(self.shown), out)
        return out

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids before each text."""
        data, offsets = W.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = chunk_starts(data, offsets)
        end = np.append(start[1:], len(data))
        begin = start
        if self.folds:
            data = W.lower(data)
            # One leading space can go; what then is left of longer white space is dropped by the tokenizer.
            begin = start + (W.WHITE_SPACE[data[start]] & (end - start > 1))
        found = pa.array(W.hash_spans(data, begin, end)).dictionary_encode()
        number = found.indices.to_numpy()
        keys = found.dictionary.to_pylist()
        where = np.empty(len(keys), dtype=np.int64)
        where[number[::-1]] = np.arange(len(number))[::-1]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            raw = data.tobytes()
            a, b = begin[where[new]].tolist(), end[where[new]].tolist()
            self.known.update(zip([keys[i] for i in new], self._encode([raw[x:y] for x, y in zip(a, b, strict=True)]),
                                  strict=True))
        parts = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), dtype="<u4")
        count = sizes[number]
        ids = flat[ranges((np.cumsum(sizes) - sizes)[number], count)]
        total = np.concatenate([[0], np.cumsum(count)])
        return ids, total[np.searchsorted(start, offsets)]
