"""Token ids of whole texts from a public tokenizer file, with a word cache.

A batch of texts is split into words all at once, as the tokenizer splits them.  Words
repeat far more often than texts, so each is encoded once and its ids are copied afterwards.

New words go straight to the tokenizer's model.  That spares the tokenizer's own record of
where each character came from, which takes longer than finding the ids.  Only text of common
characters is split here.  Both supported vocabularies end a piece of text before every single
space, so a piece with any other character goes to the tokenizer as a whole.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .textarrays import ragged

END_ID = 1
#: One token of its own wherever blanks surround it.
_MARK = "^"
#: Letters whose lower case is one character, whatever surrounds them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
#: Words of these characters hold neither special tokens nor blanks other than line ends.
COMMON = re.compile(rf"(?: (?!\n))?[\n!-;=-~{_LETTERS}]+")
_LETTER = re.compile(f"[{_LETTERS}]")
_END, _SPACE, _OTHER_BLANK, _LINE_END, _SIGN, _DIGIT, _LETTER_KIND, _OTHER = range(8)


def _kind(char: str) -> int:
    if char == " ":
        return _SPACE
    if char == "\n":
        return _LINE_END
    if char.isspace():
        return _OTHER_BLANK
    if not COMMON.fullmatch(char):
        return _OTHER
    return _LETTER_KIND if _LETTER.match(char) else _DIGIT if char in "0123456789" else _SIGN


#: The kind of each character up to the last blank, U+3000; those behind it are other ones.
_KINDS = np.array([_kind(chr(c)) for c in range(0x3002)], np.uint8)
#: The models know each byte as a visible character: itself, or the next one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = "".join(chr(b if b in _VISIBLE else 0x100 + sum(x not in _VISIBLE for x in range(b))) for b in range(256))


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(texts: list[str], lowers: bool) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, each with the space before it, and the place of an extra line end that closes each text.

    ``lowers`` tells the lower-case vocabulary, which takes digits one by one, from the byte-level one.
    A piece with other than common characters, or with several blanks in a row, is one word.
    """
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    close = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind = _KINDS[np.minimum(chars, len(_KINDS) - 1)]
    kind[close] = _END
    before = np.append(np.uint8(_END), kind[:-1])
    space = kind == _SPACE
    leads = space & (np.append(kind[1:], np.uint8(_END)) > _LINE_END)  # a solid character follows
    piece = leads & (before >= _LINE_END) | (before == _END) | (kind == _END)

    begin = (kind != before) & (before != _SPACE) | piece
    if lowers:
        begin |= (kind == _DIGIT) & (before != _SPACE)
    # Of several line ends before a solid character, the last one is a word of its own.
    begin[:-1] |= (kind[:-1] == _LINE_END) & (kind[1:] > _LINE_END)
    quote = np.flatnonzero(chars == ord("'"))
    quote = quote[begin[quote] | (lowers & (before[quote] == _SPACE))]
    padded = np.append(chars, np.zeros(2, np.uint32))
    one, two = (padded[quote + i] | np.uint32(32 * lowers) for i in (1, 2))
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.isin(one << np.uint32(8) | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    begin[quote[short | long] + 1] = False
    begin[np.concatenate([quote[short] + 2, quote[long] + 3])] = True

    other = np.flatnonzero((kind == _OTHER) | (kind == _OTHER_BLANK) | space & ~(leads & piece))
    start = np.flatnonzero(begin)
    if len(other):
        first = np.flatnonzero(piece)
        whole = np.zeros(len(first), bool)
        whole[np.searchsorted(first, other, "right") - 1] = True
        start = start[piece[start] | ~whole[np.searchsorted(first, start, "right") - 1]]
    data = joined.encode()
    offsets = np.append(start, len(chars))
    if len(data) > len(chars):
        width = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        offsets = np.append(0, np.cumsum(width))[offsets]
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(start, close)


class PieceEncoder:
    """Encodes texts as little-endian 32-bit ids, as the tokenizer itself would."""

    def __init__(self, path: str, most_cached: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model_tokens = self._tokenizer.model.tokenize
        self._lowers = self._tokenizer.normalizer is not None
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._most_cached = most_cached
        #: Ids of words, told apart by the space before them.
        self._known: dict[str, bytes] = {}
        self._mark = np.frombuffer(self._ids([f" {_MARK}"])[0], "<u4")[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: list[str]) -> None:
        """Encode new words."""
        common = [w for w in words if COMMON.fullmatch(w)]
        text = "\0".join(common)
        if self._lowers:
            text = text.lower().replace(" ", "").replace("\n", "")
        names, ids, end = codecs.charmap_decode(text.encode(), "strict", _BYTE_NAMES)[0].split(_BYTE_NAMES[0]), [], [0]
        tokenize = self._model_tokens
        for name in names:
            ids += [t.id for t in tokenize(name)]
            end.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        self._known.update(zip(common, [data[a:b] for a, b in zip(end, end[1:])]))
        if len(common) < len(words):
            self._learn_others([w for w in words if w not in self._known])

    def _learn_others(self, pieces: list[str]) -> None:
        """Encode pieces of any characters, thousands in one text: a mark after each shows where its ids end."""
        alone = [p for p in pieces if _MARK in p or p[0] != " "]
        self._known.update(zip(alone, self._ids(alone)))
        others = [p for p in pieces if p not in self._known]
        for at in range(0, len(others), 5000):
            some = others[at:at + 5000]
            text = f" {_MARK}".join(some) + f" {_MARK}"
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            end = np.flatnonzero(ids == self._mark) * 4
            data, start = ids.tobytes(), np.append(0, end[:-1] + 4)
            self._known.update(zip(some, [data[a:b] for a, b in zip(start.tolist(), end.tolist())]))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text (null: none)."""
        if len(self._known) > self._most_cached:
            self._known.clear()
        words, close = split_words([t or "" for t in texts], self._lowers)
        words = words.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, different))
        if new := [i for i, x in enumerate(ids) if x is None]:
            self._learn([different[i] for i in new])
            for i in new:
                ids[i] = self._known[different[i]]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = words.indices.to_numpy()
        length = size[which]
        length[close] = 0
        data = np.frombuffer(b"".join(ids), "<u4")[ragged((np.cumsum(size) - size)[which], length)].tobytes()
        end = (4 * np.cumsum(length)[close]).tolist()
        return [data[a:b] for a, b in zip([0, *end], end)]


@lru_cache(1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps what earlier tasks have learnt."""
    return PieceEncoder(path)
