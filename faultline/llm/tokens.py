"""Encode texts with a public tokenizer, each distinct word once.

Byte-pair encoding works word by word: no token reaches over the start of a
run of white space, or from a full-width sentence mark into the next word. A
text is therefore cut there, and the pieces already seen by the task take their
ids from a bounded cache.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np

CACHED_PIECES = 1_000_000
#: Texts are encoded together until they hold so many bytes.
GROUP_BYTES = 1 << 20
_PIECE = re.compile(rb"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
#: White space outside ASCII and full-width sentence marks; texts with any are cut by character.
_WIDE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80[\x80\x82]|\xef\xbc[\x81\x9f]")
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Before a run of white space, and between a full-width mark and the word after it.
_WIDE_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])|(?<=[。！？”’」』）])(?=[^\\W_])")
#: Without these, every space and line feed stands alone and starts a piece.
_LONG_RUNS = (b"  ", b" \n", b"\n ", b"\n\n", b"\t", b"\r", b"\x0b", b"\x0c", b"\0")

#: A piece of Latin letters, digits and signs, after one space or line feed at most. It has
#: no apostrophe, which joins letters to signs, and no "<", with which special tokens start.
_PLAIN = re.compile(rb"[ \n]?(?:[!-&(-;=-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf])+")
#: Kinds of bytes in such a piece: space, line feed, letter, digit, sign.
_KIND = np.array([0 if c == 32 else 1 if c == 10 else 3 if 48 <= c < 58 else 2 if c > 127 or chr(c).isalpha() else 4 for c in range(256)], np.uint8)


def byte_letters() -> np.ndarray:
    """The letter that stands for each byte in byte-level vocabularies: itself if
    it can be printed, else the next one from U+0100."""
    printed = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
    return np.where(printed, np.arange(256), 255 + np.cumsum(~printed)).astype("<u4")


def cut(data: bytes) -> list[bytes]:
    """The pieces of a text that can be encoded one by one."""
    if not data.isascii() and _WIDE.search(data):
        return [piece.encode() for piece in _WIDE_CUT.split(data.decode())]
    if any(run in data for run in _LONG_RUNS):
        return _PIECE.findall(data)
    pieces = data.replace(b" ", b"\0 ").replace(b"\n", b"\0\n").split(b"\0")
    return pieces if pieces[0] else pieces[1:]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as a vocabulary file of the tokenizers library defines it:
    the name of a special token inside a text becomes that token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.ids: dict[bytes, bytes] = {}
        self.words = self._word_tokenizer()

    def _word_tokenizer(self):
        """The same model for words that are already apart, which spares the
        library most of its work; None if the vocabulary is not a byte-level one."""
        from tokenizers import Tokenizer, models, pre_tokenizers

        whole, model, splits = self.tokenizer, self.tokenizer.model, self.tokenizer.pre_tokenizer
        if (whole.normalizer is not None or not isinstance(model, models.BPE) or not isinstance(splits, pre_tokenizers.ByteLevel)
                or splits.add_prefix_space or not splits.use_regex or model.dropout or model.end_of_word_suffix or model.continuing_subword_prefix
                or not all(token.content.startswith("<") for token in whole.get_added_tokens_decoder().values())):
            return None
        vocabulary = whole.get_vocab()
        self.letters, self.sizes = byte_letters(), np.zeros(max(vocabulary.values()) + 1, np.int64)
        if not all(chr(letter) in vocabulary for letter in self.letters):
            return None
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        words = Tokenizer(model)
        words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        return words

    def _encode_plain(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces that ``_PLAIN`` matches, all encoded as one text."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        kind = _KIND[data]
        starts = np.append(False, (kind[1:] != kind[:-1]) & (kind[:-1] != 0))
        starts[ends[:-1]] = True
        text = np.insert(self.letters[data], np.flatnonzero(starts), 32).tobytes().decode("utf-32-le")
        ids = np.array(self.words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1)).tolist()
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def pieces(self, texts: Iterable[str | None]) -> Iterator[tuple[list[bytes], list[bytes]]]:
        """For each text, in order, its pieces and each piece's ids as 32-bit
        little-endian integers. A null or empty text has no pieces."""
        group: list[list[bytes]] = []
        size = 0
        for text in texts:
            data = (text or "").encode()
            group.append(cut(data) if data else [])
            size += len(data)
            if size >= GROUP_BYTES:
                yield from self._look_up(group)
                group, size = [], 0
        yield from self._look_up(group)

    def _look_up(self, group: list[list[bytes]]) -> Iterator[tuple[list[bytes], list[bytes]]]:
        if len(self.ids) > CACHED_PIECES:
            self.ids.clear()
        every = list(chain.from_iterable(group))
        found = list(map(self.ids.get, every))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = list({every[i] for i in missing})
        if self.words:
            plain = list(map(_PLAIN.fullmatch, new))
            known = list(compress(new, plain))
            if known:
                self.ids.update(zip(known, self._encode_plain(known)))
            new = [piece for piece, match in zip(new, plain) if not match]
        for piece, coded in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self.ids[piece] = array("I", coded.ids).tobytes()
        for i in missing:
            found[i] = self.ids[every[i]]
        at = 0
        for pieces in group:
            yield pieces, found[at:at + len(pieces)]
            at += len(pieces)


@cache
def encoder(path: str) -> Encoder:
    """The task process's encoder; its cache serves later tasks too."""
    return Encoder(path)
