"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair merges never cross the boundaries that a tokenizer's split pattern
sets. Where these include every blank, a text's ids are those of its words one
after another, so a worker keeps the ids of words it has met. The words of a
large corpus repeat, and a look-up costs far less than the merges.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Iterable

import numpy as np

_LOADED: dict[str, TokenEncoder] = {}
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 500_000
#: Words whose ids a worker keeps; a million take about 200 MB.
KNOWN_WORDS = 1_000_000
#: New words are encoded in one go, with a character between them that no word holds.
_MARK = "\x01"
_JOINED = 200
#: Words that no normalising but lower case changes, and that no pattern splits.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
#: Vocabularies of bytes write a blank, and every byte that isn't printable, as a letter from U+0100 on, in order.
_BLANK = "\u0120"
_UNPRINTABLE = {byte: 256 + 33 + i for i, byte in enumerate([*range(127, 161), 173])}
_BYTES = "".join(chr(_UNPRINTABLE.get(byte, byte)) for byte in range(256))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str, known_words: int = KNOWN_WORDS) -> TokenEncoder:
    """The encoder of a tokenizer file, loaded once per worker process, which remembers up to ``known_words``."""
    if path not in _LOADED:
        _LOADED[path] = TokenEncoder(path)
    _LOADED[path].limit = known_words
    return _LOADED[path]


def small_batches(batches: Iterable, rows: int = 500) -> Iterable:
    """Cut Arrow batches, so that the ids of few texts are held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Special tokens that a text holds get their own ids; none are added.
    """

    def __init__(self, path: str, limit: int = KNOWN_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self.blanks = _use_of_blanks(json.load(file))
        # Only the last id of the mark can't belong to a word.
        mark = self.tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids
        self.mark, self.mark_bytes = mark[-1], 4 * len(mark)
        # Words of plain letters need no normalising and no pattern to split them, which take longer than their merges.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.comma = self.merges.encode(",").ids
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        # Tokenizers part marks from a letter before them, but for apostrophes, and what special tokens are made of.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(set(string.punctuation) - set("'" + special))
        self.closing: dict[str, bytes] = {}
        self.known: dict[str, bytes | None] = {}
        self.limit = limit

    def encode(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Ids of each text as bytes; a null text has none."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars > GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterable[bytes]:
        if self.blanks is None:
            yield from self._ids(texts)
            return
        if len(self.known) > self.limit:
            self.known.clear()
            self.closing.clear()
        known, lead = self.known, self.blanks == "lead"
        # Where blanks are dropped anyway, line feeds part words just as well.
        split = [(text if lead else text.replace("\n", " ")).split(" ") for text in texts]
        # With leading blanks, a text's first word is unlike the same word further on.
        firsts = list(self._ids([words[0] for words in split])) if lead else [b""] * len(texts)
        if lead:
            for text, words in zip(texts, split):
                bare = words.pop(0)
                words += [""] * (bare[-1:].isspace() or (not bare and text != ""))
        new = list(set().union(*split).difference(known))
        known.update(self._new_words(new))
        if lead:
            # A run of blanks is cut unlike a single one; such texts are encoded as they stand.
            known.update({word: None for word in new if not word or word[-1].isspace()})
        for text, words, first in zip(texts, split, firsts):
            ids = self._joined(words)
            yield first + ids if ids is not None else next(iter(self._ids([text])))

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """Words and their ids. A word with closing marks has the ids of the bare word and those of the marks."""
        closed = [(w, b) for w in words if (b := w.rstrip(self.marks)) != w and b[-1:].isalpha()]
        marks = list({w[len(b):] for w, b in closed} - self.closing.keys())
        self.closing.update(zip(marks, self._ids(marks)))
        bare = dict.fromkeys(words)
        for w, b in closed:
            del bare[w]
            if b not in self.known:
                bare[b] = None
        plain = list(filter(_LATIN, bare)) if len(self.comma) == 1 else []
        found = self._plain_words(plain)
        found.update(self._bare_words(list(bare.keys() - found.keys())))
        for w, b in closed:
            found[w] = (found[b] if b in found else self.known[b]) + self.closing[w[len(b):]]
        return found

    def _bare_words(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Encode words in one go, but alone where a following blank could change them."""
        alone = [w for w in words if not w or w[-1].isspace() or _MARK in w]
        yield from zip(alone, self._ids([" " + w if self.blanks == "lead" else w for w in alone]))
        kept = set(alone)
        words = [w for w in words if w not in kept] if alone else words
        for i in range(0, len(words), _JOINED):
            part = words[i:i + _JOINED]
            raw = next(iter(self._ids(["".join(f" {w} {_MARK}" for w in part)])))
            ends = (4 * np.flatnonzero(as_ids(raw) == self.mark) + 4).tolist()
            yield from zip(part, [raw[a:b - self.mark_bytes] for a, b in zip([0, *ends], ends)])

    def _plain_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of Latin letters, with commas between them."""
        found = {}
        for i in range(0, len(words), _JOINED):
            part = words[i:i + _JOINED]
            text = " , ".join(part) + " ,"
            text = codecs.charmap_decode((text.lower() if self.lowers else text).encode(), "strict", _BYTES)[0]
            if self.blanks == "lead":
                text = _BLANK + text.replace(" , ", f" , {_BLANK}")
            raw = array("I", self.merges.encode_batch_fast([text])[0].ids).tobytes()
            ends = (4 * np.flatnonzero(as_ids(raw) == self.comma[0])).tolist()
            found.update(zip(part, [raw[a:b] for a, b in zip([0, *[end + 4 for end in ends]], ends)]))
        return found

    def _joined(self, words: list[str]) -> bytes | None:
        try:
            return b"".join(map(self.known.__getitem__, words))
        except TypeError:
            return None

    def _ids(self, texts: list[str]) -> Iterable[bytes]:
        for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", encoding.ids).tobytes()


def _use_of_blanks(config: dict) -> str | None:
    """How a tokenizer treats a blank between words: "lead" (it opens the next word), "drop", or None if unknown."""
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not normal:
        return "lead"
    first = (before.get("pretokenizers") or [{}])[0]
    pattern = str((first.get("pattern") or {}).get("Regex"))
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and pattern.endswith(r"[^\s\p{L}\p{N}]+"):
        return "drop"
    return None


def as_ids(raw: bytes) -> np.ndarray:
    """Ids held in little-endian bytes."""
    return np.frombuffer(raw, "<u4")
