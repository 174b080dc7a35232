"""Token ids of whole texts, encoded word by word and remembered.

A BPE tokenizer never merges across a pre-token, so a text's ids are the ids of
its space-separated parts in order. Natural text repeats its words, and a word
that was seen before costs one dictionary lookup. Texts whose runs of spaces the
tokenizer would join across such a cut are encoded in one go.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable

import regex

#: Words, and parts of words, remembered by one Python worker; a memory is emptied when full.
REMEMBERED = 300_000

#: How byte-level tokenizers cut a text when their file names no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_encoders: dict[str, "Encoder"] = {}


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in shown else next(spare)) for b in range(256)}


class Encoder:
    """Encodes with the tokenizer file at ``path``; ids come packed as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text when a document contains them.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.kind).itemsize
        # Byte-level pre-tokenizers keep the space before a word as part of it.
        self.keeps_space = self.ids("a b") != self.ids("a") + self.ids("b")
        self.letters = _byte_letters()
        self.cut, self.lower = self._cutter()
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _cutter(self):
        """What cuts Latin-1 words as the tokenizer's own steps do, and whether they are lower-cased; None if unknown."""
        steps = json.loads(self.tokenizer.to_str())
        flat = lambda step, key: [] if step is None else step.get(key, [step])
        norms, cuts = flat(steps["normalizer"], "normalizers"), flat(steps["pre_tokenizer"], "pretokenizers")
        lower = any(n["type"] == "Lowercase" for n in norms)
        # Composing changes no Latin-1 text, and no piece holds the white space that is replaced.
        if not all(n["type"] in ("NFC", "Lowercase") or n["type"] == "Replace" and n["pattern"] == {"Regex": r"\s+"} for n in norms):
            return None, lower
        if [c["type"] for c in cuts] == ["ByteLevel"] and cuts[0]["use_regex"] and not cuts[0]["add_prefix_space"]:
            return regex.compile(BYTE_LEVEL_PATTERN).findall, lower
        if [c["type"] for c in cuts] == ["Split", "ByteLevel"] and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and "Regex" in cuts[0]["pattern"] and not cuts[1]["use_regex"]:
            return regex.compile(cuts[0]["pattern"]["Regex"]).findall, lower
        return None, lower

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            if piece.isascii() and piece[0] == " " and piece[1:].isalpha():
                shown = self.letters[32] + piece[1:]
            else:
                shown = piece.encode().decode("latin-1").translate(self.letters)
            ids = self.pieces[piece] = array(self.kind, [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        try:
            word.encode("latin-1")
        except UnicodeEncodeError:
            return array(self.kind, self.ids(word)).tobytes()
        if self.cut is None or not word:
            return array(self.kind, self.ids(word)).tobytes()
        if self.lower:
            word = word.lower()
        # Most words are letters with at most one mark at the end; both are pieces as they are.
        letters = word[1:] if self.keeps_space and word[0] == " " else word
        if letters.isalpha():
            return self._piece(word)
        if letters[:-1].isalpha() and letters[-1] in ",.":
            return self._piece(word[:-1]) + self._piece(word[-1])
        return b"".join([self._piece(piece) for piece in self.cut(word)])

    def encode(self, text: str | None) -> bytes:
        """The packed ids of the whole text; a missing or empty text has none."""
        if not text:
            return b""
        words = text.split(" ")
        if self.keeps_space:
            if "  " in text or text[0] == " " or text[-1] == " ":
                return array(self.kind, self.ids(text)).tobytes()
            words[1:] = [" " + word for word in words[1:]]
        known = self.words
        out = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = self._word(word)
            out.append(ids)
        return b"".join(out)


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker for ``path``, built once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def encode_all(path: str, texts: Iterable[str | None], end: int) -> list[bytes]:
    """Packed ids of each text, closed by the id ``end``."""
    enc = encoder(path)
    close = array(enc.kind, [end]).tobytes()
    return [enc.encode(text) + close for text in texts]
