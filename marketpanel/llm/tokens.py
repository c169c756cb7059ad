"""Token ids of texts, from vocabulary files of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

#: Pieces whose ids a worker remembers. The memory is emptied when it is full.
REMEMBERED = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Letters that no normaliser composes anew, with punctuation behind them.
PLAIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)").fullmatch


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: the byte's own character if
    that is visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Encodes whole texts to little-endian unsigned 32-bit ids; its entries are the ids of pieces.

    Both kinds of vocabulary split a text at blanks, so the pieces in between can be encoded one by
    one and each distinct piece only once. A piece of Western European letters goes straight to the
    merging model, and ASCII punctuation behind it is a piece of its own; other pieces take all steps
    of the tokenizer. So do whole texts with the spelling of a special token, with signs that only
    one side reads as blanks and, where blanks have ids, with three or more together or two at the end.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.merge = self.tokenizer.model.tokenize
        self.lowers = self.plain("A") == self.plain("a")
        self.keeps_spaces = self.plain(" a") != self.plain("a")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.irregular = [*special, *("\0" if self.keeps_spaces else "\x1c\x1d\x1e\x1f")]
        self.long_blank = re.compile(r"\s\s(?:\s|$)").search

    def plain(self, text: str) -> bytes:
        """The ids straight from the tokenizer."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        """Ids of a new piece, which are remembered."""
        if not (plain := PLAIN_WORD(piece)):
            ids = self.plain(piece)
        else:
            space, word, marks = plain.groups()
            word = (space if self.keeps_spaces else "") + (word.lower() if self.lowers else word)
            if marks or word != piece:
                ids = self[word] + (self[marks] if marks else b"")
            else:
                letters = word.encode().decode("latin-1").translate(self.letters)
                ids = array("I", [t.id for t in self.merge(letters)]).tobytes()
        self[piece] = ids
        return ids

    def pieces(self, text: str) -> list[str]:
        if not self.keeps_spaces:
            return text.split()
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def encode(self, text: str) -> bytes:
        if any(sign in text for sign in self.irregular) or self.keeps_spaces and self.long_blank(text):
            return self.plain(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))
