"""Token ids from a public tokenizer file, with a cache of encoded words.

Most words of a corpus repeat.  The tokenizers handled here never join
characters across white space, so a text's ids are the ids of its words in
a row, and each distinct word is encoded once for as long as it stays cached.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: White space as Unicode defines it; Python's own ``\s`` adds four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Marks that may close a word; apostrophes stay with it, since tokenizers cut around them.
CLOSING = "[.,;:!?]"
#: A word of letters and digits before closing marks or white space.
WORD = f"[^\\W_]++(?={CLOSING}*+(?:[{SPACE}]|$))"
MARKS = f"{CLOSING}++(?=[{SPACE}]|$)"
WORDS = re.compile(f"{WORD}|{MARKS}|[^{SPACE}]+")
SPACED_WORDS = re.compile(f" ?{WORD}|{MARKS}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


def _word_pattern(path: str) -> re.Pattern | None:
    """How to cut a text for this tokenizer; None when only whole texts are safe."""
    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    steps = config.get("pre_tokenizer") or {}
    if steps.get("type") == "ByteLevel" and steps.get("use_regex") and not steps.get("add_prefix_space"):
        return SPACED_WORDS if config.get("normalizer") is None else None
    first = (steps.get("pretokenizers") or [{}])[0]
    dropped = first.get("type") == "Split" and first.get("invert") and first.get("behavior") == "Removed"
    if dropped and "[^\\s" in first["pattern"].get("Regex", ""):
        return WORDS
    return None


def _byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as it is, the
    others as the characters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCache:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Words of letters alone go straight to the tokenizer's model, all others
    through its whole chain of steps.  ``limit`` bounds the number of cached
    words; a full cache starts anew."""

    def __init__(self, path: str, limit: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pattern = _word_pattern(path)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.lowers = self.pattern is WORDS
        self.model = self.tokenizer.model
        self.bytes = _byte_characters()
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        packed, tokenize, others = self.packed, self.model.tokenize, []
        for word in words:
            if word.isascii():
                plain = word.isalpha() or word[0] == " " and word[1:].isalpha()
            else:
                # two capitals whose lower case depends on more than the letter
                plain = word.lstrip(" ").isalpha() and not (self.lowers and ("\u0130" in word or "\u03a3" in word))
            if not plain:
                others.append(word)
                continue
            written = unicodedata.normalize("NFC", word).lower() if self.lowers else word
            if not word.isalpha() or not word.isascii():
                written = written.encode().decode("latin-1").translate(self.bytes)
            self.known[word] = b"".join([packed[t.id] for t in tokenize(written)])
        self.known.update(zip(others, self._encode(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.pattern is None:
            return self._encode(texts)
        words = [self.pattern.findall(t) for t in texts]
        if len(self.known) > self.limit:
            self.known = {}
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """The cache of this Python worker, kept from task to task."""
    return WordCache(path)
