"""Cutting texts into a tokenizer's words, and values kept per distinct word.

Tokenizers that lower-case a text, drop its white space and merge inside words
only give the same tokens for a word wherever it stands. So each Python worker
works out every distinct word once, and a text is put together from its words'
values with vector operations. Texts with characters that are newer than the
Unicode tables of Python and Arrow are cut by the tokenizers library instead.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The word pattern and normal forms this module reproduces, as tokenizer files
# state them. Runs of letters are whatever lies between the other words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMAL_FORMS = ["NFC", "Replace", "Lowercase"]
_NOT_LETTERS = r"'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+|\p{N}"
# White space outside ASCII, as the tokenizers' own patterns define it.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

KEPT_WORDS = 500_000


@functools.cache
def _newer_characters() -> str:
    """A pattern of the code points that Python's Unicode tables don't assign to
    anything, and of the planes that its letters had not come to by Unicode 15."""
    unknown = np.array([c for c in range(0x1C80, 0x30000) if unicodedata.category(chr(c)) == "Cn"] + [0x30000])
    first = unknown[np.diff(unknown, prepend=0) > 1]
    last = unknown[np.diff(unknown, append=0x110000) > 1]
    last[-1] = 0x10FFFF
    return "[" + "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in zip(first, last)) + "]"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class TokenizerFile:
    """The text of a tokenizer file; it travels to the executors with the job."""

    text: str

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        with open(path or default_tokenizer(), encoding="utf-8") as f:
            return cls(f.read())


@functools.lru_cache(maxsize=4)
def parsed(text: str) -> dict:
    """The file's settings, checked to be of the kind this module handles."""
    spec = json.loads(text)
    forms = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {})
    if forms != NORMAL_FORMS or split.get("Regex") != WORD_PATTERN:
        raise ValueError("not a lower-casing tokenizer that merges within words")
    return spec


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others
    take the code points from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


_ALPHABET = byte_alphabet() | {0x20: " "}


def in_byte_alphabet(words: list[str]) -> list[str]:
    """Words without spaces, spelt in the byte alphabet; all at once, as most
    new words of a text are rare."""
    line = " ".join(words)
    if line.isascii() and line.isprintable():
        return words
    return line.encode().decode("latin-1").translate(_ALPHABET).split(" ")


def normalized(text: str) -> str:
    """NFC, then each character in lower case by itself (no final sigma)."""
    if not text.isascii():
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = _WIDE_SPACE.sub(" ", text).replace("Σ", "σ")
    return text.lower()


class WordTable:
    """A value (an array of numbers) for each distinct word, learnt on demand.

    ``learn`` gets new words in the byte alphabet and returns each one's value
    as bytes of ``dtype``. At most ``KEPT_WORDS`` are remembered; then the
    table starts afresh, which changes the time taken but no result.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]], dtype, specials: dict[str, bytes], file: str):
        self.learn, self.dtype, self.specials, self.file = learn, np.dtype(dtype), specials, file
        self.known: dict[str, bytes] = {"": b""}
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(values of all words in order, offset of each text in them)."""
        plain = [t or "" for t in texts.to_numpy(zero_copy_only=False)]
        if self.special:
            odd = [i for i, t in enumerate(plain) if self.special.search(t)]
            if odd:
                return self._with_specials(plain, set(odd))
        return self._plain([normalized(t) for t in plain])

    def _with_specials(self, texts: list[str], odd: set[int]) -> tuple[np.ndarray, np.ndarray]:
        parts, ends, own = [], [], {}
        for i, text in enumerate(texts):
            for piece in self.special.split(text) if i in odd else [text]:
                if piece in self.specials:
                    own[len(parts)] = np.frombuffer(self.specials[piece], self.dtype)
                parts.append("" if piece in self.specials else normalized(piece))
            ends.append(len(parts))
        flat, at = self._plain(parts)
        pieces = [own[k] if k in own else flat[at[k]:at[k + 1]] for k in range(len(parts))]
        sizes = np.cumsum([0, *map(len, pieces)])
        return np.concatenate(pieces), sizes[[0, *ends]]

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.replace_substring_regex(pa.array(texts, pa.large_string()), _NOT_LETTERS, r" \0 ")
        newer = pc.match_substring_regex(spaced, _newer_characters())
        if pc.any(newer).as_py():
            cut = [library_words(self.file, t) if new else None for t, new in zip(texts, newer.to_pylist())]
            spaced = pc.if_else(newer, pa.array(cut, pa.large_string()), spaced)
        lists = pc.ascii_split_whitespace(spaced)
        offsets = np.asarray(lists.offsets).astype(np.int64)
        words = lists.flatten().dictionary_encode()
        values = self._lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // self.dtype.itemsize
        flat, starts = np.frombuffer(b"".join(values), self.dtype), np.cumsum(sizes) - sizes
        codes = np.asarray(words.indices)
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        index = np.repeat((starts[codes] - (ends - lengths)).astype(np.int32), lengths)
        index += np.arange(len(index), dtype=np.int32)
        return flat[index], np.concatenate([[0], ends])[offsets - offsets[0]]

    def _lookup(self, words: list[str]) -> list[bytes]:
        values = list(map(self.known.get, words))
        missing = [i for i, v in enumerate(values) if v is None]
        if len(self.known) + len(missing) > KEPT_WORDS:
            self.known = {"": b""}
        for at in range(0, len(missing), 100_000):
            part = missing[at:at + 100_000]
            new = [words[i] for i in part]
            learnt = self.learn(in_byte_alphabet(new))
            self.known.update(zip(new, learnt))
            for i, value in zip(part, learnt):
                values[i] = value
        return values


@functools.lru_cache(maxsize=2)
def _library(file: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(file)


def library_words(file: str, text: str) -> str:
    """The words of a text as the tokenizers library cuts it, spaces between."""
    tokenizer = _library(file)
    text = tokenizer.normalizer.normalize_str(text)
    return " ".join(text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text))


def special_ids(spec: dict) -> dict[str, bytes]:
    return {x["content"]: np.array([x["id"]], "<i4").tobytes() for x in spec["added_tokens"]}


@functools.lru_cache(maxsize=2)
def library_ids(text: str) -> WordTable:
    """Token ids from the tokenizers library, for the tokenizer file ``text``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    spec = parsed(text)
    words = Tokenizer(Tokenizer.from_str(text).model)
    words.pre_tokenizer = WhitespaceSplit()
    last = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
    last[[i for t, i in spec["model"]["vocab"].items() if t.endswith("</w>")]] = True

    def learn(new: list[str]) -> list[bytes]:
        lines = [" ".join(new[i:i + 1000]) for i in range(0, len(new), 1000)]
        coded = words.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<i4") for x in coded])
        ends = ((np.flatnonzero(last[ids]) + 1) * 4).tolist()
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    return WordTable(learn, "<i4", special_ids(spec), text)
