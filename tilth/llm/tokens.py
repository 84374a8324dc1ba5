"""Tokenization using a ``tokenizers`` JSON file, with token ids stored as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

ID_BYTES = 4

_CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD = 128

# Preprocessing for the standard lowercasing BPE with end-of-word markers. No step uses context across whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Pre-tokenization for the standard byte-level BPE. A space before a visible character always starts a pre-token.
_BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_BOUNDARY = re.compile(rb"(?= [!-~\xc3-\xe0])")
_NON_BOUNDARY_SPACE = re.compile(rb" [^!-~\xc3-\xe0]")
_BYTE_LEVEL_SPACE = "Ġ"
_INVALID_UTF8_BYTE = b"\xff"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its content is sent to tasks, so the file need not exist on the executors."""
    return Path(path).read_text(encoding="utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    id_array = array("I", ids)
    if sys.byteorder == "big":
        id_array.byteswap()
    return id_array.tobytes()


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, with no extra tokens, truncation or padding.

    Each worker caches its most recent encoder, so that subsequent tasks reuse its word cache.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    steps = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if not config["model"].get("dropout") and all(
        map(_is_word_safe_token, config["added_tokens"])
    ):
        if steps == (
            _make_sequence_config(normalizers=_WORD_NORMALIZERS),
            _make_sequence_config(pretokenizers=_WORD_SPLITTERS),
        ):
            return _WordCache(tokenizer, bytes.split, str.lower, _WORD_PATTERN).encode
        if steps[0] is None and steps[1].items() >= _BYTE_SPLITTER.items():
            return _WordCache(
                tokenizer, _split_with_leading_spaces, str, _BYTE_PATTERN
            ).encode
    return lambda text: _encode(tokenizer, text.decode(errors="replace"))


class _WordCache(dict):
    """A cache of token ids for recent words. Most words in a corpus repeat, so this avoids most tokenization work.

    Args:
        tokenizer: A tokenizer that gives each word the same ids regardless of context.
        words: Function that splits a text into those words.
        normalize: Function equivalent to the tokenizer's normalizer on Latin-1 text.
        pattern: Regex that splits a word into pre-tokens, to which BPE merges are applied independently.
    """

    __slots__ = (
        "_tokenizer",
        "_merge",
        "_words",
        "_normalize",
        "_split",
        "_plain",
        "_spelling",
        "_held",
    )

    def __init__(
        self,
        tokenizer: Tokenizer,
        words: Callable[[bytes], list[bytes]],
        normalize: Callable[[str], str],
        pattern: str,
    ) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._words = words
        self._normalize = normalize
        self._split = _compile_latin1_pattern(pattern).findall
        # Printable Latin-1 is unchanged by NFC, and every Unicode library classifies and lowercases it the same way.
        added_token_prefixes = {
            token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._plain = (
            frozenset(map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x100)]))
            - added_token_prefixes
        )
        # A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self._spelling = [
            0x100 + non_printable.index(byte) if byte in non_printable else byte
            for byte in range(256)
        ]
        self._held = 0

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, self._words(text)))

    def __missing__(self, word: bytes) -> bytes:
        if word.islower() and word.removeprefix(b" ").isalpha():
            ids = pack_ids(
                [
                    token.id
                    for token in self._merge(
                        word.decode().replace(" ", _BYTE_LEVEL_SPACE)
                    )
                ]
            )
        else:
            ids = self._ids_of(word.decode(errors="replace"))
        if self._held > _CACHE_BYTES:
            self.clear()
            self._held = 0
        self[word] = ids
        self._held += len(word) + len(ids) + _ENTRY_OVERHEAD
        return ids

    def _ids_of(self, word: str) -> bytes:
        if not self._plain.issuperset(word):
            return _encode(self._tokenizer, word)
        pre_tokens = self._split(self._normalize(word))
        if pre_tokens != [word]:
            return b"".join([self[pre_token.encode()] for pre_token in pre_tokens])
        return pack_ids(
            [
                token.id
                for token in self._merge(
                    word.encode().decode("latin-1").translate(self._spelling)
                )
            ]
        )


def _split_with_leading_spaces(text: bytes) -> list[bytes]:
    """Split text into words, keeping leading spaces. Skip the regex split when every space starts a word."""
    if (
        _NON_BOUNDARY_SPACE.search(text)
        or text.endswith(b" ")
        or _INVALID_UTF8_BYTE in text
    ):
        return _WORD_BOUNDARY.split(text)
    return text.replace(b" ", _INVALID_UTF8_BYTE + b" ").split(_INVALID_UTF8_BYTE)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _compile_latin1_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with its Unicode letter and number classes expanded to their Latin-1 characters."""
    for name, predicate in ((r"\p{L}", str.isalpha), (r"\p{N}", str.isnumeric)):
        pattern = pattern.replace(
            name, "".join(filter(predicate, map(chr, range(256))))
        )
    return re.compile(pattern)


def _make_sequence_config(**steps: list[dict]) -> dict:
    return {"type": "Sequence", **steps}


def _is_word_safe_token(added_token: dict) -> bool:
    """Return whether an added token can neither span words nor match inside a word of lowercase ASCII letters."""
    may_span_words = any(
        added_token[flag] for flag in ("normalized", "lstrip", "rstrip")
    )
    return not may_span_words and not re.search(r"\s|^[a-z]", added_token["content"])
