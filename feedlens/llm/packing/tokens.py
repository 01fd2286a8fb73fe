"""Encoding texts inside a task with a tokenizer of the ``tokenizers`` library."""

import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# The first words that a task meets include the frequent ones. This many take about 50 MB.
_WORD_CACHE_SIZE = 340_000
_MAX_CACHED_WORD_LENGTH = 40
# Latin letters and the punctuation after them, which cannot start a contraction or a special token.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?]*)")
# Byte-level vocabularies spell the bytes that Latin-1 cannot print with the code points from 256.
_UNPRINTABLE = {
    byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])
}
_PROBE_TEXT = "  The QUICK, brown\tfox's 2024 größte\n\ndéjà-vu... Ñandú?! así à 猫 <|endoftext|> end. "


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Token ids as training loaders map them: little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts one by one, whole, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text."""
        return [self._encode_one(text) for text in texts.tolist()]

    def _encode_one(self, text: str) -> bytes:
        return serialize_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder(TextEncoder):
    """For uncased byte-level tokenizers that drop white space: encodes each distinct word once.

    Most of such a tokenizer's time goes into normalizing and splitting, so plain words, for which
    the outcome is evident, are handed straight to its model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._known.get, distinct))
        by_word = [found or self._recall(word) for word, found in zip(distinct, known)]
        ids = pa.array(by_word, pa.binary()).take(coded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).tolist()

    def _recall(self, word: str) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._encode_word(word)
            if (
                len(self._known) < _WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            return self._merge(word)
        if not (plain := _PLAIN_WORD.fullmatch(word)):
            return self._encode_one(word)
        if (letters := plain[1].lower()) != word:
            return self._recall(letters) + self._recall(plain[2])
        return self._merge(word.encode().decode("latin-1").translate(_UNPRINTABLE))

    def _merge(self, spelled: str) -> bytes:
        return serialize_ids([token.id for token in self._model.tokenize(spelled)])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's file, which only the submitting machine needs, and the id that ends a text.

    Set ``by_word`` for a tokenizer that suits ``WordEncoder``, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encoder_factory(self) -> Callable[[], TextEncoder]:
        """A function that travels to the tasks and builds an encoder there."""
        definition = Path(self.path).read_text(encoding="utf-8")
        if not self.by_word:
            return partial(TextEncoder, definition)
        probe = pa.array([_PROBE_TEXT])
        if WordEncoder(definition).encode(probe) != TextEncoder(definition).encode(
            probe
        ):
            raise ValueError(
                f"{self.path} cannot be encoded word by word; leave by_word unset"
            )
        return partial(WordEncoder, definition)
