"""Token ids of whole texts, encoded word by word through a bounded cache."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "word_bpe_49k.json"
# Words kept per Python worker; further words are encoded anew each time.
CACHED_WORDS = 400_000
# A run of letters from ASCII and Latin-1, with closing punctuation.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class WordEncoder(dict):
    """Maps a word (UTF-8 bytes between ASCII white space) to its ids as little-endian uint16.

    It fits tokenizers that drop white space and never join words, so that a
    text's ids are those of its words in order. Most words are plain letters;
    these skip the tokenizer's normaliser and go straight to its merge table.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        joined = self.tokenizer.encode("a b", add_special_tokens=False).ids
        apart = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in ("a", "b")]
        if joined != apart[0] + apart[1]:
            raise ValueError("this tokenizer keeps white space; its texts can't be encoded word by word")
        self.letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = _PLAIN.fullmatch(text)
        if plain and plain[2]:
            ids = self[plain[1].lower().encode()] + self[plain[2].encode()]
        elif plain:
            lower = text.lower()
            if not lower.isascii():
                lower = self.letters.pre_tokenize_str(lower)[0][0]
            ids = np.array([t.id for t in self.merge(lower)], "<u2").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        if len(self) < CACHED_WORDS and len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text (None: no ids)."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


def tokenizer_definition(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file (a few MB, the same at every input size), sent once to every machine.

    ``path`` defaults to the word-level BPE file in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(definition: Broadcast) -> WordEncoder:
    """The Python worker's encoder; later tasks of the worker find its cache filled."""
    text = definition.value
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text)
    return _ENCODERS[key]
