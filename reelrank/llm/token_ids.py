"""Token ids of whole texts, as little-endian unsigned 32-bit integers, inside Python tasks."""

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

VOCABULARY = "byte_bpe_50k.json"

# A space between white space and white space (or the end) belongs to a longer run that must stay whole.
_LONG_RUN = re.compile(r"\s (?!\S)")
# How byte-level vocabularies write the space byte.
SPACE = "\u0120"
# Words without white space inside are encoded so many at a time, as one text.
_WORDS_PER_TEXT = 2000
_WORD_START = re.compile(r"(?<=\S)(?= )")


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has met.

    The vocabulary's split pattern never lets a token reach over the start of a
    space that follows a word, so a text's ids are those of its words, one after
    the other. Texts holding a special token's string are encoded in one piece.
    The memory is emptied when it passes ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._starts_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts_with_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._max_words = max_words
        self._known: dict = {}

    def _words(self, text: str) -> list:
        """Keys of a text's words: a string stands for itself after a space, a one-element tuple for itself alone."""
        if any(token in text for token in self._special):
            return [(text,)]
        if _LONG_RUN.search(text):
            return [(word,) for word in _WORD_START.split(text)]
        words = text.split(" ")
        words[0] = (words[0],)
        return words

    def _learn_plain(self, words: list[str]) -> None:
        """Encode words joined by spaces; a word's ids begin where a token starts with a space."""
        parts = [words[k : k + _WORDS_PER_TEXT] for k in range(0, len(words), _WORDS_PER_TEXT)]
        texts = [" " + " ".join(part) for part in parts]
        for part, encoded in zip(parts, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            cuts = [*(4 * np.flatnonzero(self._starts_with_space[ids])).tolist(), 4 * len(ids)]
            ids = ids.tobytes()
            self._known.update((word, ids[start:stop]) for word, start, stop in zip(part, cuts[:-1], cuts[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, four to an id."""
        split = [self._words(text) for text in texts]
        new = set(chain.from_iterable(split)).difference(self._known)
        if len(self._known) + len(new) > self._max_words:
            self._known = {}
            new = set(chain.from_iterable(split))
        plain = [word for word in new if isinstance(word, str) and word.split() == [word]]
        self._learn_plain(plain)
        other = list(new.difference(plain))
        strings = [word[0] if isinstance(word, tuple) else " " + word for word in other]
        for word, encoded in zip(other, self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)):
            self._known[word] = np.array(encoded.ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def encode_in_blocks(path: str, texts, block_chars: int = 2_000_000):
    """Yield the ids of each text (null: empty) in order, encoding about ``block_chars`` characters at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= block_chars:
            yield from encoder(path).encode(block)
            block, size = [], 0
    if block:
        yield from encoder(path).encode(block)
