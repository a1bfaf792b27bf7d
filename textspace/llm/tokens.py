"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

MAX_KNOWN_WORDS = 1_200_000
WORDS_AT_ONCE = 100
CHARS_AT_ONCE = 1_000_000


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that words are independent of each other.

    The ids of a text are then those of its words in order.  Words are remembered as little-endian
    32-bit ids in two generations: when the younger one is full it becomes the older, and the
    words that are used again move back.  So frequent words stay, and ``MAX_KNOWN_WORDS`` bounds the memory.
    """

    _opened: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        if self._ids("a b&&") != self._ids("a") + self._ids("b") + self._ids("&&") or self._ids(" "):
            raise ValueError(f"{path} does not encode words and marks independently of each other")
        self.ignores_case = self._ids("Words") == self._ids("words")
        # Western letters are prepared one by one, so that words of them can go straight to the model, in half the time.
        letters = [letter for letter in map(chr, range(256)) if letter.isalpha()]
        self.model = self.tokenizer.model
        self.prepared = str.maketrans({letter: self._prepared(letter) for letter in letters})
        self.plain_letters = all(self._ids(word) == self._model_ids(word) for word in ("".join(letters), "words", *letters))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    @classmethod
    def open(cls, path: str) -> WordEncoder:
        """The encoder of this Python process for a tokenizer file."""
        if path not in cls._opened:
            cls._opened[path] = cls(path)
        return cls._opened[path]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        """A letter as the model gets it."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(piece for piece, _ in splitter.pre_tokenize_str(text)) if splitter else text

    def _model_ids(self, word: str) -> list[int]:
        """Ids of a word of Latin-1 letters."""
        return [token.id for token in self.model.tokenize(word.translate(self.prepared))]

    def _word(self, word: str) -> bytes:
        return np.array(self._ids(word), "<u4").tobytes()

    def _letters(self, word: str) -> str:
        """``word`` without the marks after it if it else has letters only, also in lower case, or nothing."""
        stem = word if word.isalpha() else word.rstrip(string.punctuation)
        if stem.isascii():
            return (stem.lower() if self.ignores_case else stem) if stem.isalpha() else ""
        return stem if stem.isalpha() and stem.lower().isalpha() else ""

    def _encode_letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words of letters only.

        Words with letters beyond Latin-1 are encoded many at a time: each ends with the one token that closes a word.
        """
        if self.plain_letters:
            flat, ends, plain, others = array("I"), [], [], []
            for word in words:
                if word.isascii() or max(word) <= "\xff":
                    flat.extend(self._model_ids(word))
                    ends.append(4 * len(flat))
                    plain.append(word)
                else:
                    others.append(word)
            words = others
            data = np.array(flat, "<u4").tobytes()
            yield from zip(plain, map(data.__getitem__, map(slice, [0, *ends], ends)))
        for at in range(0, len(words), WORDS_AT_ONCE):
            group = words[at : at + WORDS_AT_ONCE]
            ids = np.array(self._ids(" ".join(group)), "<u4")
            ends = (4 * np.flatnonzero(self.closes_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                yield from zip(group, map(data.__getitem__, map(slice, [0, *ends], ends)))
            else:  # some letters change into a letter and a mark
                yield from ((word, self._word(word)) for word in group)

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that are not in the younger generation.

        Marks after letters are tokens of their own, so such words share the ids of their letters.
        """
        known, older = self.known, self.older
        again = older.keys() & words
        known.update(zip(again, map(older.__getitem__, again)))
        stems = {word: self._letters(word) for word in words - again}
        known.update(self._encode_letters(list(set(stems.values()).difference(known))))
        marks: dict[str, bytes] = {"": b""}
        for word, stem in stems.items():
            if not stem:
                known[word] = self._word(word)
            elif word not in known:
                after = word[len(stem) :]
                if after not in marks:
                    marks[after] = self._word(after)
                known[word] = known[stem] + marks[after]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers; a null text has none.

        Texts are split into words a few at a time, as the words take much more memory than the text.
        """
        found, start, chars = [], 0, 0
        for at, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE or at == len(texts):
                found += self._encode_texts(texts[start:at])
                start, chars = at, 0
        return found

    def _encode_texts(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        missing = words.difference(self.known)
        if missing:
            if len(self.known) + len(missing) > MAX_KNOWN_WORDS // 2:
                self.older, self.known, missing = self.known, {"": b""}, words.difference({""})
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]
