"""Token ids of whole texts, encoded word by word through a bounded cache.

The vocabularies used here split at white space before anything else, so a
text's ids are its words' ids joined. Frequent words are encoded once per
worker process; the rest once per batch.
"""

from __future__ import annotations

import array
import os
from functools import lru_cache

END_ID = 1
CACHED_WORDS = 1_000_000  # about 200 MB per worker process


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    For tokenizers that drop white space, lower-case, and split letters from
    punctuation, so that a final stop or comma is a token of its own.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {"": b""}
        self.marks = dict(zip(".,", self._encode([".", ","])))

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array.array("I", e.ids).tobytes() for e in found]

    def _stem(self, word: str) -> tuple[str, bytes]:
        """A shorter word with the same ids before the mark returned beside it."""
        mark = b""
        if word[-1] in self.marks and word[-2:-1].isalpha():
            word, mark = word[:-1], self.marks[word[-1]]
        # A final sigma lower-cases by context, and special tokens are matched before lower-casing.
        return (word if "Σ" in word or "<|" in word else word.lower()), mark

    def encode(self, texts: list[str | None], end_id: int | None = END_ID) -> list[bytes]:
        """Ids of each text followed by ``end_id``; a null text is an empty one."""
        cache, tail = self.cache, b"" if end_id is None else array.array("I", [end_id]).tobytes()
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        # difference(), unlike the minus sign, looks the few words up instead of going through the whole cache.
        new = set().union(*split).difference(cache)
        stems = {word: self._stem(word) for word in new}
        needed = list({stem for stem, _ in stems.values()}.difference(cache))
        cache.update(zip(needed, self._encode(needed)))
        cache.update((word, cache[stem] + mark) for word, (stem, mark) in stems.items())
        ids = [b"".join(map(cache.__getitem__, words)) + tail for words in split]
        if len(cache) > self.cached_words:  # the words seen first, mostly the frequent ones, stay
            for word in {*new, *needed}:
                del cache[word]
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)
