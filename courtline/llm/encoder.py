"""Encode whole texts with a tokenizer that lower-cases them and drops white space.

Such a tokenizer gives a text the ids of its white-space separated words, one word
after the other, so each word is encoded once and looked up from then on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


MARKS = punctuation.encode()  # behind letters, they always have ids of their own
GROUP = 1000


class WordEncoder:
    """Ids of whole texts, with the ids of at least ``keep_words`` different words kept at hand.

    ``with_places`` also gives the character of its word at which each id begins.
    """

    def __init__(self, tokenizer_file: str, with_places: bool = False, keep_words: int = 900_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.run = self.tokenizer.encode_batch if with_places else self.tokenizer.encode_batch_fast
        self.with_places, self.keep_words = with_places, keep_words
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for piece, number in vocabulary.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.first = np.zeros(1, np.int64)  # where each known word's ids begin in self.ids; one more for the end
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int32)

    def store(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])
        self.ids, self.begins = np.concatenate([self.ids, ids]), np.concatenate([self.begins, begins])

    @staticmethod
    def texts(words: list[bytes]) -> list[str]:
        return b" ".join(words).decode().split(" ")

    def encode_each(self, words: list[bytes]) -> None:
        """Encode and store each word by itself."""
        found = self.run([word.decode() for word in words], add_special_tokens=False)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        begins = [span[0] for one in found for span in one.offsets] if self.with_places else []
        self.store(words, np.fromiter(chain.from_iterable(one.ids for one in found), np.uint32, lengths.sum()),
                   lengths, np.array(begins, np.int32))

    def encode_letters(self, words: list[bytes]) -> None:
        """Encode and store words of letters in groups: each has one id that ends a word, its last."""
        split = [words[at:at + GROUP] for at in range(0, len(words), GROUP)]
        groups = [b" ".join(group).decode() for group in split]
        learned, others = [], []
        for group, text, found in zip(split, groups, self.run(groups, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            lengths = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            if len(lengths) != len(group) or lengths.sum() != len(ids):
                others += group
                continue
            begins = np.zeros(0, np.int32)
            if self.with_places:
                word_starts = np.cumsum([0, *(len(word) + 1 for word in text.split(" ")[:-1])])
                begins = np.array([span[0] for span in found.offsets], np.int32) - np.repeat(word_starts, lengths)
            learned.append((group, ids, lengths, begins))
        if learned:
            known, *arrays = zip(*learned)
            self.store(list(chain.from_iterable(known)), *map(np.concatenate, arrays))
        self.encode_each(others)

    def learn(self, words: list[bytes]) -> None:
        """Store the ids of new words; letters with marks behind them have the ids of both."""
        cores = [word.rstrip(MARKS) for word in words]
        ending = [(word, core) for word, core in zip(words, cores) if core and len(core) < len(word)]
        marked = [pair for pair, text in zip(ending, self.texts([core for _, core in ending])) if text.isalpha()]
        parts = [(core, word[len(core):]) for word, core in marked]
        whole = [word for word, _ in marked]
        single = list(set(words).difference(whole).union(chain.from_iterable(parts)) - self.places.keys())
        alphabetic = [text.isalpha() for text in self.texts(single)]
        self.encode_letters(list(compress(single, alphabetic)))
        self.encode_each([word for word, letters in zip(single, alphabetic) if not letters])
        take, lengths = self.spread(np.fromiter(map(self.places.__getitem__, chain.from_iterable(parts)), np.int64, 2 * len(parts)))
        begins = np.zeros(0, np.int32)
        if self.with_places:
            shift = np.array([length for core, _ in parts for length in (0, len(core.decode()))], np.int32)
            begins = self.begins[take] + np.repeat(shift, lengths)
        self.store(whole, self.ids[take], lengths.reshape(-1, 2).sum(axis=1), begins)

    def spread(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the words at ``places`` stand in ``self.ids``, and how many each word has."""
        lengths = self.first[places + 1] - self.first[places]
        ends = np.cumsum(lengths)
        return np.arange(lengths.sum()) + np.repeat(self.first[places] - ends + lengths, lengths), lengths

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of the texts stand in ``self.ids``, the number of ids of each
        word, and the number of words of each text."""
        whole = pa.array(texts, pa.binary()).cast(pa.large_string())
        # Special tokens are the only strings whose case counts.
        whole = pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole))
        split = pc.ascii_split_whitespace(whole)
        found = split.flatten().dictionary_encode()
        words = found.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.places) > self.keep_words:
            self.forget()
        self.learn([word for word in words if word not in self.places])
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[found.indices.to_numpy()]
        real = places != self.places.get(b"")  # white space at either end of a text leaves an empty word there
        ends = np.concatenate([[0], np.cumsum(real)])
        take, lengths = self.spread(places[real])
        return take, lengths, np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 texts in order, and how many each text has."""
        take, lengths, n_words = self.look_up(texts)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[take], np.diff(ends[np.cumsum([0, *n_words])])


@cache
def word_encoder(tokenizer_file: str, with_places: bool = False) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(tokenizer_file, with_places)


def in_parts(batches: Iterator[pa.RecordBatch], sized_by: str, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` in column ``sized_by`` (one row at least)."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(sized_by)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()
