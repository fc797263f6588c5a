"""Fast exact tokenisation of many texts with a fixed BPE vocabulary.

BPE tokenizers first cut a text into words and encode each word by itself, so a
word that was encoded once never needs encoding again.  ``WordEncoder`` cuts texts
at single spaces, encodes the distinct pieces with the tokenizers library and puts
the ids of every text together by lookup.  The ids equal those of whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A cut between two pieces: a single space with no white space beside it.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Pieces of Latin letters, digits and signs without white space at their ends, on which all
#: Unicode versions agree; the library's own pipeline takes the others, and special tokens.
PLAIN = re.compile(r" ?(?!.*<\|)[\x21-\x7e¡-ɏ](?:[\n\x21-\x7e¡-ɏ]*[\x21-\x7e¡-ɏ])?", re.DOTALL)
#: How byte-level vocabularies, and those with word ends, cut plain pieces into words; pieces are joined by END.
LETTER, DIGIT, END = "A-Za-zªµºÀ-ÖØ-öø-ʯⱠ-Ɀ", "0-9²³¹¼½¾", "\r"
BYTE_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^\s{LETTER}{DIGIT}]+|\s+(?!\S)|\s+")
LOWER_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^\s{LETTER}{DIGIT}]+|{END}")
#: BPE files write bytes as visible characters: printable ones as they are, the rest from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = np.arange(256, dtype="<u2")
BYTE_SIGNS[np.setdiff1d(np.arange(256), _SHOWN)] = 256 + np.arange(256 - len(_SHOWN))


class Memory:
    """Ids of the words or pieces met so far."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def add(self, words: list[str], lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember ``words``, none of them known, with ``lengths`` of the ``ids`` each."""
        k, n = len(self.known), len(self.known) + len(words)
        if n > len(self.starts):
            self.starts, self.lengths = (np.resize(x, 2 * n) for x in (self.starts, self.lengths))
        if self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.used + len(ids)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[k:n], self.lengths[k:n] = self.used + np.cumsum(lengths) - lengths, lengths
        self.used += len(ids)
        self.known.update(zip(words, range(k, n)))

    def places(self, words: list[str]) -> np.ndarray:
        """The number under which each of ``words`` is known."""
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def spelled(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids stand at each of ``places``, and all these ids."""
        lengths = self.lengths[places]
        at = np.repeat(self.starts[places] - (np.cumsum(lengths) - lengths), lengths)
        at += np.arange(len(at))
        return lengths, self.ids[at]


class WordEncoder:
    """Encodes texts with the tokenizer file ``path``.

    ``byte_level`` is true for byte-level vocabularies, where a word carries the
    space before it; false for lower-case ones that drop white space.  At most about
    ``max_words`` distinct pieces are remembered; beyond that the memory starts anew.
    """

    def __init__(self, path: str, byte_level: bool, max_words: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.byte_level, self.max_words = self.tokenizer.model, byte_level, max_words
        self.words, self.pieces = Memory(), Memory()

    def _learn_words(self, words: list[str]) -> None:
        """Encode ``words``, none of them known, each by itself."""
        signs = BYTE_SIGNS[np.frombuffer(END.join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        lengths, ids = [], []
        for tokens in map(self.model.tokenize, signs.split(chr(BYTE_SIGNS[ord(END)]))):
            lengths.append(len(tokens))
            ids += [t.id for t in tokens]
        self.words.add(words, np.array(lengths), np.array(ids, np.uint32))

    def _learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``, none of them known; plain ones are cut into words all at once."""
        plain = list(filter(PLAIN.fullmatch, pieces))
        if plain:
            text = END.join([*plain, ""])
            words = BYTE_WORDS.findall(text) if self.byte_level else LOWER_WORDS.findall(text.lower())
            if len(self.words.known) > self.max_words // 2:
                self.words = Memory()
            if not self.words.known:
                self.words.add([END], np.zeros(1, np.int64), np.zeros(0, np.uint32))
            fresh = list({*filterfalse(self.words.known.__contains__, words)})
            if fresh:
                self._learn_words(fresh)
            places = self.words.places(words)
            lengths, ids = self.words.spelled(places)
            ends = np.cumsum(lengths)[places == self.words.known[END]]
            self.pieces.add(plain, np.diff(ends, prepend=0), ids)
        for piece in filterfalse(self.pieces.known.__contains__, pieces):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            self.pieces.add([piece], np.array([len(ids)]), np.array(ids, np.uint32))

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Each text's number of pieces, and all pieces."""
        lists = pc.split_pattern(texts, " ")
        counts = np.diff(lists.offsets.to_numpy())
        words = lists.flatten().dictionary_encode()
        if self.byte_level and len(words):
            # A piece that is empty or has white space at an end lies beside a longer
            # run of white space, whose parts belong together: cut such texts with care.
            odd = pc.match_substring_regex(words.dictionary, r"^$|^[\s\pZ\x0b\x1c-\x1f\x85]|[\s\pZ\x0b\x1c-\x1f\x85]$")
            odd = odd.to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
            if odd.any():
                hit = np.zeros(len(counts), bool)
                hit[np.repeat(np.arange(len(counts)), counts)[odd]] = True
                rows = [SINGLE_SPACE.split(t) if x else t.split(" ") for x, t in zip(hit.tolist(), texts.to_pylist())]
                lists = pa.array(rows, pa.large_list(pa.large_string()))
                return np.diff(lists.offsets.to_numpy()), lists.flatten().dictionary_encode()
        return counts, words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids one after another; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        counts, words = self._pieces(texts)
        if not len(words):
            return np.zeros(len(texts), np.int64), np.zeros(0, np.uint32)
        firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        if len(self.pieces.known) > self.max_words:
            self.pieces = Memory()
        at = words.indices.to_numpy().astype(np.int64)
        values = words.dictionary
        if self.byte_level:
            # All pieces but the first of a text have a space before them.
            opening, inverse = np.unique(at[firsts], return_inverse=True)
            at[firsts] = len(values) + inverse
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), values, pa.scalar(" ", pa.large_string()))
            values = pa.concat_arrays([spaced, values.take(pa.array(opening))])
        values = values.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        self._learn(list(dict.fromkeys(filterfalse(self.pieces.known.__contains__, values))))
        lengths, ids = self.pieces.spelled(self.pieces.places(values)[at])
        return np.add.reduceat(lengths, firsts), ids


@lru_cache(maxsize=2)
def encoder(path: str, byte_level: bool, id_bits: int) -> WordEncoder:
    """One encoder for each Python worker and vocabulary, so that words stay known between batches.

    Raises an error if an id of the vocabulary needs more than ``id_bits`` bits.
    """
    found = WordEncoder(path, byte_level)
    if max(found.tokenizer.get_vocab().values(), default=0) >> id_bits:
        raise ValueError(f"the ids of {path} do not fit {id_bits} bits")
    return found


def sliced(batch: pa.RecordBatch, column: str, most_bytes: int = 6 << 20):
    """Parts of ``batch`` whose texts take about ``most_bytes`` together; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = np.cumsum(sizes) // most_bytes
    for rows in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(parts)) + 1) if len(parts) else []:
        yield batch.slice(rows[0], len(rows))
