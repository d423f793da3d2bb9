"""Token ids of whole texts, computed inside Spark tasks.

Encoding a rare word costs far more than looking it up, and most words of a
corpus repeat. Where a vocabulary treats every white-space separated word on
its own, each task keeps the ids of the words it has met, asks once for each
distinct word of a slice of texts and puts the texts' ids together with numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
SLICE_BYTES = 8 << 20
KEPT_WORDS = 700_000
# Latin letters, and the ASCII punctuation after them, which vocabularies encode apart; not the apostrophe of "it's".
# The capital dotted I is left out: in lower case it ends in a mark that belongs to the punctuation.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba\u0130")
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
WORD = re.compile(f"[{LETTERS}]+")

_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


def vocabulary_path(name: str = VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file's content (a few MB) to the executors."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, without special tokens added."""

    def __init__(self, content: str, literal_specials: bool = False):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = literal_specials
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.by_word = self._ids("one, two\nthree") == self._ids("one,") + self._ids("two") + self._ids("three")
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}  # a part's row in the arrays below
        self.starts, self.sizes, self.ids = (np.zeros(0, dtype=t) for t in (np.int64, np.int64, "<u4"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: Iterable[str | None], end: int | None = None) -> list[bytes]:
        """The ids of each text, followed by ``end`` if given; a null text has none of its own."""
        texts = texts if isinstance(texts, (pa.Array, pa.ChunkedArray)) else pa.array(texts, pa.string())
        closing = [] if end is None else [end]
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)
            return [np.array(x.ids + closing, dtype="<u4").tobytes() for x in found]
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        distinct = words.flatten().dictionary_encode()
        parts = self._split(distinct.dictionary)
        rows = self._rows(parts.dictionary.to_pylist())
        starts, sizes, ids = self.starts[rows], self.sizes[rows], self.ids
        both = parts.indices.to_numpy().reshape(2, -1).T  # a word's two parts
        stops = words.offsets.to_numpy() - words.offsets[0].as_py()
        used = distinct.indices.to_numpy()
        if closing:  # one more word after each text
            starts, sizes, ids = np.append(starts, len(ids)), np.append(sizes, 1), np.append(ids, np.array(closing, dtype="<u4"))
            both = np.concatenate([both, [[len(sizes) - 1, parts.dictionary.index("").as_py()]]])
            used = np.insert(used, stops[1:], len(both) - 1)
            stops = stops + np.arange(len(stops))
        used = both[used].ravel()
        length = sizes[used]
        after = np.concatenate([[0], np.cumsum(length)])
        data = ids[np.repeat((starts[used] - after[:-1]).astype(np.int32), length) + np.arange(after[-1], dtype=np.int32)].tobytes()
        cut = (4 * after[2 * stops]).tolist()
        return [data[a:b] for a, b in zip(cut, cut[1:])]

    def _split(self, words: pa.Array) -> pa.DictionaryArray:
        """The letters of all words in lower case, then what follows them; other words are whole and nothing follows."""
        letters, rest = pc.utf8_rtrim(words, PUNCTUATION), pc.utf8_ltrim(words, LETTERS)
        closed = pc.equal(pc.add(pc.binary_length(letters), pc.binary_length(rest)), pc.binary_length(words))
        parts = [pc.if_else(closed, pc.utf8_lower(letters), words), pc.if_else(closed, rest, ""), pa.array([""])]
        found = pa.concat_arrays(parts).dictionary_encode()
        return pa.DictionaryArray.from_arrays(found.indices[:-1], found.dictionary)

    def _rows(self, parts: list[str]) -> np.ndarray:
        """Where the ids of distinct parts of words are kept; those of new ones are added."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        new = [x for x in parts if x not in self.places]
        if new:
            known = {"": b""}
            known |= self._encode_letters(list(filter(WORD.fullmatch, new)))
            known |= self._encode_parts([x for x in new if x not in known])
            found = [known[x] for x in new]
            sizes = np.array(list(map(len, found)), dtype=np.int64) // 4
            self.places.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, np.frombuffer(b"".join(found), dtype="<u4"))
        return np.array(list(map(self.places.__getitem__, parts)), dtype=np.int64)

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that have letters alone, told apart by the ids that end a word.

        Nothing is returned if they can't be told apart.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        cut = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        data = ids.tobytes()
        return {w: data[a:b] for w, a, b in zip(words, cut, cut[1:])} if len(cut) == len(words) + 1 else {}

    def _encode_parts(self, words: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch([words], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4").tobytes()
        owner = np.array([-1 if x is None else x for x in found.word_ids], dtype=np.int64)
        if (owner < 0).any():  # a special token's string inside a word belongs to no word there
            return {w: np.array(self._ids(w), dtype="<u4").tobytes() for w in words}
        cut = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        return {w: ids[a:b] for w, a, b in zip(words, cut, cut[1:])}


def encoder(shared: Broadcast, literal_specials: bool = False) -> TextEncoder:
    """This worker's encoder for a shared vocabulary, kept between tasks."""
    key = (hash(shared.value), literal_specials)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(shared.value, literal_specials)
    return _ENCODERS[key]


def encoded_rows(batches: Iterator[pa.RecordBatch], shared: Broadcast, end_id: int,
                 literal_specials: bool = False) -> Iterator[tuple[list, list[bytes]]]:
    """Slices of (keys, ids with the end id) from batches whose columns are a key and a text."""
    encode = encoder(shared, literal_specials).encode
    for batch in batches:
        for rows in text_slices(batch, 1):
            yield rows.column(0).to_pylist(), encode(rows.column(1), end_id)


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``most_bytes`` at most; a longer text is alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def narrow(ids: bytes) -> np.ndarray:
    """32-bit ids as the 16-bit ids that token files hold; an id that doesn't fit raises ValueError."""
    wide = np.frombuffer(ids, dtype="<u4")
    if len(wide) and wide.max() >= 1 << 16:
        raise ValueError(f"id {wide.max()} does not fit 16 bits")
    return wide.astype("<u2")
