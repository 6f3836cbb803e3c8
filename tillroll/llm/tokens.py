"""Token ids of texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_CHARS = 1 << 23
MOST_WORDS = 1_500_000
#: A stop or comma between a Latin letter and white space is a token of its own.
LETTER_AND_STOP = r"([A-Za-zÀ-ÖØ-öø-ɏ])([.,])([ \t\r\n])"


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default the word-level one in ``TOKENIZER_DIR``.

    The driver reads it and tasks get the text, so executors need no file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space.

    Texts fall apart at ASCII white space; the ids of a text are those of its
    words in order. Words repeat a lot, so each goes through the tokenizer
    once and its ids are then copied from a table. Setting closing marks apart
    and lowering case, as the tokenizer does itself, leaves fewer words; texts
    that may spell special tokens keep their case. The table starts anew after
    ``MOST_WORDS`` words, which bounds its memory.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.narrow = self.tokenizer.get_vocab_size() <= 1 << 16
        self.forget_words()

    def forget_words(self) -> None:
        """Free the table of words; a worker lives on after its task, through jobs that need no tokens."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = (np.empty(0, kind) for kind in (np.uint32, np.int64, np.int64))

    def _learn(self, words: list[str]) -> None:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(words, range(len(self.starts), len(self.starts) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        texts = pc.replace_substring_regex(texts, LETTER_AND_STOP, r"\1 \2\3")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > MOST_WORDS:
            self.forget_words()
        places = np.fromiter((self.known.get(word, -1) for word in distinct), np.int64, len(distinct))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            places[missing] = len(self.starts) + np.arange(len(missing))
            self._learn(distinct[missing].tolist())
        places = places[words.indices.to_numpy()]
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[places] - ends + lengths, lengths) + np.arange(total)]
        borders = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return ids, np.diff(borders)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a huge text is encoded in parts cut at white space."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes) // PART_CHARS
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(groups, groups[start], "right"))
            if sizes[start] > PART_CHARS:
                end = start + 1
                parts = re.findall(rf"(?s).{{1,{PART_CHARS}}}[^ \t-\r]*", texts[start].as_py())
                yield np.concatenate([self.encode(pa.array([part]))[0] for part in parts])
            else:
                ids, counts = self.encode(pc.fill_null(texts.slice(start, end - start), ""))
                yield from np.split(ids, np.cumsum(counts)[:-1])
            start = end


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    return WordEncoder(definition)
