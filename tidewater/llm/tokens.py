"""Token ids of whole texts, encoded word by word with the tokenizers library.

A byte-level BPE tokenizer never merges across the start of white space, and a
single space belongs to the word after it. So a text's ids are the ids of its
words in turn, and each different word needs encoding once. ``TokenEncoder``
keeps the words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

#: Id after each document's last token.
END_ID = 0
#: Different words an encoder keeps before it forgets the rarer ones (some 200 bytes each).
MAX_WORDS = 450_000
#: Characters encoded between two looks at that bound.
GROUP_CHARS = 4_000_000

_MARK = "\x00"
_LONG_SPACE = re.compile(r"\s[ \n]")
_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")
_LATIN_WORD = re.compile(" ([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")


def _byte_characters() -> str:
    """The character by which byte-level tokenizers write each byte: printable ones stand for themselves, others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


BYTE_CHARACTERS = _byte_characters()


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, to send to the executors; default: the 50k byte-level BPE in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def split_words(text: str) -> list[str]:
    """Cut a text before each space or line end that does not follow other white space; nothing is lost."""
    if _MARK in text or _LONG_SPACE.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", _MARK + " ").replace("\n", _MARK + "\n").split(_MARK)


class KnownWords:
    """Numbers different words in turn and forgets the rarer ones when there are too many."""

    class _Numbers(dict):
        def __missing__(self, word: str) -> int:
            self[word] = number = len(self)
            return number

    def __init__(self, max_words: int = MAX_WORDS) -> None:
        self.max_words = max_words
        self._numbers = self._Numbers()
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._numbers)

    def number(self, words: list[str]) -> tuple[np.ndarray, list[str]]:
        """The number of each word, and the words that are new, which have the highest numbers."""
        known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        uses = np.bincount(numbers, minlength=len(self._numbers))
        uses[:known] += self._uses
        self._uses = uses
        return numbers, list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1]

    def forget(self) -> np.ndarray | None:
        """If there are too many words, keep the more frequent half at most; return the old numbers of those kept."""
        if len(self._numbers) <= self.max_words:
            return None
        keep = np.flatnonzero(self._uses > max(1, np.median(self._uses)))
        words = list(self._numbers)
        self._numbers = self._Numbers((words[old], new) for new, old in enumerate(keep.tolist()))
        self._uses = self._uses[keep] // 2
        return keep


class RaggedIds:
    """One run of ids for each word, in one long array."""

    def __init__(self, dtype: type = np.uint32) -> None:
        self._ids = np.zeros(0, dtype)
        self._starts = self.lengths = np.zeros(0, np.int64)

    def append(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))

    def take(self, numbers: np.ndarray) -> np.ndarray:
        """The runs of these words, one after another."""
        lengths = self.lengths[numbers]
        after = np.cumsum(lengths)
        return self._ids[np.repeat(self._starts[numbers] - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)]

    def keep(self, numbers: np.ndarray) -> None:
        ids, lengths = self.take(numbers), self.lengths[numbers]
        self._ids, self._starts, self.lengths = ids, np.cumsum(lengths) - lengths, lengths


class TokenEncoder:
    """Encodes texts; the tokenizer's special tokens count as such in a text unless ``special_as_text``."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._special = [] if special_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._punctuation = {c: self._whole(c).tolist() for c in ("", *".,;:!?")}
        self._words = KnownWords()
        self._ids = RaggedIds()

    def spelling(self, token: int) -> str:
        """The token as the vocabulary writes it, one of ``BYTE_CHARACTERS`` for each byte."""
        return self._tokenizer.id_to_token(token)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each has. Each is a result of ``split_words``."""
        ids, lengths, model = [], [], self._tokenizer.model
        latin = [_LATIN_WORD.fullmatch(w) for w in words]
        others = [w for w, m in zip(words, latin, strict=True) if not m]
        encoded = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for match in latin:
            if match:  # a space and letters are one unit, which the model takes without further steps
                letters = match[1] if match[1].isascii() else match[1].encode().decode("latin-1").translate(BYTE_CHARACTERS)
                own = [t.id for t in model.tokenize("Ġ" + letters)] + self._punctuation[match[2]]
            else:
                own = next(encoded).ids
            ids += own
            lengths.append(len(own))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids (uint32) of each text with ``END_ID`` appended; null counts as empty."""
        out: list[np.ndarray] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group) if group else out

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        if (kept := self._words.forget()) is not None:
            self._ids.keep(kept)
        words: list[str] = []
        ends, whole = [], {}
        for i, text in enumerate(texts):
            if any(s in text for s in self._special):
                whole[i] = np.append(self._whole(text), np.uint32(END_ID))
            else:
                words += split_words(text)
            ends.append(len(words))
        numbers, new = self._words.number(words)
        if new:
            self._ids.append(*self.encode_words(new))
        ids = self._ids.take(numbers)
        after = np.concatenate(([0], np.cumsum(self._ids.lengths[numbers])))[ends]
        found = np.split(np.insert(ids, after, END_ID), after + np.arange(1, len(texts) + 1))
        for i, own in whole.items():
            found[i] = own
        return found[: len(texts)]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> TokenEncoder:
    """One encoder for all tasks of a Python worker."""
    return TokenEncoder(tokenizer_json)
