"""Token ids of whole texts, with each distinct word encoded once per batch and remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer


ENCODED_AT_ONCE = 1000
REMEMBERED_WORDS = 600_000
MARKS = ".,;:!?#$%&*)]}"
#: In hardly any vocabulary; it still has pieces where unknown letters are spelt in bytes.
RARE_LETTER = "\U0002A6D6"


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most_bytes`` of text; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield texts.slice(at, end - at)
        at = end


def word_list(words: pa.Array) -> list[str]:
    """The words as Python strings; none may hold a space, as all are read from one joined text."""
    if not len(words):
        return []
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(whole, " ")[0].as_py().split(" ")


class WordMemory:
    """Ids of words as bytes, each encoded on first sight; frequent words stay remembered.

    Two generations of at most ``size`` words are held.  When the newer one is
    full, words that were not used since the last change of generation go.

    New words are encoded many at a time.  Words of letters only are told apart by
    the pieces that end a word, if the vocabulary has such pieces; others are
    joined by a bar and told apart by its id.  Words that hold a bar, or don't
    start and end as ``joinable`` asks, are encoded one by one.

    A word with punctuation marks behind it has the ids of the bare word and of the
    marks, if the tokenizer keeps its last letter and the first mark apart.
    """

    def __init__(self, tokenizer: Tokenizer, before: str = " ", after: str = " ", joinable: str = r"[^|]+",
                 size: int = REMEMBERED_WORDS) -> None:
        self.tokenizer, self.size = tokenizer, size
        self.joint, self.joinable = f"{before}|{after}", re.compile(joinable)
        bar = tokenizer.encode(f"{before}|", add_special_tokens=False).ids
        self.bar = bar[0] if len(bar) == 1 else None
        self.last = last_pieces(tokenizer)
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.splits_marks = self.last is not None and not any(text.rstrip(MARKS).isalpha() for text in added)
        self.apart: dict[str, bool] = {}
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> dict[str, bytes]:
        """A mapping that holds at least the given distinct words, valid until the next call."""
        if len(self.young) > self.size:
            self.young, self.old = {}, self.young
        new = self._unknown(words)
        marked = self._marked(new) if self.splits_marks else {}
        self._learn([w for w in new if w not in marked])
        self._learn(self._unknown({part for parts in marked.values() for part in parts}))
        young = self.young
        young.update([(w, young[bare] + young[marks]) for w, (bare, marks) in marked.items()])
        return young

    def _unknown(self, words: Iterable[str]) -> list[str]:
        """The words in neither generation; those of the older one move to the newer."""
        young, old = self.young, self.old
        unused = [w for w in words if w not in young]
        young.update([(w, old[w]) for w in unused if w in old])
        return [w for w in unused if w not in old]

    def _marked(self, words: list[str]) -> dict[str, tuple[str, str]]:
        """Words of letters with marks behind them, each with its two parts."""
        out, apart = {}, self.apart
        for word in words:
            bare = word.rstrip(MARKS)
            size = len(bare)
            if size < len(word) and bare.isalpha():
                meeting = word[size - 1:size + 1]
                if meeting not in apart:
                    both, letter, mark = (e.ids for e in self._encode([meeting, *meeting]))
                    apart[meeting] = both == letter + mark
                if apart[meeting]:
                    out[word] = bare, word[size:]
        return out

    def _learn(self, new: list[str]) -> None:
        """Encode and remember distinct words."""
        young = self.young
        if self.last is not None:
            letters = [w for w in new if w.isalpha()]
            for part, ids in self._encode_joined(letters, " "):
                ends = np.flatnonzero(self.last[ids]) + 1
                if len(ends) == len(part) and ends[-1] == len(ids):
                    young.update(_pieces(part, ids, [0, *ends[:-1].tolist()], ends.tolist()))
            new = [w for w in new if w not in young]
        if self.bar is not None:
            for part, ids in self._encode_joined([w for w in new if self.joinable.fullmatch(w)], self.joint):
                bars = np.flatnonzero(ids == self.bar)
                if len(bars) == len(part) - 1:
                    young.update(_pieces(part, ids, [0, *(bars + 1).tolist()], [*bars.tolist(), len(ids)]))
            new = [w for w in new if w not in young]
        for at in range(0, len(new), ENCODED_AT_ONCE):
            part = new[at:at + ENCODED_AT_ONCE]
            young.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(part, self._encode(part), strict=True))

    def _encode_joined(self, words: list[str], joint: str) -> Iterator[tuple[list[str], np.ndarray]]:
        for at in range(0, len(words), ENCODED_AT_ONCE):
            part = words[at:at + ENCODED_AT_ONCE]
            yield part, np.array(self._encode([joint.join(part)])[0].ids, dtype="<u4")

    def _encode(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _pieces(words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> Iterator[tuple[str, bytes]]:
    whole = ids.tobytes()
    return zip(words, [whole[4 * i:4 * j] for i, j in zip(starts, ends, strict=True)], strict=True)


def last_pieces(tokenizer: Tokenizer) -> np.ndarray | None:
    """For each id, whether its piece ends a word; None if some words may have no such piece."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    vocabulary = tokenizer.get_vocab()
    last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    last[[n for piece, n in vocabulary.items() if piece.endswith(suffix)]] = True
    rare = tokenizer.encode(RARE_LETTER, add_special_tokens=False).ids
    return last if rare and last[rare[-1]] else None


class WordTokenizer:
    """Encodes texts with a tokenizer that treats white space only as a gap between words.

    For such a vocabulary a text's ids are the ids of its words in order, so a
    word need not be encoded again.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.memory = WordMemory(self.tokenizer, size=remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as uint32, and the number of ids of each text; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = word_list(coded.dictionary)
        ids = list(map(self.memory.ids(distinct).__getitem__, distinct))
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        store = np.frombuffer(b"".join(ids), dtype="<u4")
        uses = coded.indices.to_numpy(zero_copy_only=False)
        used = lengths[uses]
        flat = store[gather_runs((np.cumsum(lengths) - lengths)[uses], used)]
        text_of = np.repeat(np.arange(len(per_text)), per_text)
        return flat, np.bincount(text_of, weights=used, minlength=len(per_text)).astype(np.int64)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, on one thread: Spark gives each task a core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition, remembered)
