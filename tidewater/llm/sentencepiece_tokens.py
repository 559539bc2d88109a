"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message.  Its pieces, scores, normaliser and flags
are read here and rebuilt as a tokenizer: the character map, white-space rules
and the ``▁`` word marker; unigram scores, or merges in the order of their
scores; byte fallback for characters without a piece.  The rebuilt tokenizer
encodes batches on several threads.  Before use it is compared with the
SentencePiece library itself.

A unigram model may have several best splits of a text.  SentencePiece then
decides by rounding errors of its 32-bit sums, so such texts can be split
otherwise here, with the same score.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tidewater.llm.storage import free_name
from tidewater.llm.word_tokens import WordMemory, text_slices
from tidewater.session import ship_package

MARKER = "▁"
THREADS = 2
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SLICE_BYTES = 1 << 20
COMPARED_AT_ONCE = 500

#: A word with the spaces before it.
WORD = re.compile(" +[^ ]*|[^ ]+")

#: The x of a byte piece's name written out in a text, and what stands for it while encoding.
BYTE_NAME_X, STAND_IN = "(?<=<0)x(?=[0-9A-F]{2}>)", "\U0010FFFD"

#: Texts that reach every part of the rebuilt tokenizer.
PROBES = (
    "", " ", "Hello, world!", "  two  spaces  and a tab\tand\nlines\r\n", "naïve café, Straße, ñandú", "ﬁ Ａ １ ① ½",
    "汉字とかな 한국어", "emoji 🙂👩‍👩‍👧 and ​   \u0000 \x7f", "▁ marker ▁▁ in text", "<s> </s> <unk> <0x41>",
    "é decomposed", "x" * 500, "a" + " " * 40 + "b", "1234567890 3.14 1,000", "﻿word next",
)


def wire_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protobuf message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, message[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def read_model(content: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file."""
    model = PieceModel()
    for number, value in wire_fields(content):
        if number == 1:
            own = dict(wire_fields(value))
            model.pieces.append((own.get(1, b"").decode(), struct.unpack("<f", own.get(2, bytes(4)))[0],
                                 own.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(wire_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(wire_fields(value))
            model.character_map = rules.get(2, b"")
            model.dummy_prefix, model.single_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def merges_by_score(model: PieceModel) -> list[tuple[str, str]]:
    """Every split of a piece into two pieces, best-scored piece first."""
    number = {piece: k for k, (piece, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    merges = []
    for k, (piece, score, kind) in enumerate(model.pieces):
        if kind == NORMAL:
            halves = [(piece[:n], piece[n:]) for n in range(1, len(piece))]
            merges += [(-score, k, number[a], number[b], a, b) for a, b in halves if a in number and b in number]
    return [(a, b) for *_, a, b in sorted(merges)]


def crosses_words(model: PieceModel) -> bool:
    """Whether some piece goes on past the end of a word."""
    return any(MARKER in piece.lstrip(MARKER) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


def unigram_pieces(model: PieceModel) -> tuple[list[tuple[str, float]], list[int]]:
    """Vocabulary in which only pieces of text match a text, and the model's id for each entry.

    Control pieces get a space, which no normalised text holds.  Byte pieces must
    keep their names, so names written out in a text have ``STAND_IN`` for their x,
    and pieces that can cover it have a second entry with it.
    """
    entries = [(p if kind in (NORMAL, USER_DEFINED, BYTE) else f" {p}", score) for p, score, kind in model.pieces]
    ids = list(range(len(entries)))
    for k, (piece, score, kind) in enumerate(model.pieces if model.byte_fallback else ()):
        for at in (m.start() for m in re.finditer("x", piece) if kind == NORMAL):
            before, after = piece[:at], piece[at + 1:]
            if (before in ("", "0") or before.endswith("<0")) and re.fullmatch("[0-9A-F]{0,2}|[0-9A-F]{2}>.*", after):
                entries.append((before + STAND_IN + after, score))
                ids.append(k)
    return entries, ids


def build_tokenizer(content: bytes, dummy_prefix: bool | None = None) -> Tokenizer:
    """The tokenizer that a model file describes; ``dummy_prefix`` overrides the model's flag."""
    model = read_model(content)
    if dummy_prefix is not None:
        model.dummy_prefix = dummy_prefix
    unknown = next(k for k, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram(unigram_pieces(model)[0], unknown, model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE({p: k for k, (p, _, _) in enumerate(model.pieces)}, merges_by_score(model),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if model.dummy_prefix else []
    if model.kind == UNIGRAM and model.byte_fallback:
        steps.append(normalizers.Replace(Regex(BYTE_NAME_X), STAND_IN))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if not crosses_words(model):
        words = Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(words, "isolated")
    tokenizer.add_tokens([AddedToken(p, normalized=True) for p, _, kind in model.pieces if kind == USER_DEFINED])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


class PieceEncoder:
    """Encodes whole texts, and each distinct word only once where the model allows it.

    That needs a BPE model without a character map or white-space rules, and without
    pieces that go on past a word.  With ``compare``, SentencePiece must give every
    new word, or else every text, the same ids; where it picks another of several
    best splits, its ids are taken.
    """

    def __init__(self, content: bytes, compare: bool = False) -> None:
        self.original = SentencePieceProcessor(model_proto=content) if compare else None
        model = read_model(content)
        self.prefix = " " if model.dummy_prefix else ""
        self.by_word = model.kind == BPE and not (model.character_map or model.single_spaces or crosses_words(model))
        self.tokenizer = build_tokenizer(content, dummy_prefix=False if self.by_word else None)
        self.model_ids, self.scores = None, None
        if model.kind == UNIGRAM:
            self.model_ids = np.array(unigram_pieces(model)[1], dtype=np.int32)
            self.scores = np.array([score for _, score, _ in model.pieces])
        self.memory = WordMemory(self.tokenizer, after="", joinable=r" [^|]*[^| ]", size=300_000)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            out = [np.array(e.ids, dtype=np.int32)
                   for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            if self.model_ids is not None:
                out = [self.model_ids[ids] for ids in out]
            if self.original:
                out = [np.array(self.checked(self.original, text, ids.tolist()), dtype=np.int32)
                       for text, ids in zip(texts, out, strict=True)]
            return out
        split = [WORD.findall((self.prefix + text).replace(MARKER, " ")) if text else [] for text in texts]
        words = list(set().union(*split))
        new = [w for w in words if w not in self.memory.young and w not in self.memory.old] if self.original else []
        known = self.memory.ids(words)
        self._compare_words(new, known)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4") for words in split]

    def checked(self, original: SentencePieceProcessor, text: str, ids: list[int]) -> list[int]:
        """SentencePiece's ids of ``text``; ValueError if ``ids`` differ and aren't as good a split."""
        own = original.encode(text)
        if own != ids:
            scores = (0.0, np.inf) if self.scores is None else (self.scores[own].sum(), self.scores[ids].sum())
            changed = 1 + (Counter(own) - Counter(ids)).total()
            if abs(scores[0] - scores[1]) > changed * np.finfo(np.float32).eps * abs(scores[0]):
                raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {text[:80]!r}")
        return own

    def _compare_words(self, words: list[str], known: dict[str, bytes]) -> None:
        """Compare words in texts of many; spaces alone would join the next word, so they end a text."""
        full, blank = [w for w in words if w.strip(" ")], [w for w in words if not w.strip(" ")]
        many = COMPARED_AT_ONCE if self.prefix else 1
        for at in range(0, len(full), many):
            part = full[at:at + many]
            self.checked(self.original, "".join(part)[len(self.prefix):], np.frombuffer(b"".join(map(known.__getitem__, part)), "<i4").tolist())
        for word in blank:
            first = self.tokenizer.encode(f"{self.prefix}x", add_special_tokens=False).ids
            self.checked(self.original, f"x{word}", first + np.frombuffer(known[word], "<i4").tolist())


@lru_cache(maxsize=1)
def piece_encoder(content: bytes, compare: bool = False) -> PieceEncoder:
    """One encoder for all tasks of a worker process, on ``THREADS`` threads."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    return PieceEncoder(content, compare)


def verify_parity(encoder: PieceEncoder, content: bytes, texts: Iterable[str]) -> None:
    """Raise ValueError at the first text on which the encoder and SentencePiece differ."""
    original = SentencePieceProcessor(model_proto=content)
    for text in texts:
        encoder.checked(original, text, encoder.encode([text])[0].tolist())


def encode_pieces(docs: DataFrame, content: bytes, text: str = "text", token_ids: str = "token_ids",
                  compare: bool = False) -> DataFrame:
    """``docs`` with the token ids of each whole text; null and empty texts have none.

    ``content`` is the model file's bytes.  The rebuilt tokenizer must agree with
    SentencePiece on ``PROBES``; with ``compare`` it must on every word of every text.
    Columns named like the new one are replaced.
    """
    verify_parity(PieceEncoder(content), content, PROBES)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = piece_encoder(shared.value, compare)
        for series in batches:
            out = []
            for texts in text_slices(pa.array(series, pa.string(), from_pandas=True), SLICE_BYTES):
                out += encoder.encode([t or "" for t in texts.to_pylist()])
            yield pd.Series(out, dtype=object)

    return docs.withColumn(token_ids, encode(F.col(text)))


class PieceDecoder:
    """Puts texts together from the bytes of their pieces; where those are no valid text, the tokenizer decodes."""

    def __init__(self, content: bytes) -> None:
        model = read_model(content)
        self.tokenizer, self.prefix = build_tokenizer(content), b" " if model.dummy_prefix else b""
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARKER, " ").encode() for p, _, kind in model.pieces]

    def decode(self, ids: np.ndarray) -> str:
        try:
            return b"".join(map(self.bytes.__getitem__, ids.tolist())).removeprefix(self.prefix).decode()
        except UnicodeDecodeError:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def piece_decoder(content: bytes) -> PieceDecoder:
    """One decoder for all tasks of a worker process."""
    return PieceDecoder(content)


def round_trips(docs: DataFrame, content: bytes, text: str = "text", token_ids: str = "token_ids",
                round_trip: str = "round_trip") -> DataFrame:
    """``docs`` with the token ids of each text, as :func:`encode_pieces` gives them, and whether they decode to the text.

    Every new word is compared with SentencePiece.  One pass encodes and decodes.
    """
    verify_parity(PieceEncoder(content), content, PROBES)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("struct<ids: array<int>, same: boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = piece_encoder(shared.value, True), piece_decoder(shared.value)
        for column in batches:
            ids, sizes, same = [np.zeros(0, np.int32)], [0], []
            for part in text_slices(column, SLICE_BYTES):
                texts = [t or "" for t in part.to_pylist()]
                own = encoder.encode(texts)
                same += [decoder.decode(i) == t for i, t in zip(own, texts, strict=True)]
                sizes += map(len, own)
                ids.append(np.concatenate(own))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=["ids", "same"])

    held = free_name(docs, "coded")
    coded = docs.withColumn(held, both(F.col(text)))
    return coded.withColumns({token_ids: F.col(held)["ids"], round_trip: F.col(held)["same"]}).drop(held)


def decode_pieces(tokens: DataFrame, content: bytes, token_ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text that each array of ids stands for; null and empty arrays give an empty text."""
    ship_package(tokens.sparkSession)
    shared = tokens.sparkSession.sparkContext.broadcast(content)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = piece_decoder(shared.value)
        for series in batches:
            yield pd.Series(["" if ids is None else decoder.decode(ids) for ids in series], dtype=object)

    return tokens.withColumn(text, decode(F.col(token_ids)))
