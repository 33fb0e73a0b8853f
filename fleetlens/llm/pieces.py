"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

A text is first normalised: at each place the longest prefix that the model's compiled
character map knows is replaced, anything else is copied, and every normalised byte remembers
where in the source it came from. Byte-pair merges then cut the normalised text into pieces,
and each piece is projected back to its span of source bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Field numbers of the model file: pieces with text, score and type; the trainer's model type; the normaliser's settings.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TRAINER_TYPE, SPACE_AFTER, BYTE_FALLBACK = 3, 24, 35
CHARACTER_MAP, DUMMY_PREFIX, DROP_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
USER_DEFINED, BYTE = 4, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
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
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, message[at : at + size]
            at += size


class CharacterMap:
    """Replacements for prefixes of a text, compiled into a double-array trie.

    The map is the length of the trie, the trie's 32-bit units, and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text`` from ``at`` on."""
        found, node = None, 0
        if not self.units:
            return None
        unit = self.units[0]
        for end in range(at, len(text)):
            # A unit holds the label of its byte, whether a key ends below it, and how far its children are away.
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            node ^= text[end]
            if node >= len(self.units) or (unit := self.units[node]) & 0x800000FF != text[end]:
                break
            if unit & 256:
                value = self.units[node ^ (unit >> 10) << ((unit & 512) >> 6)] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair model file, read in the driver and carried to the tasks."""

    serialized: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read the model at ``path``, a file that only the driver needs."""
        with open(path, "rb") as file:
            return cls(file.read())

    def encoded(self, text: Column) -> Column:
        """Struct (ids, ends) of ``text``: the piece ids, and the source byte at which each piece ends.

        A piece begins where the one before it ends, the first at byte 0. Where a character is
        encoded byte by byte, the last of its pieces covers it. Null and empty texts have no pieces.
        """
        model = self

        @F.arrow_udf("ids array<int>, ends array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(model.serialized)
            for texts in batches:
                found = [encoder.encode(t.as_py() or "") for t in texts]
                bounds = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
                columns = [pa.array(np.concatenate([np.zeros(0, np.int32), *(f[i] for f in found)]), pa.int32()) for i in (0, 1)]
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, c) for c in columns], ["ids", "ends"])

        return encode(text)

    def decoded(self, ids: Column) -> Column:
        """The text of piece ``ids``; null stays null."""
        model = self

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.serialized)
            for rows in batches:
                yield pa.array([processor.decode(r.values.to_pylist()) if r.is_valid else None for r in rows], pa.string())

        return decode(ids)


class Encoder:
    """Encodes texts one at a time with a model file's pieces and character map."""

    def __init__(self, serialized: bytes) -> None:
        lengths, settings = [], {TRAINER: {}, NORMALIZER: {}}
        for number, value in fields(serialized):
            if number in settings:
                settings[number].update(fields(value))
            elif number == PIECE:
                piece = dict(fields(value))
                kind = piece.get(3)
                if kind == USER_DEFINED:
                    raise ValueError("models with pieces defined by the user are not supported")
                lengths.append(1 if kind == BYTE else len(piece[1]))
        trainer, normalizer = settings[TRAINER], settings[NORMALIZER]
        if trainer.get(TRAINER_TYPE) != 2 or not trainer.get(BYTE_FALLBACK) or trainer.get(SPACE_AFTER):
            raise ValueError("only byte-pair models with byte fallback and spaces before words are supported")
        if normalizer.get(DROP_SPACES, 1) or not normalizer.get(ESCAPE_SPACES, 1):
            raise ValueError("only models that keep all spaces are supported")
        self.lengths, self.prefix = np.array(lengths), bool(normalizer.get(DUMMY_PREFIX, 1))
        self.map = CharacterMap(normalizer[CHARACTER_MAP]) if normalizer.get(CHARACTER_MAP) else None
        # A repeated message overrides the fields of the one before: these settings leave a normalised text as it is.
        settings_off = bytes([CHARACTER_MAP << 3 | 2, 0, *chain(*((f << 3, 0) for f in (DUMMY_PREFIX, DROP_SPACES, ESCAPE_SPACES)))])
        self.merger = SentencePieceProcessor(model_proto=serialized + bytes([NORMALIZER << 3 | 2, len(settings_off)]) + settings_off)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its bytes, and its end, the source byte it came from."""
        source = text.encode()
        before = SPACE if self.prefix else ""
        if self.map is None:
            width = np.where(np.frombuffer(source, np.uint8) == 32, 3, 1)
            starts = np.arange(len(source))
            # All bytes of a character come from its first one.
            starts = np.maximum.accumulate(np.where(np.frombuffer(source, np.uint8) & 0xC0 == 0x80, 0, starts))
            out = before + text.replace(" ", SPACE)
            return out, np.concatenate([np.zeros(len(before.encode()), int), np.repeat(starts, width), [len(source)]])
        parts, origins, at = [before.encode()], [0] * len(before.encode()), 0
        while at < len(source):
            size, part = self.map.longest(source, at) or (0, b"")
            if not size:
                size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                part = source[at : at + size]
            parts.append(part.replace(b" ", SPACE.encode()))
            origins += [at] * len(parts[-1])
            at += size
        return b"".join(parts).decode(), np.array([*origins, at])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of ``text`` and the source byte at which each piece ends."""
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        normalised, origins = self.normalise(text)
        ids = np.array(self.merger.encode(normalised), np.int32)
        return ids, origins[np.cumsum(self.lengths[ids])].astype(np.int32)
