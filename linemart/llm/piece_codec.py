"""SentencePiece encoding and decoding by a streaming Viterbi search.

For every position of a text the search keeps the last piece of the best path that ends there. In a
byte-pair model the best path is the one the merges produce: its neighbouring pieces are all stable,
which means that merging their joined text gives the same two pieces again. So each position has one
surviving backpointer, found among the pieces that end there.

Only a window of positions can still be reached by the next pieces. Whenever all paths from that
window run back through one boundary, the ids before it are final and are handed out, so memory is
bounded by the window and not by the text. No piece crosses from a word into the space after it:
every such place is a boundary of that kind, and the ids of short words are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemart.llm.store import text_slices

#: Words and piece pairs remembered within a task; beyond this it starts afresh. With words of
#: REMEMBERED_LENGTH characters at most, they take some 250 MB.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 40
#: The paths to the first characters of a word are remembered too, as many words begin alike.
HEAD = 7
COMMIT_EVERY = 256
_SPACE = "▁"


class PieceCodec(dict):
    """Text to piece ids and back, for a SentencePiece byte-pair model.

    As a dict it maps the words it remembers to their ids, packed as 32-bit integers.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {"normal": 1, "unknown": 2, "control": 3, "byte": 6}
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("needs a byte-pair model that leaves characters and spaces as they are")
        if any(p.type not in kinds.values() for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.ids, self.scores, self.surfaces, self.bytes = {}, {}, [], {}
        for number, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == kinds["normal"]:
                text = piece.piece.replace(_SPACE, " ")
                self.ids[text], self.scores[text], surface = number, piece.score, text.encode()
            elif piece.type == kinds["byte"]:
                surface = bytes([int(piece.piece[3:5], 16)])
                self.bytes[surface[0]] = number
            elif piece.type == kinds["unknown"]:
                self.unknown, surface = number, proto.trainer_spec.unk_surface.encode()
            self.surfaces.append(surface)
        self.packed = {text: np.int32(number).tobytes() for text, number in self.ids.items()}
        self.longest = max(map(len, self.ids))
        crossing = any(" " in text.lstrip(" ") for text in self.ids)
        self.words = re.compile(r".+" if crossing else r" *[^ ]+| +", re.S)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.followers: dict[str, dict[str, bool]] = {}
        self.known_pairs = 0
        self.heads: dict[str, tuple[str, ...]] = {}

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two halves that merging joins last to make ``piece``; None if it makes other pieces."""
        parts = list(piece)
        while len(parts) > 1:
            scored = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scored)
            if best == -np.inf:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            at = scored.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return piece, ""

    def _halves(self, piece: str) -> tuple[str, str] | None:
        if piece not in self.halves:
            self.halves[piece] = self._split(piece)
        return self.halves[piece]

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether no merge ever joins characters on both sides of the boundary of two pieces.

        Merges run from the best score down, and from left to right among equals. Undoing those of
        both pieces from the latest on shows every pair that met at the boundary, and when.
        """
        scores, until, inclusive = self.scores, -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > until or (inclusive and joined == until)):
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or (len(left) > 1 and scores[left] < scores[right]):
                until, inclusive = scores[left], False
                left = self._halves(left)[1]
            else:
                until, inclusive = scores[right], True
                right = self._halves(right)[0]

    def _learn(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may come after the piece ``before`` (empty at a boundary)."""
        if self.known_pairs >= REMEMBERED:
            self.followers.clear()
            self.known_pairs = 0
        self.known_pairs += 1
        fits = self._halves(piece) is not None and (not before or self._stays_apart(before, piece))
        self.followers.setdefault(before, {})[piece] = fits
        return fits

    def search(self, text: str) -> Iterator[list[str]]:
        """The pieces of ``text``, in runs that are final as soon as they are handed out."""
        # last[k] ends at start + k; the first entry is the committed boundary.
        start, last = 0, [*self.heads.get(text[:HEAD], [""])]
        known, followers, longest, unseen = self.ids, self.followers, self.longest, {}
        for end in range(len(last), len(text) + 1):
            for begin in range(end - 1, max(end - longest, start) - 1, -1):
                piece = text[begin:end]
                if piece in known or begin == end - 1:
                    before = last[begin - start]
                    fits = followers.get(before, unseen).get(piece)
                    if fits or (fits is None and self._learn(before, piece)):
                        last.append(piece)
                        break
            if end == HEAD and len(self.heads) < REMEMBERED // 4:
                self.heads[text[:HEAD]] = tuple(last)
            if len(last) > COMMIT_EVERY + self.longest and end % COMMIT_EVERY == 0:
                open_ends = set(range(len(last) - self.longest, len(last)))
                while len(open_ends) > 1:
                    far = max(open_ends)
                    open_ends.remove(far)
                    open_ends.add(far - len(last[far]))
                met = open_ends.pop()
                yield self._path(last, met)
                start, last = start + met, last[met:]
        yield self._path(last, len(last) - 1)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        """The pieces on the way to position ``end``, without the boundary's own piece."""
        out = []
        while end > 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _packed(self, piece: str) -> bytes:
        """A piece's id as bytes; a character without a piece has those of its UTF-8 bytes."""
        if piece in self.packed:
            return self.packed[piece]
        ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array(ids, np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = b"".join(map(self._packed, chain.from_iterable(self.search(word))))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The piece ids of a text; an empty one has none."""
        words = self.words.finditer(self.prefix + text.replace(_SPACE, " ")) if text else ()
        return np.frombuffer(b"".join(map(self.__getitem__, map(re.Match.group, words))), np.int32)

    def forget(self) -> None:
        """Free what was remembered; the process may go on to other work."""
        for remembered in (self, self.followers, self.heads, self.halves):
            remembered.clear()
        self.known_pairs = 0

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(self.prefix)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec for each worker process, so that later tasks need not read the model again."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the text of every row of ``docs`` and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, n_tokens,
    ids, round_trip``: the last tells whether decoding the ids gives the text back. It does unless
    the text holds U+2581, the mark that stands for a space inside pieces. Null counts as empty, and
    an empty text has no ids. ``model_file`` is read here and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        try:
            for batch in text_slices(batches):
                texts = [t or "" for t in batch["text"].to_pylist()]
                ids = [codec.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array([codec.decode(i) == t for i, t in zip(ids, texts)])],
                    names=["doc_id", "n_tokens", "ids", "round_trip"])
        finally:
            codec.forget()

    kept = docs.select("doc_id", F.col("text").cast("string"))
    doc_id = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(encode, f"doc_id {doc_id}, n_tokens long, ids array<int>, round_trip boolean")
