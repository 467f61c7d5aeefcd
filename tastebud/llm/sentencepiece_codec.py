"""SentencePiece encoding and decoding by a Viterbi search over shared prefixes.

Texts are cut into marked words.  The distinct words of a batch, sorted, are the
depth-first order of a trie: each word continues from the scores of the prefix
that it shares with the word before it, so a prefix is searched once.

A state of the search is the best way to end a prefix.  For a unigram model that
is the piece with the highest total score.  For a byte-pair model it is the one
piece that byte-pair merging leaves at the prefix's end; a piece can follow
another only if merging their joined text gives back the two, and exactly one
chain of pieces satisfies this for every prefix.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.text_arrays import slices
from tastebud.session import table_path

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Encoded words, and checked pairs and steps of the search, that a Python worker
# remembers before it starts anew.
REMEMBERED_WORDS = 50_000
REMEMBERED = 150_000
# Bytes of text encoded at once: its words are Python strings, many times as large.
ENCODED_BYTES = 512 << 10
NEVER = float("-inf")
_END_MARKS = ".,;:!?*&$%#|)\"'"
_MARKED = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")


@dataclass
class PieceModel:
    """Pieces of a SentencePiece model and the search over them."""
    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]  # ids of the 256 byte pieces, or none
    unknown: int
    normal: list[int]
    merges: bool  # a byte-pair model
    _pairs: dict = field(default_factory=dict, repr=False)
    _memory: dict = field(default_factory=dict, repr=False)  # ids of encoded words
    _older: dict = field(default_factory=dict, repr=False)
    _steps: dict = field(default_factory=dict, repr=False)
    _spines: dict = field(default_factory=dict, repr=False)  # at most one entry for each piece and unknown character

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.  Models that rewrite texts before encoding are
        refused, as their texts can't be restored."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path}: only models that keep texts as they are can be used")
        if any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in model.pieces):
            raise ValueError(f"{path}: only models whose pieces end with a word or line can be used")
        kinds = proto.ModelProto.SentencePiece
        of = lambda kind: [i for i, p in enumerate(model.pieces) if p.type == kind]
        return cls([p.piece for p in model.pieces], [p.score for p in model.pieces], of(kinds.BYTE),
                   model.trainer_spec.unk_id, of(kinds.NORMAL), model.trainer_spec.model_type == proto.TrainerSpec.BPE)

    def __getstate__(self) -> dict:
        """What was worked out stays behind; a Python worker builds its own."""
        return {k: {} if k[0] == "_" else v for k, v in self.__dict__.items() if k in self.__dataclass_fields__}

    @cached_property
    def ids(self) -> dict[str, int]:
        return {self.pieces[i]: i for i in self.normal}

    @cached_property
    def prefixes(self) -> set[str]:
        """All beginnings of pieces."""
        return {p[:i] for p in self.ids for i in range(1, len(p) + 1)}

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores[i] for i in self.normal) - 10.0

    def _step(self, read: str) -> tuple[str, list[tuple[int, str, float]]]:
        """After the last state and one more character: the longest end that may
        begin a piece, which is the next state, and all pieces that end here,
        longest first, each with its length and score."""
        state = read
        while state and state not in self.prefixes:
            state = state[1:]
        ends = [state[i:] for i in range(len(state)) if state[i:] in self.ids]
        found = [(len(p), p, self.scores[self.ids[p]]) for p in ends]
        if read[-1] not in self.ids:
            found.append((1, read[-1], self.unknown_score))
        if len(self._steps) >= REMEMBERED:
            self._steps.clear()
        self._steps[read] = state, found
        return state, found

    def _merge(self, text: str, trace: list | None = None) -> list[str]:
        """Byte-pair merging by its definition: best score first, then leftmost.
        ``trace`` gets the score and both parts of each merge."""
        parts, ids, scores = list(text), self.ids, self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or scores[piece] > best):
                    best, at = scores[piece], i
            if best is None:
                break
            if trace is not None:
                trace.append((best, at, at + 2 == len(parts), parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """The parts that stand at the left and at the right edge of a piece as
        it is merged, each with the score of the merge that ends it.  None if
        some merge scores higher than one before it."""
        known = self._spines.get(piece, 0)
        if known != 0:
            return known
        trace: list = []
        self._merge(piece, trace)
        known = None
        if all(x[0] >= y[0] for x, y in zip(trace, trace[1:])):
            left = [(x[3], x[0]) for x in trace if x[1] == 0]
            right = [(x[4], x[0]) for x in trace if x[2]]
            known = left + [(piece, NEVER)], right + [(piece, NEVER)]
        self._spines[piece] = known
        return known

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives back the two: no
        merge across their border comes before those inside them."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[left, right] = self._parted(left, right)
        return known

    def _parted(self, left: str, right: str) -> bool:
        a, b = self._edges(left), self._edges(right)
        if a is None or b is None:
            return self._merge(left + right) == [left, right]
        ends, starts, ids, scores = a[1], b[0], self.ids, self.scores
        i = j = 0
        while True:
            (end, ends_at), (start, starts_at) = ends[i], starts[j]
            across = ids.get(end + start)
            if across is not None and scores[across] > ends_at and scores[across] >= starts_at:
                return False
            if ends_at == starts_at == NEVER:
                return True
            if ends_at >= starts_at:
                i += 1
            else:
                j += 1

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each marked word; sorted words share the most work."""
        ids, steps, pairs, merges = self.ids, self._steps, self._pairs, self.merges
        before = ""
        # For each prefix of the word: the piece at its end, the score of its best
        # way, and the state of the search for pieces.
        last, total, states = [""], [0.0], [""]
        for word in words:
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], total[shared + 1:], states[shared + 1:]
            state = states[-1]
            for end in range(shared, len(word)):
                read = state + word[end]
                state, found = steps.get(read) or self._step(read)
                best, chosen = NEVER, ""
                for length, piece, score in found:
                    start = end + 1 - length
                    score += total[start]
                    if merges:
                        left = last[start]
                        follows = pairs.get((left, piece)) if start else True
                        if follows is None:
                            follows = self._follows(left, piece)
                        if follows:
                            best, chosen = score, piece
                            break
                    elif score > best:
                        best, chosen = score, piece
                last.append(chosen)
                total.append(best)
                states.append(state)
            out: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                i = ids.get(piece)
                if i is not None:
                    out.append(i)
                elif self.byte_ids:
                    out += [self.byte_ids[b] for b in reversed(piece.encode())]
                else:
                    out.append(self.unknown)
                end -= len(piece)
            out.reverse()
            yield out
            before = word

    def cut(self, text: str | None) -> list[str]:
        """Words of a text.  Each stands for itself with a mark before it, or, if
        it begins with a line feed, for itself."""
        if not text:
            return []
        spaced = text.replace("\n", " \n")
        if "  " in spaced or SPACE in text or text[0] in " \n" or text[-1] == " ":
            marked = _MARKED.findall(SPACE + text.replace(" ", SPACE))
            return [w if w[0] == "\n" else w[1:] for w in marked]
        return spaced.split(" ")

    @cached_property
    def neighbours(self) -> set[str]:
        """All pairs of characters that stand side by side in a piece."""
        return {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}

    def _remember(self, new: set[str], memory: dict[str, bytes]) -> None:
        """Encode words and keep their ids.  Marks at the end of a word, such as a
        comma, are encoded apart if no piece spans the border."""
        parts = {}
        for word in new:
            stem = word.rstrip(_END_MARKS)
            if stem and len(stem) < len(word) and word[len(stem) - 1:len(stem) + 1] not in self.neighbours:
                parts[word] = stem, word[len(stem):]
        words = sorted((new - parts.keys()).union(stem for stem, _ in parts.values()).difference(memory))
        for word, ids in zip(words, self.encode_words([w if w[:1] == "\n" else SPACE + w for w in words])):
            memory[word] = array("i", ids).tobytes()
        marks = sorted({end for _, end in parts.values()})
        ends = {end: array("i", ids).tobytes() for end, ids in zip(marks, self.encode_words(marks))}
        for word, (stem, end) in parts.items():
            memory[word] = memory[stem] + ends[end]

    def forget(self) -> None:
        """Drop all that was worked out: a Python worker outlives its tasks."""
        self.__dict__.update({name: {} for name in self.__dict__ if name[0] == "_"})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts; an empty or null text has none."""
        gc.disable()  # many small lists and no cycles: collections would take a quarter of the time
        try:
            cut = [self.cut(t) for t in texts.to_pylist()]
            if len(self._memory) > REMEMBERED_WORDS:  # words that are still in use come back from the older ones
                self._memory, self._older = {}, self._memory
            memory, older = self._memory, self._older
            new = set().union(*cut).difference(memory)
            memory.update((word, older[word]) for word in new & older.keys())
            self._remember(new.difference(memory), memory)
            joined = [b"".join(map(memory.__getitem__, words)) for words in cut]
        finally:
            gc.enable()
        ends = np.cumsum([0] + [len(x) // 4 for x in joined])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(joined), np.int32)))

    @cached_property
    def surfaces(self) -> list[bytes]:
        """Bytes that each id stands for; control pieces stand for none."""
        out = [b""] * len(self.pieces)
        for i in self.normal:
            out[i] = self.pieces[i].replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            out[i] = bytes([value])
        out[self.unknown] = " ⁇ ".encode()
        return out

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Texts of lists of ids, without the blank that encoding puts first."""
        surfaces, ids = self.surfaces, np.asarray(tokens.flatten()).tolist()
        ends = np.cumsum(np.append(0, np.asarray(tokens.value_lengths().fill_null(0)))).tolist()
        texts = [b"".join(map(surfaces.__getitem__, ids[a:b])) for a, b in zip(ends, ends[1:])]
        return pa.array([t[t[:1] == b" ":].decode(errors="replace") for t in texts], pa.string())


def encoded_batches(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``text`` as ``doc_id`` and ``token_ids``."""
    for whole in batches:
        for batch in slices(whole, size=ENCODED_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), model.value.encode(batch.column("text"))], ["doc_id", "token_ids"])
    model.value.forget()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, token_ids)`` of every document's whole text.

    The ids are those of the SentencePiece library.  An empty or null text has
    no ids.  Other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))  # the size of its vocabulary
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encoded_batches(model, batches), "doc_id bigint, token_ids array<int>")


def decode_documents(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` (``doc_id``, ``token_ids``) with the ``text`` they stand for.

    The text is the encoded one, but for the block character that marks blanks,
    which comes back as a blank.  Null ids give an empty text."""
    model = tokens.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*batch.columns, model.value.decode(batch.column("token_ids"))],
                                                 ["doc_id", "token_ids", "text"])
    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids array<int>, text string")


def default_model() -> str:
    """Path of the model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` encoded, and decoded again: ``(doc_id, n_tokens,
    token_ids, text)``."""
    path = default_model()
    tokens = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return decode_documents(tokens, path).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")
