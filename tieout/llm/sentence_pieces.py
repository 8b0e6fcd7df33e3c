"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

At each position, the automaton's output links yield every piece that ends there, and each match
relaxes the best path to that position. For unigram models, a path's score is the sum of its piece
scores. BPE scores are merge ranks, so maximizing their sum would not reproduce the segmentation
used in training. Instead, a transition scores 0 if BPE merging reproduces the piece and its
predecessor, and negative infinity otherwise. Exactly one path remains: the model's segmentation.
"""

import math
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tieout.llm.batches import Columns, map_slices
from tieout.llm.documents import sanitize_text
from tieout.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)
from tieout.sources.paths import Location, SharedPath

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_LENGTH = 48
UNKNOWN_SURFACE = " ⁇ "
# Patterns that split text into independently encoded pre-tokens: around runs of Latin letters,
# before spaces, at line ends, or not at all. The first that splits no vocabulary piece is used.
_PRETOKENIZE_PATTERNS = (
    r" *[A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ]+| *[^ \nA-Za-zÀ-ÖØ-öø-ɏḀ-ỿ]+|\n| +",
    r" *[^ \n]+|\n| +",
    r"[^\n]+|\n",
    r"(?s).+",
)


def read_model(spark: SparkSession, path: Location | None = None) -> bytes:
    """Read a model from any file system, defaulting to DEFAULT_MODEL in the local TOKENIZER_DIR."""
    path = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return SharedPath(spark, path).read_bytes()


def encode(
    docs: DataFrame,
    model: bytes,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, returning the `keep` columns, `ids` and `n_tokens`.

    With `verify`, the ids are decoded and `round_trip` reports whether the result equals the input.
    Every text round-trips if the model has byte fallback and does not normalize text. To guarantee
    this, a literal U+2581 is encoded as bytes rather than treated as a space.

    Null or empty text produces no ids. Rows are encoded independently without a shuffle, so
    duplicates and null ids need no special handling. Ties between paths go to the longer last
    piece. Empty input returns an empty DataFrame.
    """
    texts_df = docs.select(*keep, sanitize_text().alias("_text"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    token_ddl = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(broadcast_model.value)
        texts = batch.columns[-1].to_pylist()
        ids = codec.encode(texts)
        columns = [*batch.columns[:-1], ids, ids.value_lengths().cast(pa.int64())]
        if verify:
            columns.append(
                [text == decoded for text, decoded in zip(texts, codec.decode(ids))]
            )
        return columns

    return map_slices(
        texts_df,
        encode_batch,
        StructType([*texts_df.schema[:-1], *StructType.fromDDL(token_ddl)]),
    )


def decode(
    tokens: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids`, returning the `keep` columns and `text`.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """
    ids_df = tokens.select(
        *keep, F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("_ids")
    )
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], _get_codec(broadcast_model.value).decode(
            batch.columns[-1]
        )

    return map_slices(ids_df, decode_batch, ids_df.schema[:-1].add("text", "string"))


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        vocab = list(enumerate(model.pieces))
        self._ids = {piece.text: id_ for id_, piece in vocab if piece.kind == NORMAL}
        self._scores = {
            text: model.pieces[id_].score for text, id_ in self._ids.items()
        }
        self._byte_ids = {
            int(p.text[1:-1], 16): id_ for id_, p in vocab if p.kind == BYTE
        }
        self._unknown_id = next(id_ for id_, piece in vocab if piece.kind == UNKNOWN)
        self._unknown_score = min(self._scores.values()) - 10
        self._surfaces = self._surface_table()
        self._rewriter = model.rewrites_text and SentencePieceProcessor(
            model_proto=content
        )
        patterns = map(re.compile, _PRETOKENIZE_PATTERNS)
        self._units = next(
            pattern for pattern in patterns if all(map(pattern.fullmatch, self._ids))
        )
        self._automaton = ahocorasick.Automaton()
        for text in self._ids:
            self._automaton.add_word(text, text)
        self._automaton.make_automaton()
        self._unit_ids = _BoundedCache(self._encode_unit)
        self._stay_apart = _BoundedCache(self._merging_stops_at)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        pretokenized = (self._units.findall(self._normalized(text)) for text in texts)
        packed = [
            b"".join(map(self._unit_ids.__getitem__, pretokens))
            for pretokens in pretokenized
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        if not self._byte_ids:
            offsets, ids = self._with_unknown_runs_joined(offsets, ids)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        prefix = " " if self._model.adds_leading_space else ""
        return [
            text.decode(errors="replace").removeprefix(prefix)
            for text in raw_texts.to_pylist()
        ]

    def _normalized(self, text: str) -> str:
        if self._rewriter:
            return self._rewriter.normalize(text).replace(SPACE_MARKER, " ")
        return " " + text if text and self._model.adds_leading_space else text

    def _encode_unit(self, pretoken: str) -> bytes:
        """Encode a pre-token by backtracking along the best path.

        A character where no piece ends falls back to byte ids or the unknown id.
        """
        last_pieces = (
            self._merge_path(pretoken)
            if self._model.by_merges
            else self._likeliest_path(pretoken)
        )
        ids, end = array("i"), len(pretoken) - 1
        while end >= 0:
            piece = last_pieces[end]
            if piece:
                ids.append(self._ids[piece])
                end -= len(piece)
            else:
                char_bytes = reversed(pretoken[end].encode())
                ids.extend(
                    self._byte_ids.get(byte, self._unknown_id) for byte in char_bytes
                )
                end -= 1
        ids.reverse()
        return ids.tobytes()

    def _likeliest_path(self, pretoken: str) -> list[str | None]:
        """Return the last piece of the highest-scoring unigram path to each position."""
        last_pieces = [None] * len(pretoken)
        best_scores = [0.0]
        for end, piece in self._automaton.iter(pretoken):
            while len(best_scores) <= end + 1:
                in_vocab = pretoken[len(best_scores) - 1] in self._ids
                best_scores.append(
                    -math.inf if in_vocab else best_scores[-1] + self._unknown_score
                )
            score = best_scores[end + 1 - len(piece)] + self._scores[piece]
            if score > best_scores[end + 1] or (
                score == best_scores[end + 1] and last_pieces[end] is None
            ):
                best_scores[end + 1], last_pieces[end] = score, piece
        return last_pieces

    def _merge_path(self, pretoken: str) -> list[str | None]:
        """Return the last piece of the unique valid BPE path to each position."""
        # The extra trailing element is a sentinel for position -1, where no piece ends.
        last_pieces = [None] * (len(pretoken) + 1)
        is_valid_pair = self._stay_apart
        for end, piece in self._automaton.iter(pretoken):
            if last_pieces[end] is None:
                prev_piece = last_pieces[end - len(piece)]
                if is_valid_pair[prev_piece, piece]:
                    last_pieces[end] = piece
        return last_pieces

    def _merging_stops_at(self, pair: tuple[str | None, str]) -> bool:
        """Check whether running BPE on the pair's characters reproduces the same pieces.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        expected = [piece for piece in pair if piece]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            idx = merge_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == expected

    def _with_unknown_runs_joined(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> Columns:
        is_unknown = np.append(ids == self._unknown_id, False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return (np.cumsum(keep_mask) - 1)[offsets], ids[keep_mask[:-1]]

    def _surface_table(self) -> pa.BinaryArray:
        overrides = {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
        surfaces = [
            overrides.get(piece.kind, piece.text).encode()
            for piece in self._model.pieces
        ]
        for byte, id_ in self._byte_ids.items():
            surfaces[id_] = bytes([byte])
        return pa.array(surfaces, pa.binary())


class _BoundedCache(dict):
    """Memoization cache for short keys that evicts the newest half of its entries when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        result = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                # Keep the oldest entries, since frequent keys tend to be inserted early.
                for _ in range(MAX_CACHE_ENTRIES // 2):
                    self.popitem()
            self[key] = result
        return result


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return one codec per Python worker so that its caches are reused across tasks."""
    return PieceCodec(content)
