"""Encode text to SentencePiece ids with a streaming Viterbi search, and decode ids back to text.

The `sentencepiece` library is only used to load the model file and normalise text. In a unigram
model, a piece's score is its log probability. In a BPE model, scores are merge ranks, so their sum
is meaningless. However, a segmentation is the BPE segmentation if and only if every adjacent pair
of pieces, re-encoded in isolation, yields the same pair (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). A BPE transition therefore scores 0 if this holds and negative infinity
otherwise, so the best path matches the library's ids.
"""

import math
import os
import re
from array import array
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from roadlens.llm import words
from roadlens.llm.viterbi import Memo, StreamingViterbi, TransitionScorer
from roadlens.schemas import Table

DEFAULT_MODEL = "piece_bpe_32k.model"
TOKENS = Table(
    "tokens",
    {
        "doc_id": "bigint",
        "ids": "array<int>",
        "n_tokens": "bigint",
        "round_trip": "boolean",
    },
)

# SentencePiece's space marker, and its penalty for an unknown character in a unigram model.
_SPACE_MARKER = "\u2581"
_UNKNOWN_PENALTY = 10

# Approximate byte budget for an encoder's recent-word cache, and the minimum cost per entry.
_MEMORY, _MEMORY_PER_WORD = 2**23, 150
# Older words are cached in a fixed-size hash table that avoids Python object overhead.
_SLOTS, _SLOT_BYTES = 2**19, 48


class PieceTokenizer:
    """A tokenizer backed by a SentencePiece model file, which must be readable from the driver.

    Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`. User-defined symbols are treated as ordinary
    pieces.
    """

    def __init__(
        self, spark: SparkSession, model_file: str | os.PathLike | None = None
    ) -> None:
        path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._shipped = spark.sparkContext.broadcast({"model": path.read_bytes()})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text without BOS or EOS ids. Empty text gives no ids; null gives null."""
        return self._applied(_Encoder, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to text, or null for null input. Null or out-of-range ids decode as unknown.

        A round trip returns the normalised text, except that SentencePiece treats U+2581 as a
        space. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return self._applied(_Decoder, "string")(ids)

    def tokenize(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `ids`, `n_tokens` and `round_trip` for each row.

        `round_trip` is true if the ids decode back to the original text. Every row is encoded
        independently, including duplicates and rows without an id.
        """
        broadcast = self._shipped
        column_names = list(TOKENS.columns)

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encode = _get_cached_codec(broadcast, _Encoder)
            decode = _get_cached_codec(broadcast, _Decoder)
            for batch in words.split_batches(batches):
                ids = encode(batch["text"])
                n_tokens = ids.value_lengths().fill_null(0).cast(pa.int64())
                round_trip = pc.equal(decode(ids), batch["text"]).fill_null(True)
                yield pa.record_batch(
                    [batch["doc_id"], ids, n_tokens, round_trip], column_names
                )

        texts_df = docs_df.select(col("doc_id").cast("long"), "text")
        return texts_df.mapInArrow(tokenize_batches, TOKENS.ddl)

    def _applied(self, kind: type, return_type: str) -> Callable[..., Column]:
        broadcast = self._shipped
        return arrow_udf(
            lambda batch: _get_cached_codec(broadcast, kind)(batch), return_type
        )


def unigram_transition(scores: Mapping[str, float]) -> TransitionScorer:
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def merge_transition(scores: Mapping[str, float]) -> TransitionScorer:
    def apply_merges(symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            pair_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if max(pair_scores) == -math.inf:
                break
            best = pair_scores.index(max(pair_scores))
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def score_transition(prev: str, piece: str) -> float:
        is_valid_split = apply_merges(list(prev + piece)) == (
            [prev, piece] if prev else [piece]
        )
        return 0.0 if is_valid_split else -math.inf

    return score_transition


def _get_cached_codec(
    broadcast: Broadcast[dict], kind: type
) -> Callable[[pa.Array], pa.Array]:
    """Return the worker's codec, cached in its copy of the broadcast for reuse by later tasks."""
    cache = broadcast.value
    if kind.__name__ not in cache:
        words.release_memory()
        cache[kind.__name__] = kind(SentencePieceProcessor(model_proto=cache["model"]))
    return cache[kind.__name__]


def _build_word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a regex that splits text only at boundaries that no piece can span.

    Every Viterbi path passes through these boundaries, so words can be encoded independently.
    """
    letters, expanded = set(), {"a"}
    while expanded != letters:
        letters = expanded
        expanded = letters.union(*(p for p in pieces if not letters.isdisjoint(p))) - {
            _SPACE_MARKER
        }
    latin = re.escape("".join(letters))
    pattern = re.compile(
        f"{_SPACE_MARKER}*(?:[{latin}]+|[^{_SPACE_MARKER}{latin}]+)|{_SPACE_MARKER}+"
    )
    return pattern if all(map(pattern.fullmatch, pieces)) else re.compile("(?s).+")


class _WordCache:
    """A fixed-size, direct-mapped cache of `search` results, keyed by word.

    Each slot stores the entry length, the word, a separator byte that never occurs in UTF-8, and
    the result. Entries that are too large or were evicted by a collision are recomputed.
    """

    def __init__(self, search: Callable[[str], bytes]) -> None:
        self._search = search
        self._slots = bytearray(_SLOTS * _SLOT_BYTES)

    def __getitem__(self, word: str) -> bytes:
        slots, key = self._slots, word.encode() + b"\xff"
        start = hash(word) % _SLOTS * _SLOT_BYTES + 1
        end = start + slots[start - 1]
        if slots.startswith(key, start, end):
            return bytes(slots[start + len(key) : end])
        result = self._search(word)
        if (size := len(key) + len(result)) < _SLOT_BYTES:
            slots[start - 1], slots[start : start + size] = size, key + result
        return result


class _Encoder:
    def __init__(self, model: SentencePieceProcessor) -> None:
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = {model.id_to_piece(n): model.get_score(n) for n in normal_ids}
        is_bpe = all(score.is_integer() for score in scores.values())
        transition = (merge_transition if is_bpe else unigram_transition)(scores)

        self._model = model
        self._ids = {model.id_to_piece(n): n for n in normal_ids}
        self._split = StreamingViterbi(scores, transition).split
        self._words = _build_word_pattern(scores).findall
        self._of_piece, self._of_word, self._memory = (
            Memo(self._packed_ids),
            Memo(self._recall),
            0,
        )
        self._earlier = _WordCache(self._search)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encode(text.as_py() or "") for text in texts]
        bounds = pa.array(
            words.sizes_to_bounds([len(ids) // 4 for ids in encoded]), pa.int32()
        )
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(bounds, ids, mask=texts.is_null())

    def _encode(self, text: str) -> bytes:
        return b"".join(
            map(self._of_word.__getitem__, self._words(self._model.normalize(text)))
        )

    def _recall(self, word: str) -> bytes:
        self._memory += _MEMORY_PER_WORD + 6 * len(word)
        if self._memory > _MEMORY:
            self._of_word.clear()
            self._memory = 0
        return self._earlier[word]

    def _search(self, word: str) -> bytes:
        return b"".join(map(self._of_piece.__getitem__, self._split(word)))

    def _packed_ids(self, piece: str) -> bytes:
        if piece in self._ids:
            return array("i", [self._ids[piece]]).tobytes()
        byte_ids = [
            self._model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
        ]
        return array(
            "i", byte_ids if self._model.is_byte(byte_ids[0]) else byte_ids[:1]
        ).tobytes()


class _Decoder:
    def __init__(self, model: SentencePieceProcessor) -> None:
        def id_to_bytes(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id)[1:-1], 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()

        self._surfaces = pa.array(map(id_to_bytes, range(len(model))), pa.binary())
        self._unknown = model.unk_id()
        self._added = " " if model.normalize("a").startswith(_SPACE_MARKER) else ""

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        chunks = [
            self._decode(id_lists[rows])
            for rows in words.iter_slices(id_lists.value_lengths())
        ]
        texts = pa.concat_arrays([pa.array([], pa.string()), *chunks])
        return pc.if_else(id_lists.is_null(), None, texts)

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        bounds = words.sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            words.to_list_array(self._surfaces.take(ids), bounds), b""
        )
        texts = (raw.decode(errors="replace") for raw in joined.to_pylist())
        return pa.array([text.removeprefix(self._added) for text in texts], pa.string())
