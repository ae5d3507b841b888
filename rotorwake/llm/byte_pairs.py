"""Byte-level BPE tokenisation with SentencePiece, built from a file of merge ranks.

SentencePiece merges characters, highest score first, so every byte is mapped to one character, every
vocabulary entry becomes a piece whose score is its negated rank, and normalisation is disabled.
The model is serialised directly from the vocabulary, without training. Encoding and decoding
need no shuffle, and the size of the broadcast model depends only on the vocabulary.

Token ids use the training shard format: little-endian unsigned 32-bit integers packed into one binary value.
Letter and digit classes follow Unicode 16 to match tiktoken, although the `regex` package supports later versions.
"""

import base64
import os
import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwake.llm.corpus import select_keyed_texts
from rotorwake.llm.tokens import split_batches

# Splits text into pre-tokens. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Code points that became letters or digits in Unicode 17 and 18.
_NEWER_UNICODE_LETTER_RANGES = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_LETTER_PATTERN = (
    "[" + regex.sub(r"(\w+)\s*", r"\\x{\1}", _NEWER_UNICODE_LETTER_RANGES) + "]"
)

# Byte b maps to U+0100 + b. That range has no whitespace or marker that SentencePiece treats specially.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Enum values from the SentencePiece model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2

# Scores are float32, which represents integers exactly up to this value.
_MAX_RANK = 1 << 24
_BATCH_BYTES = 1 << 20
_CACHE_CHARACTERS = 2 << 20


class Tokenizer(NamedTuple):
    """A serialised SentencePiece model whose piece ids equal the merge ranks, and its pre-tokenisation pattern."""

    model: bytes
    split_pattern: str


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_message(fields: Iterable[tuple[int, int | float | bytes]]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = []
    for field_number, value in fields:
        if isinstance(value, bytes):
            encoded += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            encoded += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            encoded += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(encoded)


def _serialise_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_proto_message([(1, text.encode()), (2, score), (3, piece_type)])


def _bytes_to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def build_tokenizer(
    ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a tokenizer from a vocabulary, which must contain all 256 single bytes. Ranks may have gaps."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs an entry for every byte")
    if (
        len(tokens_by_rank) < len(ranks)
        or min(tokens_by_rank) < 0
        or max(tokens_by_rank) >= _MAX_RANK
    ):
        raise ValueError(
            f"ranks must be distinct and lie between 0 and {_MAX_RANK - 1}"
        )
    pieces = [
        (
            _serialise_piece(
                _bytes_to_characters(tokens_by_rank[rank]), float(-rank), _NORMAL_PIECE
            )
            if tokens_by_rank.get(rank)
            else _serialise_piece(f"<unused {rank}>", 0.0, _CONTROL_PIECE)
        )
        for rank in range(max(tokens_by_rank) + 1)
    ]
    pieces.append(_serialise_piece("<unk>", 0.0, _UNKNOWN_PIECE))
    trainer = _encode_proto_message([(3, _BPE_MODEL), (4, len(pieces))])
    # Fields 3 to 5 disable the dummy prefix, whitespace trimming and whitespace escaping.
    normaliser = _encode_proto_message(
        [(1, b"identity"), (3, False), (4, False), (5, False)]
    )
    return Tokenizer(
        _encode_proto_message(
            [*((1, piece) for piece in pieces), (2, trainer), (3, normaliser)]
        ),
        split_pattern,
    )


def load_tokenizer(
    path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a tokenizer from a local file of `base64 rank` lines, by default the multilingual one in `$TOKENIZER_DIR`."""
    ranks_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    )
    lines = [line.split(b" ") for line in ranks_file.read_bytes().splitlines() if line]
    return build_tokenizer(
        {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines},
        split_pattern,
    )


class _Codec:
    """Per-task encoder and decoder. Keeps a bounded cache of recent pre-tokens, since most recur."""

    def __init__(self, model: bytes, split_pattern: str):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(split_pattern)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._ids = {piece: i for i, piece in enumerate(pieces) if not piece.isascii()}
        entries = [
            (
                p.translate(_CHARACTER_TO_BYTE).encode("latin-1")
                if p in self._ids
                else None
            )
            for p in pieces
        ]
        self._entries = pa.array(entries, pa.binary())
        self._cache: dict[str, bytes] = {}
        self._cached_characters = 0

    def _learn(self, pre_tokens: set[str]) -> None:
        if self._cached_characters > _CACHE_CHARACTERS:
            self._cache, self._cached_characters = {}, 0
        uncached = [
            pre_token for pre_token in pre_tokens if pre_token not in self._cache
        ]
        mapped = [_bytes_to_characters(pre_token.encode()) for pre_token in uncached]
        for pre_token, characters, merged_ids in zip(
            uncached, mapped, self._processor.encode(mapped, num_threads=1)
        ):
            # A pre-token in the vocabulary encodes as one token, even if no merge sequence produces it.
            ids = [self._ids[characters]] if characters in self._ids else merged_ids
            self._cache[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        self._cached_characters += sum(map(len, mapped))

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield each text's pre-tokens, masking letters and digits newer than Unicode 16 with a symbol during matching."""
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_LETTER_PATTERN, "\N{REPLACEMENT CHARACTER}"
        )
        for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if masked == text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]

    def encode(self, texts: pa.Array) -> pa.Array:
        split_texts = list(self._split(texts))
        self._learn(set(chain.from_iterable(split_texts)))
        return pa.array(
            [
                b"".join(map(self._cache.__getitem__, pre_tokens))
                for pre_tokens in split_texts
            ],
            pa.binary(),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids_per_row = [
            np.frombuffer(packed, TOKEN_ID_DTYPE) for packed in token_ids.to_pylist()
        ]
        ids = np.concatenate(ids_per_row)
        if (
            ids.max(initial=0) >= len(self._entries)
            or (entries := self._entries.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        offsets = np.cumsum([0, *map(len, ids_per_row)], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, entries), b"")


def _encode_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, decode_again: bool
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(*shared.value)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": codec.encode(batch["text"])}
        )
        yield (
            encoded.append_column("decoded", codec.decode(encoded["token_ids"]))
            if decode_again
            else encoded
        )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(*shared.value)
    for batch in split_batches(batches, "token_ids", _BATCH_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Tokenise each document in full and return (doc_id, token_ids, n_tokens). Special tokens are treated as plain text.

    With `decode_again`, the same task also decodes the ids into the binary column `decoded`. Null or
    empty text produces no tokens. Ties between identical pairs are merged leftmost first. Duplicate
    input rows produce duplicate output rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tuple(tokenizer))
    schema = "doc_id LONG, token_ids BINARY" + (
        ", decoded BINARY" if decode_again else ""
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    encoded = texts.mapInArrow(
        partial(_encode_batches, shared=tokenizer_bc, decode_again=decode_again), schema
    )
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode (doc_id, token_ids) to (doc_id, decoded). Null `token_ids` give empty bytes; unknown ids raise an error."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tuple(tokenizer))
    token_ids_df = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    return token_ids_df.mapInArrow(
        partial(_decode_batches, shared=tokenizer_bc), "doc_id LONG, decoded BINARY"
    )
