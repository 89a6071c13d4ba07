"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

A regex splits each text into pre-tokens, and each distinct pre-token in a batch takes one of two
paths. The fast path resolves whole tokens with a vectorized minimal perfect hash lookup. The rest
are merged pair by pair, lowest rank first, using a heap over a linked list of their bytes. Merging
is O(n log n), so even a million-byte pre-token is handled efficiently.
"""

import base64
import heapq
import struct
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from strayhit.llm.batches import (
    to_binary_array,
    get_data_and_offsets,
    concat_binary_parts,
    map_texts,
)
from strayhit.llm.columns import column, clean_text_column
from strayhit.llm.hashing import hash_spans
from strayhit.llm.perfect_hash import PerfectHash
from strayhit.llm.tokens import TOKEN_ID_DTYPE, EncodingCache

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"


class Vocabulary:
    """A BPE vocabulary whose ranks are also its token ids. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        token_hashes = _hash_strings(pa.array(list(ranks), pa.binary()))
        self._index = PerfectHash.build(token_hashes)
        self._id_in_slot = np.empty(len(ranks), TOKEN_ID_DTYPE)
        self._id_in_slot[self._index.slots(token_hashes)] = list(ranks.values())

    @staticmethod
    def load(path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def encode(self, texts: pa.Array, cache: EncodingCache) -> pa.Array:
        """Encode each text as packed token ids."""
        has_unassigned = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        split_texts = pa.array(
            map(self._split, texts.to_pylist(), has_unassigned), pa.list_(pa.string())
        )
        pre_tokens = split_texts.values.view(pa.binary()).dictionary_encode()
        ids, is_miss = self.look_up(pre_tokens.dictionary)
        misses = pre_tokens.dictionary.filter(is_miss).to_pylist()
        merged_ids = cache.encode(
            misses, lambda uncached: list(map(self.merge, uncached))
        )
        lookup_ids = to_binary_array(ids, np.arange(len(ids) + 1))
        pre_token_ids = pc.replace_with_mask(
            lookup_ids, is_miss, pa.array(merged_ids, pa.binary())
        )
        return concat_binary_parts(
            pre_token_ids.take(pre_tokens.indices), split_texts.offsets.to_numpy()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to bytes."""
        data, offsets = get_data_and_offsets(token_ids)
        tokens = self._tokens.take(data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return concat_binary_parts(tokens, offsets // TOKEN_ID_DTYPE.itemsize)

    def look_up(self, pre_tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Fast path: return each pre-token's id and a mask of those not in the vocabulary."""
        ids = self._id_in_slot[self._index.slots(_hash_strings(pre_tokens))]
        return ids, pc.not_equal(self._tokens.take(ids), pre_tokens)

    def merge(self, pre_token: bytes) -> bytes:
        """Slow path: BPE-merge any bytes into packed token ids. Ties go to the leftmost pair."""
        get_rank, size = self._ranks.get, len(pre_token)
        # Each segment is identified by its start offset and ends where the next one starts.
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(pre_token[left : left + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            before, after = prev_start[left], next_start[end]
            if before >= 0 and (rank := get_rank(pre_token[before:end])) is not None:
                heapq.heappush(heap, (rank, before, left, end))
            if end < size and (rank := get_rank(pre_token[left:after])) is not None:
                heapq.heappush(heap, (rank, left, end, after))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pre_token[start : next_start[start]]))
            start = next_start[start]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _split(self, text: str, has_unassigned: bool) -> list[str]:
        """Pre-tokenize a text, falling back to `tokenizers` if it has unassigned code points.

        `regex` is faster, but recognizes newer Unicode letters than the tokenizer libraries do.
        """
        if not has_unassigned:
            return self._pattern.findall(text)
        pre_tokenizer = Split(Regex(self._pattern.pattern), "removed", invert=True)
        return [match for match, _ in pre_tokenizer.pre_tokenize_str(text)]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row and return the `keep` columns, packed `token_ids` and `n_tokens`.

    Texts are never truncated, and special token strings are treated as ordinary text. A null or
    empty text has no tokens. Rows are processed independently, so duplicates and nulls are allowed,
    and empty input yields empty output. The new columns replace `keep` columns of the same name.
    """
    cache = EncodingCache(docs.sparkSession)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = vocabulary.encode(texts, cache)
        return [
            token_ids,
            pa.array(
                np.diff(get_data_and_offsets(token_ids)[1]) // TOKEN_ID_DTYPE.itemsize
            ),
        ]

    return map_texts(
        docs,
        [clean_text_column(text_col)],
        encode_batch,
        "token_ids BINARY, n_tokens LONG",
        keep,
    )


def decode_tokens(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's packed token ids and return the `keep` columns and the `decoded` bytes.

    The output is binary because a slice of a text's ids may end in the middle of a character. Null
    ids decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    token_ids = coalesce(column(ids_col), lit(b""))
    return map_texts(
        encoded_df,
        [token_ids],
        lambda ids: [vocabulary.decode(ids)],
        "decoded BINARY",
        keep,
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = get_data_and_offsets(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
