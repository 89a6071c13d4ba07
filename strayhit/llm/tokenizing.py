"""Tokenize text with any `tokenizer.json` file from the `tokenizers` library.

`tokenizers` tracks offsets and encodes about 1 MB/s. For plain byte-level BPE, `tiktoken` produces
the same ids from the same vocabulary several times faster, so it is used as a fast path.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strayhit.llm.batches import map_texts
from strayhit.llm.bpe import SPLIT_PATTERN
from strayhit.llm.columns import clean_text_column
from strayhit.llm.tokens import TOKEN_ID_DTYPE

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256)
)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and the packed `token_ids` of each row's full text.

    No special tokens, padding or truncation are applied. Null text is treated as empty.
    The tokenizer file is read once, on the driver.
    """
    encoder = _Encoder(tokenizer_path)
    return map_texts(
        docs, [clean_text_column(text_col)], encoder.encode, "token_ids BINARY", keep
    )


class _Encoder:
    """Serializable tokenizer wrapper. Each task lazily builds only the backend it needs."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ranks = extract_mergeable_ranks(tokenizer)
        self._config = tokenizer.to_str()
        self._added = {
            t.content: token_id
            for token_id, t in tokenizer.get_added_tokens_decoder().items()
        }

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        packed_ids = (
            np.asarray(self._ids(text), TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        )
        return [pa.array(packed_ids, pa.binary())]

    def _ids(self, text: str) -> Sequence[int]:
        if self._ranks:
            # tiktoken's regex fails on a run of about a million spaces; fall back to `tokenizers`.
            with suppress(ValueError):
                return self._by_rank.encode_to_numpy(text, allowed_special="all")
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._config)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )


def extract_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain BPE that merges in id order."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for added_token in config["added_tokens"]:
        unsupported_options += map(added_token.get, ("lstrip", "rstrip", "single_word"))
    tokenizer_type = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
        model["type"],
    )
    if tokenizer_type != ("ByteLevel", True, "BPE") or any(unsupported_options):
        return None
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    byte_tokens = map(chr, [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTE_MAP])
    ids = {token: model["vocab"].get(token) for token in [*byte_tokens, *merged_tokens]}
    apply_bpe = tokenizer.model.tokenize
    in_id_order = all(
        ids[earlier] < ids[later] for earlier, later in pairwise(merged_tokens)
    )
    all_reachable = all(
        [part.id for part in apply_bpe(token)] == [token_id]
        for token, token_id in ids.items()
    )
    if not (in_id_order and all_reachable):
        return None
    return {
        token.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }
