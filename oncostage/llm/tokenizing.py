"""Batch tokenization using a `tokenizers` file, which must be readable from every executor."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from oncostage.errors import InputError
from oncostage.llm.arrays import to_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Texts are encoded in batches of about this size.
BATCH_BYTES = 2**22

# Pipeline steps of a lowercasing tokenizer that drops whitespace and splits letters from punctuation.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PER_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# A word of Latin letters with an optional trailing comma or period. U+0130 is excluded because its lowercase
# form ends in a combining mark, which would be grouped with the punctuation.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[,.]?$"

_REMEMBERED_WORDS = 1_000_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the tokenizer file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InputError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of `ids` between consecutive `offsets` as little-endian uint32 bytes."""
    return to_binary_array(ids.astype("<u4", copy=False), 4 * offsets)


class Encoder:
    """Produces exactly the ids of `Tokenizer.encode` without special tokens, followed by `eos_id`.

    If the tokenizer's pipeline guarantees that words are encoded independently, it is called once per
    distinct word, which is several times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, path: str, eos_id: int) -> None:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._is_wordwise = _is_wordwise(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    @property
    def id_limit(self) -> int:
        """Exclusive upper bound on token ids."""
        return max(self._tokenizer.get_vocab_size(), self._end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each text."""
        id_lists = (
            _encode_by_word(texts.cast(pa.string()), self._spellings)
            if self._is_wordwise
            else self._ask(texts)
        )
        token_counts = id_lists.value_lengths().to_numpy().astype(np.int64)
        return (
            np.insert(
                id_lists.flatten().to_numpy(), np.cumsum(token_counts), self._end_id
            ),
            token_counts + 1,
        )

    def _spellings(self, words: pa.Array) -> pa.ListArray:
        """Normalize and encode `words`. `Word,` becomes `word` and `,`, so variants of a word share a cache entry."""
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
        )
        return _encode_by_word(
            pc.if_else(
                pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
            ),
            self._recall,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        word_ids = pa.concat_arrays([self._word_ids, self._ask(new_words)])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )


def _is_wordwise(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object, name: str) -> list[dict]:
        return (
            []
            if component is None
            else json.loads(component.__getstate__()).get(name, [])
        )

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _PER_WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_PER_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
