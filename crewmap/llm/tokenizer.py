"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewmap.llm.words import TokenizedTexts

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_CALL_SIZE = 4096
_MAX_CACHE_BYTES = 64 << 20
_SPACING_PROBE = "It's  one\ttext ,\n\nspaced 12 3 ways. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which must be readable by every executor, and the end-of-document token id.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable.

    Set ``by_word`` if the tokenizer discards whitespace and its tokens never span it. Each distinct word
    is then encoded once per worker, which produces the same ids about ten times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


class Encoder:
    """A loaded tokenizer with a cache of token ids per word, bounded by ``memo_bytes``."""

    def __init__(
        self, vocabulary: Vocabulary, memo_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._vocabulary = vocabulary
        self._memo_bytes = memo_bytes
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary.path)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)
        self.id_type = np.dtype(np.uint16 if max_token_id < 2**16 else np.uint32)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        probe = pa.array([_SPACING_PROBE])
        if vocabulary.by_word and not self._by_word(probe).equals(self._whole(probe)):
            raise ValueError(
                f"The tokens of {vocabulary.path} depend on white space; do not set by_word."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with ``end_id`` appended to each text."""
        encode = self._by_word if self._vocabulary.by_word else self._whole
        id_lists = encode(pc.fill_null(texts, ""))
        offsets = id_lists.offsets.to_numpy()
        token_ids = np.insert(
            id_lists.values.to_numpy().astype(self.id_type),
            offsets[1:],
            self._vocabulary.end_id,
        )
        return token_ids, np.diff(offsets) + 1

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        encoded_batches = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _CALL_SIZE):
            text_batch = (
                texts.slice(start, _CALL_SIZE).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        words = TokenizedTexts.split(texts)
        ids_per_word = self._recall(words.vocabulary).take(words.symbols)
        return pa.LargeListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _recall(self, distinct_words: pa.LargeBinaryArray) -> pa.LargeListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > self._memo_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        input_indices = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = distinct_words.take(cache_misses)
        new_ids = self._whole(new_words.cast(pa.large_string()))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the Python worker's shared encoder, single-threaded by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)
