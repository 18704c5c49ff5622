"""Encode texts as token ids using a public tokenizer file."""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starforge.llm.arrays import (
    rebatch_by_size,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from starforge.llm.documents import DOCUMENT, select_key_and_text
from starforge.session import pickle_module_by_value

pickle_module_by_value(__name__)

TOKEN_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 1 << 20
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 128


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: each text's token ids plus ``eos_id``, as little-endian uint32.

    Null text is treated as empty, each input row produces one output row, and other columns are
    ignored. The ``copy`` column distinguishes rows with the same id and text within a task. Invalid
    UTF-8 bytes are decoded as the replacement character.
    """
    # Broadcast the fixed-size tokenizer so workers cache it; loading it per task leaks memory.
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, which the tokenizer's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer.value)
        counters = defaultdict(count)
        for batch in rebatch_by_size(batches, _BLOCK_BYTES):
            doc_keys = zip(*[batch[name].to_pylist() for name in DOCUMENT])
            copy_indices = [next(counters[doc_key]) for doc_key in doc_keys]
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            packed_ids = pack_bytes(ids_with_eos, offsets + np.arange(len(offsets)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "copy": copy_indices, "ids": packed_ids}
            )
            # Arrow's allocator would otherwise retain the memory of every old word cache copy.
            pa.default_memory_pool().release_unused()

    texts = select_key_and_text(docs).withColumns(
        {"text": F.make_valid_utf8("text"), "n_bytes": F.octet_length("text")}
    )
    return texts.mapInArrow(encode_batches, "doc_id long, copy long, ids binary")


class Encoder:
    """Tokenizer wrapper that returns the same ids, cached per word for byte-level tokenizers."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_spaces(tokenizer)
        self._words = self._word_ids = pa.array([], pa.binary())
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            encoded = [self._ids(text) for text in texts.cast(pa.binary()).to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, text_boundaries = unpack_bytes(texts)
        word_boundaries = _find_word_boundaries(data, text_boundaries)
        words = pack_bytes(data, word_boundaries).dictionary_encode()
        encoded = self._recall(words.dictionary)
        id_bytes, offsets = unpack_bytes(encoded.take(words.indices))
        text_offsets = (
            offsets[np.searchsorted(word_boundaries, text_boundaries)]
            // TOKEN_TYPE.itemsize
        )
        return id_bytes.view(TOKEN_TYPE), text_offsets

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        The cache is stored as two arrays, which use a quarter of the memory of a dict.
        """
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, self._learn(cache_misses.to_pylist())]
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _learn(self, words: list[bytes]) -> pa.Array:
        """Encode words, batching those that start at a safe boundary and splitting ids per word."""
        batchable = [word for word in words if b" !" <= word < b" \x7f"]
        ids_by_word = {}
        for batch in batched(batchable, _WORDS_PER_CALL):
            ids = self._ids(b"".join(batch))
            offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                lengths_to_offsets([*map(len, batch)])
            )
            data, byte_ranges = ids.tobytes(), pairwise(
                (offsets * TOKEN_TYPE.itemsize).tolist()
            )
            ids_by_word.update(
                zip(batch, [data[start:end] for start, end in byte_ranges])
            )
        return pa.array(
            [ids_by_word.get(w) or self._ids(w).tobytes() for w in words], pa.binary()
        )

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_TYPE)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary from :func:`_find_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and " " not in token.content
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces next to a printable ASCII character."""
    is_printable = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append(
        (data == 0x20) & (is_printable[:-2] | is_printable[2:]), True
    )
    is_boundary[text_boundaries] = True
    return np.flatnonzero(is_boundary)
