"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import ctypes
import os
import platform
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from latecast.errors import MissingInputError

ID_TYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "word_bpe_49k.json"
_WORD_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 512

# Matches a word of Latin letters with an optional trailing comma or period.
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?$"

# Per-word encoding is used only if it produces the same IDs as full-text encoding for this text.
_PROBE_TEXT = "Two  WORDS, Été.\n\n\tit's 12 3 . . café \r\n"


def default_tokenizer_file() -> str:
    """Return the path of the default word-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and return one row per chunk of at most ``capacity`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and
    ``ids`` (token IDs packed as little-endian uint32).

    ``eos_token_id`` is appended to every document, so null or empty text yields only that token.
    Documents longer than ``capacity`` are split into full chunks plus a remainder. Rows with null
    or duplicate IDs are processed like any other, and extra columns are ignored. The tokenizer
    file is read on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = _encode_words if _supports_word_encoding(tokenizer) else _encode_texts
        chunks = (
            (
                doc_id,
                start,
                ids[start * bytes_per_id : (start + capacity) * bytes_per_id],
            )
            for batch in batches
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(),
                encode(tokenizer, batch["text"]),
                strict=True,
            )
            for ids in [text_ids + eos_bytes]
            for start in range(0, len(ids) // bytes_per_id, capacity)
        )
        for chunk_batch in batched(chunks, _ROW_BATCH_SIZE):
            doc_ids, starts, ids = zip(*chunk_batch, strict=True)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(
                        [len(chunk) // bytes_per_id for chunk in ids], pa.int64()
                    ),
                    "ids": pa.array(ids, pa.binary()),
                }
            )
        del tokenizer
        _release_memory()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        documents.select("doc_id", "text")
        .fillna({"text": ""})
        .mapInArrow(tokenize_partition, schema)
    )


def _release_memory() -> None:
    """Release freed memory to the OS, since a reused Spark worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    probe = pa.array([_PROBE_TEXT])
    return list(_encode_words(tokenizer, probe)) == list(
        _encode_texts(tokenizer, probe)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for text in texts:
        ids = tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        yield np.array(ids, ID_TYPE).tobytes()


def _encode_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Encode each distinct word in a batch once, then concatenate the token IDs for each text.

    Words matching ``_PLAIN_WORD`` that differ only in ASCII case or trailing punctuation share the
    encoding of their stem.
    """
    words, offsets = _split_words(texts)
    unique_words = words.dictionary.cast(pa.string())
    is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(unique_words, ",.")), unique_words
    )
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(unique_words))
    punctuation = pc.if_else(
        has_punctuation, pc.utf8_slice_codeunits(unique_words, -1), ""
    )
    encoded_parts = (
        _encode_each_word(tokenizer, part) for part in (stems, punctuation)
    )
    encoded = pc.binary_join_element_wise(*encoded_parts, b"")
    for start in range(0, len(texts), _ROW_BATCH_SIZE):
        batch_offsets = offsets[start : start + _ROW_BATCH_SIZE + 1]
        ids_by_word = encoded.take(words.indices[batch_offsets[0] : batch_offsets[-1]])
        ids_by_text = pa.ListArray.from_arrays(
            batch_offsets - batch_offsets[0], ids_by_word
        )
        yield from pc.binary_join(ids_by_text, b"").to_pylist()


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace into a flat, dictionary-encoded word array and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts, memory_pool=pa.system_memory_pool())
    words = pc.dictionary_encode(
        word_lists.flatten(), memory_pool=pa.system_memory_pool()
    )
    return words, word_lists.offsets.to_numpy()


def _encode_each_word(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the packed token IDs of each word.

    Words containing only a-z need no normalization and are passed directly to the tokenizer model.
    """
    words = words.dictionary_encode()
    is_alpha = pc.ascii_is_alpha(words.dictionary).to_numpy(zero_copy_only=False)
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("i", [0])
    for word in unique_words[is_alpha]:
        ids.extend([token.id for token in tokenize(word)])
        offsets.append(len(ids))
    for word_batch in batched(unique_words[~is_alpha], _WORD_BATCH_SIZE):
        encoding = tokenizer.encode(" ".join(word_batch), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in word_batch])
        offsets.extend(
            len(ids)
            + np.searchsorted([start for start, _ in encoding.offsets], word_ends)
        )
        ids.extend(encoding.ids)
    buffers = (np.array(offsets, np.int32) * ID_TYPE.itemsize, np.array(ids, ID_TYPE))
    encoded = pa.Array.from_buffers(
        pa.binary(), len(unique_words), [None, *map(pa.py_buffer, buffers)]
    )
    encoded_indices = np.argsort(np.argsort(~is_alpha, kind="stable"))
    return encoded.take(encoded_indices[words.indices.to_numpy()])
