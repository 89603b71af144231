"""Tokenization of documents into pieces that fit in a training sequence."""

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logweir.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from logweir.llm.frames import chunks, releasing, sanitize_text
from logweir.llm.words import Words

MAX_TOKENIZER_BYTES = 2**26

# Bytes of text that share one word vocabulary. Memory usage is a few times this size.
_VOCABULARY_BYTES = 40 * 2**20
_TEXTS_PER_CALL = 256

_WORD_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_CHARS = 32
_SPACED_WORD = re.compile(
    rf" ([A-Za-z]{{1,{_MAX_CACHED_WORD_CHARS}}}+)(?![A-Za-z\x80-\U0010ffff])"
)
# The character that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "\u0120"

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b".,;:!?"))

# Flattened token IDs and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]


def get_tokenizer_path(filename: str) -> str:
    """Resolve a tokenizer filename against the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local `tokenizers` JSON file so that executors do not need their own copy."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes.")
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def load_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load a broadcast tokenizer in a task, single-threaded and without padding or truncation."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a function that encodes text as token IDs without adding special tokens.

    A byte-level tokenizer treats a space followed by an ASCII word as one pre-token regardless of
    context. These words are passed directly to the tokenizer's model and stored in an LRU cache.
    """

    def encode_full(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _supports_word_caching(tokenizer):
        return encode_full
    tokenize = tokenizer.model.tokenize
    encode_cached = lru_cache(_WORD_CACHE_SIZE)(encode_full)

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> list[int]:
        return [token.id for token in tokenize(_SPACE_SYMBOL + word)]

    def encode_with_word_cache(text: str) -> list[int]:
        ids = []
        for idx, part in enumerate(_SPACED_WORD.split(text)):
            if idx % 2:
                ids += encode_word(part)
            elif part:
                ids += (
                    encode_cached(part)
                    if len(part) <= _MAX_CACHED_WORD_CHARS
                    else encode_full(part)
                )
        return ids

    return encode_with_word_cache


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    wordwise: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `capacity` tokens.

    The output has `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if `with_ids`, `ids`.
    `end_id` is appended to every document, so null and empty texts produce only that token.
    Documents longer than `capacity` are split into full pieces and a remainder. The checksum covers
    the token IDs as little-endian 32-bit integers. Rows with a duplicate or null `doc_id` are kept.

    `wordwise` encodes each distinct word once, which is several times faster. It produces the same
    IDs for tokenizers that split on and discard whitespace and also split between letters and
    punctuation. It must not be used with other tokenizers.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    @releasing
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _encode_by_word if wordwise else _encode_full_texts
        rows = (batch[chunk] for batch in batches for chunk in chunks(batch["text"]))
        for doc_ids, (ids, offsets) in encode(
            rows, load_tokenizer(tokenizer_broadcast)
        ):
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            pieces = _build_piece_batch(
                doc_ids, ids_with_eos, np.diff(offsets) + 1, capacity
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts)
    piece_indices = concat_ranges(0 * counts, counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    checksums = [
        zlib.crc32(piece)
        for piece in np.split(ids, lengths_to_offsets(piece_lengths)[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": to_list_array(ids, piece_lengths),
        }
    )


def _encode_full_texts(
    rows: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.Array, Encoded]]:
    return (
        (chunk["doc_id"], _flatten_ids(_encode(chunk["text"], tokenizer)))
        for chunk in rows
    )


def _encode_by_word(
    rows: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.Array, Encoded]]:
    while buffer := list(_split_into_words(rows, _VOCABULARY_BYTES)):
        merged_codes, distinct_words = _merge_vocabularies(
            [vocabulary for *_, vocabulary in buffer]
        )
        # The allocator would otherwise retain the hash table's memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        encoded_words = _flatten_ids(_encode_words(distinct_words, tokenizer))
        vocab_offset = 0
        while buffer:
            doc_ids, text_offsets, codes, vocabulary = buffer.pop(0)
            yield doc_ids, _look_up_token_ids(
                encoded_words, merged_codes[vocab_offset + codes], text_offsets
            )
            vocab_offset += len(vocabulary)


def _merge_vocabularies(vocabularies: list[pa.Array]) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the concatenated vocabularies, returning the codes and distinct words."""
    merged = pa.chunked_array(vocabularies).dictionary_encode().combine_chunks()
    return merged.indices.to_numpy(), merged.dictionary


def _look_up_token_ids(
    encoded_words: Encoded, codes: np.ndarray, text_offsets: np.ndarray
) -> Encoded:
    """Convert texts from dictionary-encoded words to token IDs."""
    ids, offsets = encoded_words
    starts = offsets[codes]
    lengths = offsets[codes + 1] - starts
    return (
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[text_offsets],
    )


def _split_into_words(
    rows: Iterator[pa.RecordBatch], byte_budget: int
) -> Iterator[tuple]:
    """Yield (doc IDs, text offsets, codes, vocabulary) per chunk until `byte_budget` is used up."""
    while byte_budget > 0 and (chunk := next(rows, None)) is not None:
        words = Words(_separate_punctuation(chunk["text"]))
        yield chunk["doc_id"], words.bounds, *words.encoded()
        byte_budget -= chunk.nbytes


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation to reduce the vocabulary size."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    punct_positions = np.flatnonzero(_IS_CLOSING_MARK.take(data[1:])) + 1
    insert_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    new_offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(
        np.int32
    )
    new_data = np.insert(data, insert_positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Encode words, passing a-z words directly to the model if preprocessing preserves them."""

    def encode_with_model(batch: list[str]) -> list[list[int]]:
        tokenize = tokenizer.model.tokenize
        return [[token.id for token in tokenize(word)] for word in batch]

    use_fast_path = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
        zero_copy_only=False
    )
    use_fast_path &= _preserves_lowercase_words(tokenizer)
    parts = [
        _encode(words.filter(~use_fast_path), tokenizer),
        _encode_in_batches(words.filter(use_fast_path), encode_with_model),
    ]
    indices = (
        np.where(
            use_fast_path,
            len(parts[0]) + np.cumsum(use_fast_path),
            np.cumsum(~use_fast_path),
        )
        - 1
    )
    return pa.concat_arrays(parts).take(indices)


def _preserves_lowercase_words(tokenizer: Tokenizer) -> bool:
    letters = string.ascii_lowercase
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        (normalizer is None or normalizer.normalize_str(letters) == letters)
        and (
            pre_tokenizer is None
            or pre_tokenizer.pre_tokenize_str(letters)[0][0] == letters
        )
        and not any(map(str.isalpha, added_tokens))
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special and tokenizer.encode_special_tokens for token in added_tokens
        )
    )


def _encode(texts: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    def encode_batch(batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return _encode_in_batches(texts, encode_batch)


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    encoded = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts[start : start + _TEXTS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded.append(pa.array(encode(batch), encoded[0].type))
    return pa.concat_arrays(encoded)


def _flatten_ids(id_lists: pa.ListArray) -> Encoded:
    return (
        id_lists.values.to_numpy().astype("<i4", copy=False),
        id_lists.offsets.to_numpy(),
    )
