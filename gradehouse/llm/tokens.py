"""Encode texts as arrays of token ids for counting and scoring tasks.

A text is tokenized into ASCII-lowercased words followed by an end-of-text token. Token ids, or
*units*, are assigned in order to the lexicon's words, the suffix hash buckets for out-of-vocabulary
(OOV) words, and the end-of-text token. Every word therefore has an id, even an unseen one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradehouse.llm.batches import flatten_text_bytes, slice_texts_by_bytes

NUM_SUFFIX_BUCKETS = 251

_SLICE_BYTES = 2**22


class Tokens(NamedTuple):
    """The concatenated tokens of a batch of texts.

    Attributes:
        units: the token ids, with an extra end-of-text token before the first text.
        ends: the positions of all end-of-text tokens.
        outside: the positions in ``units`` of the out-of-vocabulary words.
        outside_words: the out-of-vocabulary words.
    """

    units: np.ndarray
    ends: np.ndarray
    outside: np.ndarray
    outside_words: pa.Array


def unit_count(lexicon: pa.Array) -> int:
    """Return the number of token ids, including suffix buckets and the end-of-text token."""
    return len(lexicon) + NUM_SUFFIX_BUCKETS + 1


def in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices to limit memory use during tokenization."""
    return (
        batch[row_slice]
        for row_slice in slice_texts_by_bytes(batch["text"], _SLICE_BYTES)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words in order, with their row indices. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def word_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word into a bucket by its last two bytes."""
    data, offsets = flatten_text_bytes(words)
    last = offsets[1:] - 1
    second_last = np.maximum(offsets[1:] - 2, offsets[:-1])
    return (data[second_last].astype(np.int64) * 31 + data[last]) % NUM_SUFFIX_BUCKETS


def tokenize(texts: pa.Array, lexicon: pa.Array) -> Tokens:
    """Encode complete texts as token ids using the lexicon."""
    words, row_indices = split_words(texts)
    lexicon_indices = pc.index_in(words, lexicon)
    is_oov = lexicon_indices.is_null()
    positions = np.arange(len(words)) + row_indices + 1
    oov_positions = positions[np.asarray(is_oov)]
    oov_words = words.filter(is_oov)
    token_ids = np.full(len(words) + len(texts) + 1, unit_count(lexicon) - 1)
    token_ids[positions] = lexicon_indices.fill_null(0).to_numpy()
    token_ids[oov_positions] = len(lexicon) + word_suffix_buckets(oov_words)
    return Tokens(
        token_ids, np.flatnonzero(token_ids == token_ids[0]), oov_positions, oov_words
    )
