"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from milepost.llm.arrays import ByteBatch, counts_to_offsets, ragged_indices

CHUNKS_PER_TEXT = 32
TEXTS_PER_CALL = 16


class Encoder:
    """Efficiently produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries, so texts are split there and each distinct
    chunk is encoded only once. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_chunk = (
            isinstance(tokenizer.model, models.BPE)
            and tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(map(_stays_in_one_chunk, added_tokens))
        )

    @property
    def largest_id(self) -> int:
        """The largest token id the encoder can produce."""
        return len(self._token_bytes) - 1

    def encode(self, text_arrays: list[pa.Array]) -> list[np.ndarray]:
        """Return the token ids of each text in ``text_arrays``. Larger batches cost less per text."""
        if not self._by_chunk:
            texts = chain.from_iterable(array.to_pylist() for array in text_arrays)
            return [self._ids(text, is_pretokenized=False) for text in texts]

        chunks, text_offsets = zip(*map(_split_into_chunks, text_arrays))
        dictionary_array = pa.concat_arrays(chunks).dictionary_encode()
        ids, id_offsets = self._encode_each(dictionary_array.dictionary)
        indices_by_array = np.split(
            dictionary_array.indices.to_numpy(), np.cumsum([*map(len, chunks)])[:-1]
        )
        encoded = []
        for dictionary_indices, offsets in zip(indices_by_array, text_offsets):
            token_counts = (
                id_offsets[dictionary_indices + 1] - id_offsets[dictionary_indices]
            )
            chunk_indices, positions = ragged_indices(token_counts)
            split_offsets = counts_to_offsets(token_counts)[offsets[1:-1]]
            encoded += np.split(
                ids[id_offsets[dictionary_indices][chunk_indices] + positions],
                split_offsets,
            )
        return encoded

    def _encode_each(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all chunks, with chunk offsets derived from token lengths.

        Chunks that meet at a word boundary are joined to reduce the tokenizer's per-text overhead.
        """
        offsets = counts_to_offsets(pc.binary_length(chunks).to_numpy())
        values = np.frombuffer(chunks.buffers()[2] or b"", np.uint8, offsets[-1])
        is_split = ~_find_word_ends(values)[offsets]
        is_split[::CHUNKS_PER_TEXT] = True
        texts = _split_at_offsets(values, offsets[is_split])
        batch_starts = range(0, len(texts) + 1, TEXTS_PER_CALL)
        batches = (
            texts.slice(start, TEXTS_PER_CALL).to_pylist() for start in batch_starts
        )
        ids = np.concatenate(
            [self._ids(batch, is_pretokenized=True) for batch in batches]
        )
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast([text], is_pretokenized, False)
        return np.array(encoding.ids, np.uint32)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the chunks with each text's offset into them."""
    data = ByteBatch(texts)
    values = np.delete(data.values, data.bounds[1:] - 1)
    text_offsets = counts_to_offsets(data.lengths)
    is_split = _find_word_ends(values)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return _split_at_offsets(values, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _find_word_ends(values: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word ends over all byte offsets, including the end offset.

    A word ends before a space or newline that follows a visible ASCII or accented character, and
    before a full stop or comma that follows an ASCII letter.
    """
    lead_byte = values[:-2]
    previous_byte = values[1:-1]
    current_byte = values[2:]
    follows_visible = (previous_byte > 0x20) & (previous_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    follows_letter = (previous_byte | 0x20 >= ord("a")) & (
        previous_byte | 0x20 <= ord("z")
    )
    is_word_end = np.zeros(len(values) + 1, bool)
    is_word_end[2:-1] = follows_visible & (
        (current_byte == ord(" ")) | (current_byte == ord("\n"))
    )
    is_word_end[2:-1] |= follows_letter & (
        (current_byte == ord(".")) | (current_byte == ord(","))
    )
    return is_word_end


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _stays_in_one_chunk(token: AddedToken) -> bool:
    is_plain_ascii = token.content.isascii() and not (
        token.lstrip or token.rstrip or token.single_word
    )
    return is_plain_ascii and set(token.content).isdisjoint(" \n.,")
