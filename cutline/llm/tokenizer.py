"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

The library takes microseconds per word, and most words in a corpus are repeats. Texts are therefore
split at boundaries the tokenizer would use anyway, and only uncached segments are sent to it.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cutline.llm.arrays import to_binary_array, get_string_buffers
from cutline.llm.corpus import broadcast

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHE_BYTES = 32 << 20
_END_OF_CYRILLIC = 0x500
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_TAG_PATTERN = re.compile(r"[<\[][^\s,.]*")
_PROBE_TEXT = (
    "It's 3.50, or so.\nTwo  spaces \n\n and\ttabs... (a, b) café, naïve. 你好 x\n"
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an ``Encoder`` to the executors, so only the driver needs the vocabulary file."""
    return broadcast(spark, Encoder(Path(path).read_text(encoding="utf-8"), end_id))


class Encoder:
    """Produces the library's exact ids without special tokens, adding ``end_id`` to each text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(t.content.encode()[0] for t in added_tokens)]
        ] = False
        # Fast path: passing alphabetic words directly to the model is four times as fast.
        letter_mapping = _build_letter_mapping(self._tokenizer)
        space_marker = _pre_tokenize(self._tokenizer, " a")[-1][:-1]
        self._model = self._tokenizer.model
        self._spelling = str.maketrans({" ": space_marker, **letter_mapping})
        self._plain_word = re.compile(f" ?[a{''.join(letter_mapping)}]+")
        self._forget()
        # Disable splitting if tokenization depends on context across spaces or punctuation.
        self._may_cut = all(
            _TAG_PATTERN.fullmatch(t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut &= (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == expected_ids
        )
        self._forget()

    def __reduce__(self):
        return type(self), (self._definition, self._end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and each text's offset."""
        data, offsets = get_string_buffers(texts)
        split_points = self._cuts(data, offsets)
        segments = to_binary_array(data, split_points).dictionary_encode()
        ids = self._ids_of(segments.dictionary).take(segments.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_id
        )
        return terminated_ids.astype("<u4", copy=False), token_offsets + np.arange(
            len(token_offsets)
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split before a word's leading space or trailing comma/full stop, and at line ends."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = self._opens_word[data[spaces + 1]]
            punctuation = (
                np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
            )
            prev_bytes = data[punctuation - 1]
            is_boundary[punctuation] = (prev_bytes >= ord("a")) & (
                prev_bytes <= ord("z")
            )
            line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
            is_boundary[line_starts] |= (
                data[line_starts - 2] == ord(".")
            ) & self._opens_word[data[line_starts]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._pieces.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Probing with the larger side keeps the hash table small enough for the CPU cache.
        match_indices = (
            pc.index_in(self._pieces, segments).fill_null(len(segments)).to_numpy()
        )
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[match_indices] = np.arange(len(match_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(match_indices) + np.arange(len(cache_misses))
        uncached_segments = segments.take(cache_misses)
        ids = pa.array(
            map(self._tokenize, uncached_segments.to_pylist()), self._ids.type
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached_segments])
        self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices[:-1])

    def _tokenize(self, raw: bytes) -> list[int]:
        segment = raw.decode(errors="replace")
        if self._may_cut and self._plain_word.fullmatch(segment):
            return [
                token.id
                for token in self._model.tokenize(segment.translate(self._spelling))
            ]
        return self._tokenizer.encode(segment, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map European letters to their pre-tokenized form, skipping any that split a word."""
    letters = filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC)))
    pre_tokenized = {
        letter: _pre_tokenize(tokenizer, f"a{letter}a") for letter in letters
    }
    return {
        letter: words[0][1:-1]
        for letter, words in pre_tokenized.items()
        if len(words) == 1
    }


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
