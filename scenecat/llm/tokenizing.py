"""Byte-level BPE encoding with a word cache, so each distinct word is tokenized only once."""

import json
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scenecat.llm.arrays import sizes_to_offsets

# Cache size limit. An encoder caches words and their ids until it is reached, and never evicts.
_REMEMBERED_BYTES = 16 << 20

_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 256

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def validate_byte_level_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if encoding word by word could change the tokenizer's output."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    strips_spaces = any(
        token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
    )
    contains_spaces = any(" " in token["content"] for token in config["added_tokens"])
    alters_text = config["normalizer"] or config["truncation"] or config["padding"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        strips_spaces
        or contains_spaces
        or alters_text
        or not splits_words
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("the tokenizer must be a plain byte-level BPE")


class WordEncoder:
    """Caching encoder that returns the tokenizer's exact ids, several times faster on natural text.

    A space followed by a visible character always starts a new token. Texts are split into *words*
    at those boundaries, and only uncached words are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._visible = np.arange(256) > ord(" ")
        self._visible[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._visible[token.content.encode()[0]] = False
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset."""
        content, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.append(self._cuts(content), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)

        dict_encoded = words.dictionary_encode()
        ids, positions = self._look_up(dict_encoded.dictionary)
        ids_per_word = ids.take(positions[dict_encoded.indices.to_numpy()])
        id_offsets = sizes_to_offsets(ids_per_word.value_lengths().to_numpy())
        return (
            ids_per_word.flatten().to_numpy(),
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return token id lists for distinct words, and the index of each word's list."""
        matches = pc.index_in(self._words, words)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(matches.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < _REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids, np.argsort(np.append(cache_hits, cache_misses))

    def _cuts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries: spaces followed by a visible character."""
        is_boundary = content == ord(" ")
        is_boundary[:-1] &= self._visible[content[1:]]
        is_boundary[-1:] = False
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        content, offsets = _get_bytes_and_offsets(words)
        joinable = self._cuts(content)[offsets[:-1]] & (np.diff(offsets) > 1)
        joinable[::_WORDS_PER_TEXT] = False
        bounds = pairwise(offsets[np.append(~joinable, True)].tolist())
        chunks = (str(content[start:stop], "utf-8") for start, stop in bounds)
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(chunks, _TEXTS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset."""
    offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
    data_buffer = pa.concat_arrays([strings]).buffers()[2] or b""
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets
