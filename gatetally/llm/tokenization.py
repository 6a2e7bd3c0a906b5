"""Batch tokenization with a per-task cache of token IDs for each distinct word."""

import json
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gatetally.llm.arrays import to_list_array, lengths_to_offsets, pack, concat_ranges

# The word cache is cleared once it exceeds either of these two limits.
_MAX_REMEMBERED_WORDS = 2**20
_MAX_REMEMBERED_IDS = 2**23
_WORDS_PER_STRING = 256
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEADS = {*range(0x21, 0x7F), *range(0xC0, 0x100)} - set(b"\xc2\xe1\xe2\xe3")


class Encoder:
    """Encode texts to the same IDs as a ``tokenizers`` definition, without adding special tokens. Create one per task.

    A byte-level tokenizer never merges across the start of a word or a letter-to-punctuation boundary. Texts are
    split at these boundaries and the token IDs of each piece are cached, which is several times faster. Other
    tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_words = _splits_at_words(config)
        # Never split before a byte that might belong to a special token.
        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = _byte_mask(
            _VISIBLE_LEADS - {token[0] for token in special_tokens}
        )
        self._is_letter = _byte_mask(set(string.ascii_letters.encode()))
        self._ends_word = _byte_mask(
            set(f"{string.punctuation}\n".encode()) - set(b"".join(special_tokens))
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text. Invalid UTF-8 is replaced with U+FFFD."""
        decoded = [text.decode(errors="replace") for text in texts]
        if not self._by_words:
            return self._encode_whole(decoded)
        texts = [text.encode() for text in decoded]
        buffer = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(buffer, text_offsets)
        words: pa.DictionaryArray = pack(
            buffer, np.diff(split_offsets)
        ).dictionary_encode()
        cache_indices = self._numbers(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        return self._ids[concat_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[np.searchsorted(split_offsets, text_offsets)]
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )

    def _cuts(self, text: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[:-2] = (text[:-1] == ord(" ")) & self._starts_word.take(text[1:])
        is_boundary[1:-1] |= self._is_letter.take(text[:-1]) & self._ends_word.take(
            text[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        if (
            len(self._known) > _MAX_REMEMBERED_WORDS
            or len(self._ids) > _MAX_REMEMBERED_IDS
        ):
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._known).fill_null(-1))
        miss_positions = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_positions] = len(self._known) + np.arange(
            len(miss_positions)
        )
        self._learn(words.take(miss_positions))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode ``words`` and add them to the cache.

        Tokenizer call overhead outweighs the per-word cost, so words that cannot merge with the preceding word are
        concatenated and encoded together.
        """
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        joined = pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_py()
        buffer = np.frombuffer(joined + b" ", np.uint8)
        starts = offsets[:-1]
        can_concat = (
            (buffer[starts] == ord(" "))
            & self._starts_word[buffer[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_STRING] = False
        chunk_offsets = offsets[np.append(~can_concat, True)].tolist()
        token_ids, _ = self._encode_whole(
            [
                joined[start:end].decode()
                for start, end in zip(chunk_offsets, chunk_offsets[1:])
            ]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets[1:]
        )
        self._known = pa.concat_arrays([self._known, words])
        self._offsets = np.concatenate((self._offsets, len(self._ids) + ends))
        self._ids = np.concatenate((self._ids, token_ids))


def _byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_at_words(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character represents one input byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    special_tokens_supported = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        special_tokens_supported
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
