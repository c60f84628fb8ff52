"""Batch encoding with a byte-level BPE tokenizer from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketlake.errors import ConfigurationError
from marketlake.llm.batches import to_list_array, lengths_to_offsets, flattened
from marketlake.llm.words import to_binary_array, to_utf8_buffer

# A byte-level vocabulary maps these bytes to themselves and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

WORDS_PER_CALL = 512


def load_model(path: str | Path) -> "ByteLevelModel":
    """Load a tokenizer file with special tokens, truncation and padding disabled."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ConfigurationError(
            f"{path} is not a byte-level tokenizer that leaves its input as it is"
        )
    stripped_config = config | {"added_tokens": [], "truncation": None, "padding": None}
    return ByteLevelModel(Tokenizer.from_str(json.dumps(stripped_config)))


class ByteLevelModel:
    """A tokenizer that exposes each token's bytes as ``surfaces``. It is serialised with the Spark tasks.

    No token crosses a space adjacent to a printable character, so texts are split at those spaces
    and each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_bytes = [
            id_to_token.get(i, "").translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for i in range(max(id_to_token) + 1)
        ]
        self.surfaces = pa.array(token_bytes, pa.large_binary())
        self._widths = np.array([len(token) for token in token_bytes])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, with a space prepended. Null and empty texts have no tokens.

        Special token strings are encoded as plain text.
        """
        data, offsets = to_utf8_buffer(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(
            np.frombuffer(data, np.uint8), offsets[:-1][is_non_empty], ord(" ")
        )
        offsets = offsets + lengths_to_offsets(is_non_empty)
        is_printable = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
        is_boundary = np.append(
            (data == ord(" ")) & (is_printable[:-2] | is_printable[2:]), True
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_ids, token_offsets = flattened(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(
            token_ids, token_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        word_strings = (
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = []
        for start in range(0, len(word_strings), WORDS_PER_CALL):
            batch = [word_strings[start : start + WORDS_PER_CALL]]
            token_ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        token_ids = np.array(token_ids, np.int32)
        return to_list_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._widths[token_ids]), to_utf8_buffer(words)[1]
            ),
        )
