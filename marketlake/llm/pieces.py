"""SentencePiece BPE encoding and decoding, vectorised over whole batches of texts.

The distinct words of a batch lie end to end in one array of symbols. In every round each word
finds its best pair by a segmented minimum, all words merge their leftmost such pair at once, and
the array is compacted. Words without a pair leave the array.
"""

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from marketlake.errors import ConfigurationError
from marketlake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flattened,
    expand_ranges,
    with_computed_columns,
)
from marketlake.llm.words import to_binary_array, to_code_points, to_utf8_buffer

SPACE_MARKER = "▁"
NO_PAIR = np.iinfo(np.int32).max

# A word takes a round per merge, so a longer one is first cut wherever no piece can span the cut.
# A stretch that is still longer, such as one letter said over and over, gets the same merges from a heap.
MAX_VECTORIZED_WORD_LENGTH = 96
# The working arrays of this many words stay in the processor's cache.
WORDS_PER_BATCH = 8_192


def encode(docs: DataFrame, model: "PieceModel") -> DataFrame:
    """Add ``token_ids``: the ids that the sentencepiece library gives ``text``, without begin or end.

    Null and empty texts have no ids. Every row is encoded alone and whole, so repeated rows get
    equal results and no rows give no rows. A long text needs about twenty times its size in memory.
    A column of the same name is replaced.
    """
    return with_computed_columns(
        docs,
        lambda texts: {"token_ids": model.encode(texts)},
        "token_ids ARRAY<INT>",
        "text",
    )


def decode(rows: DataFrame, model: "PieceModel") -> DataFrame:
    """Add ``decoded``: the text that the sentencepiece library makes of ``token_ids``.

    A null or empty list gives empty text, and an id outside the vocabulary is an error. A column
    of the same name is replaced.
    """
    return with_computed_columns(
        rows, lambda ids: {"decoded": model.decode(ids)}, "decoded STRING", "token_ids"
    )


def load_model(path: str | Path) -> "PieceModel":
    """Read a model file. It must be a BPE model with byte fallback that leaves its input as it is."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    pieces = [
        (piece.piece, piece.score, piece.Type.Name(piece.type))
        for piece in proto.pieces
    ]
    normal = {text for text, _, kind in pieces if kind == "NORMAL"}
    needs = {
        "BPE with byte fallback": trainer.model_type == trainer.BPE
        and trainer.byte_fallback,
        "no normalisation": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "a marked space before the text": normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces,
        "spaces only at the start of pieces": not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in normal
        ),
        "a piece for each character of its pieces": normal.issuperset("".join(normal)),
        "no user-defined or unused pieces": not any(
            kind in ("USER_DEFINED", "UNUSED") for *_, kind in pieces
        ),
    }
    if unmet := [need for need, met in needs.items() if not met]:
        raise ConfigurationError(
            f"{path} is not supported; the encoder needs {', '.join(unmet)}"
        )
    return PieceModel(pieces, trainer.unk_surface)


class PieceModel:
    """The lookup tables of a vocabulary of ``(text, score, kind)``. They travel with the tasks.

    A symbol is a piece's id, or the vocabulary's size plus the code point of an unknown character.
    """

    def __init__(self, pieces: list[tuple[str, float, str]], unknown_surface: str):
        self.size = len(pieces)
        ids = {
            text.replace(SPACE_MARKER, " "): n
            for n, (text, _, kind) in enumerate(pieces)
            if kind == "NORMAL"
        }
        byte_ids = {
            int(text[3:5], 16): n
            for n, (text, _, kind) in enumerate(pieces)
            if kind == "BYTE"
        }
        self.byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)

        characters = {
            ord(text): number for text, number in ids.items() if len(text) == 1
        }
        self.characters, self.character_ids = np.array(sorted(characters.items())).T
        self.neighbours = np.unique(
            [
                ids[left] << 32 | ids[right]
                for text in ids
                for left, right in pairwise(text)
            ]
        )

        # Pieces of equal score have equal rank, and the leftmost pair among them wins.
        ranks = np.unique([-score for _, score, _ in pieces], return_inverse=True)[1]
        pairs = sorted(
            (ids[text[:cut]] << 32 | ids[text[cut:]], ranks[number], number)
            for text, number in ids.items()
            for cut in range(1, len(text))
            if text[:cut] in ids and text[cut:] in ids
        )
        columns = np.array([*pairs, (np.iinfo(np.int64).max, NO_PAIR, 0)]).T
        self.pair_keys, self.pair_ranks, self.pair_ids = columns[0].copy(), *columns[
            1:
        ].astype(np.int32, order="C")

        surfaces = [
            unknown_surface.encode() if kind == "UNKNOWN" else b""
            for *_, kind in pieces
        ]
        for text, number in ids.items():
            surfaces[number] = text.encode()
        for byte, number in byte_ids.items():
            surfaces[number] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.is_byte = np.array([kind == "BYTE" for *_, kind in pieces])
        self.is_control = np.array([kind == "CONTROL" for *_, kind in pieces])
        self.opens_word = np.array(
            [
                kind == "NORMAL" and text.startswith(SPACE_MARKER)
                for text, _, kind in pieces
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        data, offsets = to_utf8_buffer(pc.replace_substring(texts, SPACE_MARKER, " "))
        filled = np.diff(offsets) > 0
        data = np.insert(np.frombuffer(data, np.uint8), offsets[:-1][filled], ord(" "))
        offsets = offsets + lengths_to_offsets(filled)
        space = data == ord(" ")
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = space[1:] & ~space[:-1]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        words = to_binary_array(data, cuts).dictionary_encode()
        groups = (
            words.dictionary.slice(n, WORDS_PER_BATCH)
            for n in range(0, len(words.dictionary) + 1, WORDS_PER_BATCH)
        )
        ids, bounds = flattened(
            pa.concat_arrays(list(map(self._encode_words, groups))).take(words.indices)
        )
        return to_list_array(ids, bounds[np.searchsorted(cuts, offsets)])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        ids, bounds = flattened(lists)
        data, offsets = to_utf8_buffer(self.surfaces.take(ids))
        # The space that encoding puts before a text belongs to the first piece that shows anything.
        shown = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first = shown[np.searchsorted(shown, bounds[:-1])]
        padded = first < bounds[1:]
        padded[padded] = self.opens_word[ids[first[padded]]]
        starts = offsets[bounds[:-1]] + padded
        ends = offsets[bounds[1:]]
        # A control piece shows nothing, but it ends a character that byte pieces have begun.
        breaks = offsets[np.flatnonzero(self.is_control[ids])]
        inner = zip(
            breaks.searchsorted(starts, "right"), breaks.searchsorted(ends), strict=True
        )
        texts = []
        for start, end, (low, high) in zip(starts, ends, inner, strict=True):
            edges = [start, *breaks[low:high], end]
            texts.append("".join(_decode_utf8(data[a:b]) for a, b in pairwise(edges)))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        points, bounds = to_code_points(words)
        symbol_of = self.size + np.arange(
            max(points.max(initial=0), self.characters[-1]) + 1, dtype=np.int32
        )
        symbol_of[self.characters] = self.character_ids
        symbols = symbol_of[points]
        cuts = self._cuts(symbols, bounds)
        lengths = np.diff(cuts)

        # Each finished symbol is written at the place of its first character.
        result = np.full(len(symbols), -1, np.int32)
        short = lengths <= MAX_VECTORIZED_WORD_LENGTH
        places = np.flatnonzero(np.repeat(short, lengths))
        self._merge_in_rounds(symbols[places], places, lengths[short], result)
        for start, end in zip(cuts[:-1][~short], cuts[1:][~short], strict=True):
            result[start:end] = self._merge_by_heap(symbols[start:end])
        finished = result >= 0
        return self._with_byte_fallback(
            result[finished], lengths_to_offsets(finished)[bounds]
        )

    def _cuts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The bounds of the words, and in long ones the places between characters that no piece has side by side."""
        long = np.diff(bounds) > MAX_VECTORIZED_WORD_LENGTH
        if not long.any():
            return bounds
        places, _ = expand_ranges(bounds[:-1][long] + 1, bounds[1:][long])
        can_join = np.isin(
            np.int64(symbols[places - 1]) << 32 | symbols[places], self.neighbours
        )
        return np.union1d(bounds, places[~can_join])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's row in the pair tables. The last row stands for no pair."""
        keys = np.int64(left) << 32 | right
        rows = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[rows] == keys, rows, -1)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        places: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ):
        pairs = self._pairs(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                np.int64(self.pair_ranks[pairs]) << 32 | np.arange(len(pairs)),
                bounds[:-1],
            )
            merging = best >> 32 != NO_PAIR
            at = best[merging] & 0xFFFFFFFF
            staying = np.repeat(merging, lengths)
            result[places[~staying]] = symbols[~staying]

            symbols[at] = self.pair_ids[pairs[at]]
            pairs[at] = -1
            inner = at[at > bounds[:-1][merging]]
            pairs[inner - 1] = self._pairs(symbols[inner - 1], symbols[inner])
            inner = at[at + 2 < bounds[1:][merging]]
            pairs[inner] = self._pairs(symbols[inner], symbols[inner + 2])

            staying[at + 1] = False
            symbols = symbols[staying]
            pairs = pairs[staying]
            places = places[staying]
            lengths = lengths[merging] - 1

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """One long word's symbols at their places, and -1 at the places merged away."""
        symbols = word.tolist()
        size = len(word)
        queue = []
        following = list(range(1, size + 1))
        preceding = list(range(-1, size))

        def offer(place: int, row: int) -> None:
            if row >= 0:
                pair = symbols[place], symbols[following[place]]
                heapq.heappush(
                    queue,
                    (int(self.pair_ranks[row]), place, pair, int(self.pair_ids[row])),
                )

        for place, row in enumerate(self._pairs(word[:-1], word[1:]).tolist()):
            offer(place, row)
        while queue:
            _, place, pair, piece = heapq.heappop(queue)
            right = following[place]
            if right < size and (symbols[place], symbols[right]) == pair:
                symbols[place], symbols[right] = piece, -1
                following[place], preceding[following[right]] = following[right], place
                for left in (preceding[place], place):
                    if left >= 0 and following[left] < size:
                        offer(
                            left,
                            int(self._pairs(symbols[left], symbols[following[left]])),
                        )
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> pa.ListArray:
        unknown = symbols >= self.size
        spelled = [
            chr(point).encode() for point in (symbols[unknown] - self.size).tolist()
        ]
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] = list(map(len, spelled))
        ids = np.repeat(symbols, widths)
        ids[ids >= self.size] = self.byte_ids[
            np.frombuffer(b"".join(spelled), np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(widths)[bounds])


def _decode_utf8(data: bytes) -> str:
    """Bytes as text, with one replacement character for each byte that is not part of valid UTF-8."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )
