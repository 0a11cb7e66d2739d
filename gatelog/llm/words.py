"""Vectorized word tokenization and hashing for batches of texts, using flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
_KANA_AND_IDEOGRAPHS = range(0x3040, 0xA000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values by recursively combining half-window hashes."""
    if width == 1:
        return hashes
    num_windows = max(len(hashes) - width + 1, 0)
    halves = window_hashes(hashes, (width + 1) // 2)
    return mix64(
        halves[:num_windows] * GOLDEN_GAMMA + halves[width // 2 :][:num_windows]
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` values (leftmost on ties)."""
    if width == 1:
        return np.arange(len(hashes))
    num_windows = max(len(hashes) - width + 1, 0)
    halves = sliding_argmin(hashes, (width + 1) // 2)
    left = halves[:num_windows]
    right = halves[width // 2 :][:num_windows]
    return left + (right - left) * (hashes[right] < hashes[left])


@dataclass(frozen=True)
class Sequences:
    """A ragged array of hashes; the sequence for text `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map indices into `hashes` to text indices and positions within those texts."""
        text_indices = np.searchsorted(self.bounds, indices, side="right") - 1
        return text_indices, indices - self.bounds[text_indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` values that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def ngrams(self, width: int) -> "Sequences":
        """Return the hashes of each text's n-grams of length `width`."""
        hashes = window_hashes(self.hashes, width)[self.window_starts(width)]
        return Sequences(
            hashes, counts_to_offsets(np.maximum(self.counts - width + 1, 0))
        )

    def distinct(self) -> "Sequences":
        """Return each sequence deduplicated and sorted in ascending order."""
        ordered = Sequences(self.hashes.copy(), self.bounds)
        for text_index in range(len(self)):
            ordered[text_index].sort()
        is_first = np.ones(len(self.hashes) + 1, bool)
        is_first[1:-1] = ordered.hashes[1:] != ordered.hashes[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Sequences(
            ordered.hashes[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the sequences to an Arrow column of type array<long>."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.hashes.view(np.int64)
        )

    @staticmethod
    def from_arrow(column: pa.ListArray) -> "Sequences":
        """Build sequences from an Arrow column of type array<long>."""
        hashes = column.flatten().to_numpy().view(np.uint64)
        return Sequences(
            hashes, counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        )


@dataclass(frozen=True)
class HashedWords(Sequences):
    """Word hashes for a batch of texts, with each word's offsets in the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def extent(self, text: int, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the start and end offsets within a text of the words [start_word, end_word)."""
        word_offset = self.bounds[text]
        text_start = self.text_starts[text]
        return int(self.starts[word_offset + start_word] - text_start), int(
            self.ends[word_offset + end_word - 1] - text_start
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null is treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace, without normalization. Offsets are in bytes."""
    data, offsets = utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return _segment_words(data, offsets, in_word, in_word)


class NormalizingTokenizer:
    """A word tokenizer that ignores case, punctuation and spacing."""

    def __init__(self) -> None:
        code_points = np.arange(0x110000, dtype=np.uint32)
        characters = code_points.view("U1")
        is_alnum = np.strings.isalnum(characters)
        for code_point in np.flatnonzero(np.strings.isupper(characters)):
            code_points[code_point] = ord(chr(code_point).lower()[0])
        # Two bytes per character keep hashing fast, at the cost of collisions beyond Unicode plane 0.
        self._codes = np.where(is_alnum, code_points % 0xFFFF + 1, 0).astype(np.uint16)

    def __call__(self, texts: pa.Array) -> HashedWords:
        """Split texts into lowercased alphanumeric runs. Offsets are in characters.

        Kana and CJK ideographs are written without spaces, so each character counts as one word.
        """
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        codes = self._codes.take(code_points)
        in_word = codes != 0
        is_space_delimited = (code_points < _KANA_AND_IDEOGRAPHS.start) | (
            code_points >= _KANA_AND_IDEOGRAPHS.stop
        )
        offsets = counts_to_offsets([len(text) for text in strings])
        return _segment_words(codes, offsets, in_word, in_word & is_space_delimited)


def _segment_words(
    code_units: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    can_join: np.ndarray,
) -> HashedWords:
    """Group `in_word` code units into hashed words, merging adjacent units if both `can_join`."""
    is_boundary = np.ones(len(code_units) + 1, bool)
    is_boundary[1:-1] = ~(can_join[1:] & can_join[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    unit_bytes = code_units.itemsize
    hashes = _hash_slices(
        code_units.tobytes(), starts * unit_bytes, (ends - starts) * unit_bytes
    )
    return HashedWords(
        hashes, np.searchsorted(starts, offsets), starts, ends, offsets[:-1]
    )


def _hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices of `data` in 8-byte lanes; most words fit in a single lane."""
    lanes = np.ndarray(len(data), "<u8", data + bytes(_LANE_BYTES), strides=(1,))

    def hash_lanes(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = lanes[offsets] & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
        return mix64(mix64(content) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_lanes(starts, sizes)
    long_slices = np.flatnonzero(sizes > _LANE_BYTES)
    extra_lanes = (sizes[long_slices] - 1) // _LANE_BYTES
    slice_indices = np.repeat(long_slices, extra_lanes)
    lane_offsets = concat_ranges(np.ones_like(long_slices), extra_lanes) * _LANE_BYTES
    np.add.at(
        hashes,
        slice_indices,
        hash_lanes(
            starts[slice_indices] + lane_offsets, sizes[slice_indices] - lane_offsets
        ),
    )
    return hashes
