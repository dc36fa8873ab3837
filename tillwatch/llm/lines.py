"""Per-line statistics for a batch of texts, used by both the quality rules and the classifier."""

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import offsets_to_run_ids, sum_runs
from tillwatch.llm.words import Words, byte_class, extend_hash, splitmix64

REPEAT_WINDOW = 8

# Character classes, determined by the first UTF-8 byte. The first matching class takes precedence.
_CHAR_CLASSES = {
    "lower": rb"[a-z]",
    "upper": rb"[A-Z]",
    "digits": rb"[0-9]",
    "symbols": rb"[#*$%&|<>]",
    "exclamations": rb"[!?]",
    "non_ascii": rb"[\xC0-\xFF]",
    "punctuation": rb"[^\x20\x09-\x0D\x80-\xBF]",
}
_OTHER_CHAR_CLASS = len(_CHAR_CLASSES)
_CHAR_CLASS_BY_BYTE = np.select(
    list(map(byte_class, _CHAR_CLASSES.values())),
    range(_OTHER_CHAR_CLASS),
    _OTHER_CHAR_CLASS,
)
_SENTENCE_END_BYTES = byte_class(rb"""[.!?"')]""")


class Lines:
    """Statistics for non-blank lines, in order. The lines of text ``t`` are ``offsets[t]:offsets[t + 1]``.

    ``counts`` holds per-line counts for each character class, plus:

    - ``words`` and ``chars``: the number of words and of code points in them;
    - ``short_words``: words of up to three bytes, which covers most function words;
    - ``stutters``: words identical to the previous word;
    - ``repeated_words``: words in an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text;
    - ``duplicates``: 1 if the line duplicates an earlier line of the same text;
    - ``sentence_ends``: 1 if the line ends with terminal punctuation.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        byte_offsets = np.concatenate(
            [[0], np.flatnonzero(words.data == ord("\n")) + 1]
        )
        all_word_offsets = np.searchsorted(words.starts, byte_offsets)
        non_blank_lines = np.flatnonzero(np.diff(all_word_offsets))
        word_offsets = np.append(all_word_offsets[non_blank_lines], len(words))
        self.offsets = np.searchsorted(
            byte_offsets[non_blank_lines], words.text_offsets
        )

        class_counts = _count_char_classes(words.data, byte_offsets)[non_blank_lines]
        line_texts = words.excerpts(
            byte_offsets[non_blank_lines], byte_offsets[non_blank_lines + 1] - 1
        )
        repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
            np.diff(words.text_of, prepend=-1) == 0
        )
        self.counts = dict(zip(_CHAR_CLASSES, class_counts.T)) | {
            "words": np.diff(word_offsets),
            "chars": class_counts.sum(axis=1),
            "short_words": sum_runs(words.ends - words.starts <= 3, word_offsets),
            "stutters": sum_runs(repeats_previous, word_offsets),
            "repeated_words": sum_runs(_is_repeated(words), word_offsets),
            "duplicates": _is_duplicate(line_texts, offsets_to_run_ids(self.offsets)),
            "sentence_ends": _SENTENCE_END_BYTES[
                words.data[words.ends[word_offsets[1:] - 1] - 1]
            ],
        }

    def total(self, name: str) -> np.ndarray:
        """Sum the named count over the lines of each text."""
        return sum_runs(self.counts[name], self.offsets)


def _count_char_classes(data: np.ndarray, line_offsets: np.ndarray) -> np.ndarray:
    n_classes = _OTHER_CHAR_CLASS + 1
    bins = np.repeat(
        np.arange(len(line_offsets) - 1) * n_classes, np.diff(line_offsets)
    )
    bins += _CHAR_CLASS_BY_BYTE.take(data)
    return np.bincount(bins, minlength=(len(line_offsets) - 1) * n_classes).reshape(
        -1, n_classes
    )[:, :_OTHER_CHAR_CLASS]


def _is_duplicate(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _is_repeated(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(splitmix64(words.ids), REPEAT_WINDOW)
    keys = extend_hash(hashes, words.text_of[window_starts].astype(np.uint64))
    window_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = window_starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
