"""Extract a language-independent numeric feature vector from a text."""

import numpy as np

_CLASSES = {
    "letter": bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\x0b\x0c",
    "line_end": b"\r\n",
    "stop": b".,;:",
    "exclamation": b"!?",
}
_CLASS_NAMES = [*_CLASSES, "symbol"]
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_CLASSES.values()) if byte in members),
        len(_CLASSES),
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 12
# Smoothing terms added to the denominators so that short texts do not produce extreme ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10

FEATURE_NAMES = (
    *(f"{first}_then_{second}" for first in _CLASS_NAMES for second in _CLASS_NAMES),
    *(f"words_of_{length}_bytes" for length in range(1, _MAX_WORD_LENGTH + 1)),
    "words_equal_to_the_last",
    "words_seen_before",
    "bytes_in_lines_seen_before",
    "shortness",
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the feature values in ``FEATURE_NAMES`` order, each a ratio between 0 and 1."""
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    num_classes = len(_CLASS_NAMES)
    transitions = np.bincount(
        classes[:-1] * num_classes + classes[1:], minlength=num_classes**2
    )

    words, lines = text.split(), text.splitlines()
    lengths = np.minimum(np.fromiter(map(len, words), np.int32), _MAX_WORD_LENGTH)
    length_counts = np.bincount(lengths, minlength=_MAX_WORD_LENGTH + 1)[1:]
    duplicate_word_counts = [
        sum(map(bytes.__eq__, words, words[1:])),
        len(words) - len(set(words)),
    ]
    duplicate_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    return np.concatenate(
        [
            transitions / (len(text) + _PRIOR_BYTES),
            np.append(length_counts, duplicate_word_counts)
            / (len(words) + _PRIOR_WORDS),
            np.array([duplicate_line_bytes, _PRIOR_BYTES]) / (len(text) + _PRIOR_BYTES),
        ]
    )
