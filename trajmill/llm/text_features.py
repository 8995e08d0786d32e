"""Document-level surface features that distinguish prose from lists and all-caps, symbol-heavy or repetitive text."""

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from trajmill.llm.batches import to_utf8_bytes, pieces

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    """the of and to a in is that it for on with as was be by at this are from or not
    der die das und den von zu mit ist des sich im dem nicht ein eine auf für als
    de la le les et du un une en est que qui dans pour par sur au
    el los las del y se por con para una es no""".encode().split()
)

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|\t/\\_=",
    "symbols": "#$%&*+@^~`",
    "brackets": "()[]{}<>",
}
# (numerator, denominator) counts for the ratio features, which follow the byte class features in the vector.
RATIO_FEATURES = [
    ("function_words", "words"),
    ("echoes", "words"),
    ("repeated_words", "words"),
    ("open_lines", "lines"),
    ("repeated_lines", "lines"),
    ("lines", "words"),
    ("words", "bytes"),
]
N_FEATURES = 2 * (len(BYTE_CLASSES) + len(RATIO_FEATURES)) + 1

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)


def text_features(texts: pa.Array) -> list[pa.Array]:
    """Return one column holding a vector of ``N_FEATURES`` values per text, or null for a text with no words.

    Each ratio is included along with its square root, so that a linear model can fit nonlinear effects.
    """
    encoded = to_utf8_bytes(texts)
    text_stats = [_count_text_stats(text) for text in encoded]
    class_counts = (
        np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in encoded
            ]
        )
        @ _BYTE_CLASS_MATRIX
    )
    n_bytes, n_words = (
        np.array([[stats[name]] for stats in text_stats]) for name in ("bytes", "words")
    )
    count_ratios = [
        [
            stats[numerator] / (stats[denominator] + 1)
            for numerator, denominator in RATIO_FEATURES
        ]
        for stats in text_stats
    ]
    ratios = np.hstack([class_counts / (n_bytes + 8), count_ratios])
    features = np.hstack([ratios, np.sqrt(ratios), 1 / np.sqrt(n_words + 1)]).astype(
        np.float32
    )
    offsets = np.arange(len(encoded) + 1, dtype=np.int32) * N_FEATURES
    return [
        pa.ListArray.from_arrays(
            offsets, features.ravel(), mask=pa.array(n_words.ravel() == 0)
        )
    ]


def _count_text_stats(text: bytes) -> Counter:
    """Count byte, word and line statistics. In large texts, repeats are only detected within each 1 MB chunk."""
    counts = Counter(bytes=len(text))
    for chunk in pieces(text):
        words = chunk.lower().split()
        lines = [line for line in map(bytes.strip, chunk.splitlines()) if line]
        counts.update(
            words=len(words),
            function_words=sum(map(FUNCTION_WORDS.__contains__, words)),
            echoes=sum(map(operator.eq, words, words[1:])),
            repeated_words=len(words) - len(set(words)),
            lines=len(lines),
            open_lines=sum(not line.endswith((b".", b"?", b'"')) for line in lines),
            repeated_lines=len(lines) - len(set(lines)),
        )
    return counts
