"""License detection using an ordered list of regex rules.

Texts are normalized to word sequences, so case, punctuation, comment markers and line breaks are ignored. A
single Aho-Corasick keyword pass prefilters the rules in ``license_rules.txt``, and only the candidate rules
are evaluated. Overlapping matches are resolved by priority and containment.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trajmill.llm.batches import to_utf8_bytes, select_id_and_text, map_texts

# Confidence that a text refers to a license for each kind of match, in ascending order of priority.
CONFIDENCE = {
    "notice": 0.4,
    "family": 0.6,
    "name": 0.8,
    "url": 0.85,
    "text": 0.95,
    "tag": 1.0,
}

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_WORD_BYTES = set((string.ascii_letters + string.digits).encode()) | set(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


class Rule(NamedTuple):
    """A regex over single-spaced words. Every match must contain a word that starts with ``keyword``."""

    label: str
    kind: str
    keyword: str
    pattern: str


class Detection(NamedTuple):
    """A match spanning the zero-based word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    kind: str
    start: int
    end: int


def default_rules() -> list[Rule]:
    """Load the bundled rules in file order."""
    lines = (
        Path(__file__)
        .with_name("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        Rule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    ]


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    rules: Sequence[Rule] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``detections`` (in text order), ``mentions`` and ``score``.

    ``phrases`` maps word sequences to labels. Every occurrence is reported in ``mentions`` and is never
    suppressed. The score is the highest confidence of any match, with mentions scored as ``family``.
    Null and empty texts have no words or matches and score 0. This does not trigger a shuffle.
    """
    scanner = LicenseScanner(default_rules() if rules is None else rules, phrases or {})

    def scan_batch(texts: pa.Array) -> Iterable[tuple]:
        return zip(*map(scanner.scan, to_utf8_bytes(texts)))

    spans_type = "array<struct<label: string, kind: string, start: long, end: long>>"
    schema = (
        f"n_words long, detections {spans_type}, mentions {spans_type}, score double"
    )
    return map_texts(
        select_id_and_text(docs, id_col, text_col), scan_batch, schema
    ).withColumnRenamed("id", id_col)


class LicenseScanner:
    """Matches rules and phrases, using a shared keyword automaton as a prefilter."""

    def __init__(self, rules: Sequence[Rule], phrases: Mapping[str, str]) -> None:
        self.n_rules = len(rules)
        normalized = [
            (_normalize_words(phrase.encode())[0].strip(" "), label)
            for phrase, label in phrases.items()
        ]
        self.rules = [
            *rules,
            *(
                Rule(label, "family", phrase, re.escape(phrase))
                for phrase, label in normalized
            ),
        ]
        self.patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in self.rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            rule_ids_by_keyword[rule.keyword].append(rule_id)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.keywords.add_word(f" {keyword}", tuple(rule_ids))
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection], list[Detection], float]:
        """Return the word count, detections, mentions and score for a single text."""
        words, n_words = _normalize_words(text)
        candidates = (
            {rule_ids for _, rule_ids in self.keywords.iter(words)}
            if self.rules
            else ()
        )
        matches = sorted(
            span
            for rule_ids in candidates
            for rule_id in rule_ids
            for span in self._spans(rule_id, words)
        )

        raw_detections = []
        mentions = []
        char_offset = 0
        word_offset = 0
        for start, end, rule_id in matches:
            word_offset = word_offset + words.count(" ", char_offset, start)
            char_offset = start
            rule = self.rules[rule_id]
            detection = Detection(
                rule.label,
                rule.kind,
                word_offset,
                word_offset + words.count(" ", start, end),
            )
            (raw_detections if rule_id < self.n_rules else mentions).append(detection)
        detections = suppress_overlaps(raw_detections)
        return (
            n_words,
            detections,
            mentions,
            max((CONFIDENCE[d.kind] for d in detections + mentions), default=0.0),
        )

    def _spans(self, rule_id: int, words: str) -> Iterable[tuple[int, int, int]]:
        """Yield ``(start, end, rule_id)`` for every match of a rule, including overlapping matches."""
        start = -1
        while match := self.patterns[rule_id].search(words, start + 1):
            start = match.start()
            yield start, match.end(), rule_id


def suppress_overlaps(detections: list[Detection]) -> list[Detection]:
    """Resolve overlaps greedily by descending priority, then descending length. Ties keep the first detection.

    A detection is dropped if a retained detection contains it, or overlaps it and has a higher priority.
    For example, "general public license" is not reported inside "lesser general public license".
    """
    retained, retained_by_word = [], defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-CONFIDENCE[d.kind], d.start - d.end)
    ):
        word_offsets = range(detection.start, detection.end)
        overlaps = {
            other for offset in word_offsets for other in retained_by_word[offset]
        }
        if not any(
            d.kind != detection.kind
            or d.start <= detection.start
            and detection.end <= d.end
            for d in overlaps
        ):
            retained.append(detection)
            for offset in word_offsets:
                retained_by_word[offset].append(detection)
    return sorted(retained, key=lambda d: (d.start, d.end))


def _normalize_words(text: bytes) -> tuple[str, int]:
    """Return the normalized words, separated and surrounded by single spaces, and the word count."""
    normalized = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    )
    in_word = normalized != ord(" ")
    words = b" " + normalized[1:][in_word[1:] | in_word[:-1]].tobytes()
    return words.decode(), len(words) - np.count_nonzero(in_word) - 1
