"""A byte-level BPE tokenizer, compiled from a Hugging Face ``tokenizer.json`` file."""

import json
import os
import re
import string
import unicodedata
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from trajmill import storage
from trajmill.llm.automaton import TokenAutomaton
from trajmill.llm.batches import concat_nested_lists, apply_in_chunks

# Split pattern of the ByteLevel pre-tokenizer, applied unless ``use_regex`` is false.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In the byte-level alphabet, printable Latin-1 bytes map to themselves and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_SYMBOLS = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
_NON_LATIN_1 = re.compile(r"[^\x00-\xff]")
_WORD_LIST_TYPE = pa.list_(pa.string())


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


class BpeTokenizer:
    """Pre-tokenizes texts into words, encodes words with the merge automaton, and maps token ids back to bytes.

    Raises ``ValueError`` if the tokenizer file uses an unsupported step or option.
    The file's truncation, padding and post-processor settings are ignored.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(storage.read_text(path))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            not any(
                token[option]
                for token in added_tokens
                for option in unsupported_options
            ),
            "added tokens",
        )

        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _make_normalizer(step)
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._word = regex.compile(
            _get_pre_tokenizer_pattern(
                _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
            )
        )
        _require_supported(not self._word.groups, "split pattern")
        spec_without_vocab = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._library_normalizer = hf_tokenizer.normalizer
        self._library_splitter = hf_tokenizer.pre_tokenizer

        self._last_symbols = [
            symbol + (model["end_of_word_suffix"] or "") for symbol in BYTE_SYMBOLS
        ]
        symbols = list(dict.fromkeys(BYTE_SYMBOLS + self._last_symbols))
        _require_supported(
            all(symbol in model["vocab"] for symbol in symbols), "alphabet"
        )
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._automaton = TokenAutomaton(symbols, merges)
        self._id_of_label = [model["vocab"][token] for token in self._automaton.tokens]

        # Without a decoder, tokens are emitted verbatim and joined with spaces.
        decoder = spec["decoder"] and spec["decoder"]["type"]
        _require_supported(decoder in (None, "ByteLevel"), "decoder")
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added_ids).items()
        }
        to_bytes = _token_to_bytes if decoder else str.encode
        self.separator = b"" if decoder else b" "
        self.arc_labels = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]

        samples = ["a", "b", "1", "2", ".", ","]
        expected = [word for sample in samples for word in self.words(sample)]
        self._drops_white_space = all(
            self.words(sep.join(["", *samples, sep])) == expected
            for sep in string.whitespace
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the :meth:`words` of each text as a list array with dictionary-encoded values."""
        if not self._drops_white_space:
            words = pa.array(
                [self.words(text) for text in texts.to_pylist()], _WORD_LIST_TYPE
            )
            return pa.ListArray.from_arrays(
                words.offsets, words.values.dictionary_encode()
            )

        # Whitespace-delimited segments are independent, so each distinct segment is pre-tokenized only once.
        segments = pc.ascii_split_whitespace(texts)
        dict_encoded = segments.values.dictionary_encode()
        words = apply_in_chunks(self._split_stretches, dict_encoded.dictionary)
        words = pa.ListArray.from_arrays(
            words.offsets, words.values.dictionary_encode()
        )
        return concat_nested_lists(segments, words.take(dict_encoded.indices))

    def words(self, text: str) -> list[str]:
        """Pre-tokenize a text into its added tokens and the normalized words between them."""
        words = []
        for index, part in enumerate(
            self._added.split(text) if self._added.search(text) else [text]
        ):
            words += [part] if index % 2 else self._split(part)
        return words

    def word_ids(self, word: str) -> list[int]:
        """Return the token ids of a single word produced by :meth:`words`."""
        if word in self._added_ids:
            return [self._added_ids[word]]
        word_bytes = word.encode()
        symbols = [BYTE_SYMBOLS[byte] for byte in word_bytes]
        symbols[-1] = self._last_symbols[word_bytes[-1]]
        return [self._id_of_label[label] for label in self._automaton.path(symbols)]

    def _split_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Pre-tokenize segments. Most are printable Latin-1 with no added tokens; these are normalized in bulk."""
        is_plain = np.array(pc.match_substring_regex(segments, r"^[!-~À-ÿ]+$"))
        for token in self._added_ids:
            is_plain &= ~np.array(pc.match_substring(segments, token))
        segments = segments.to_numpy(zero_copy_only=False)
        plain_words = map(
            self._word.findall,
            self._normalized(" ".join(segments[is_plain])).split(" "),
        )
        return pa.array(
            [
                next(plain_words) if flag else self.words(x)
                for x, flag in zip(segments, is_plain)
            ],
            _WORD_LIST_TYPE,
        )

    def _split(self, text: str) -> list[str]:
        # Python and the tokenizers library use different Unicode versions. They agree on characters in Unicode 3.2;
        # for text with newer ones, fall back to the library's much slower normalizer and pre-tokenizer.
        if "Cn" in map(unicodedata.ucd_3_2_0.category, _NON_LATIN_1.findall(text)):
            text = (
                self._library_normalizer.normalize_str(text)
                if self._library_normalizer
                else text
            )
            return [
                _token_to_bytes(word).decode()
                for word, _ in self._library_splitter.pre_tokenize_str(text)
            ]
        return self._word.findall(self._normalized(text))

    def _normalized(self, text: str) -> str:
        for normalize in self._normalizers:
            text = normalize(text)
        return text


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ValueError(
            f"This tokenizer file is not supported because of its {component}."
        )


def _flatten_steps(spec: dict | None, steps_key: str) -> list[dict]:
    if spec is None:
        return []
    return (
        [step for child in spec[steps_key] for step in _flatten_steps(child, steps_key)]
        if steps_key in spec
        else [spec]
    )


def _make_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases each character independently, so sigma never takes its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        return partial(regex.compile(r"\s+").sub, " ")
    _require_supported(step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), "normalizer")
    return partial(unicodedata.normalize, step["type"])


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [
            {"type": "ByteLevel", "add_prefix_space": False} as byte_level
        ] if byte_level.get("use_regex", True):
            return BYTE_LEVEL_PATTERN
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return split["pattern"].get("Regex") or regex.escape(
                split["pattern"]["String"]
            )
    raise ValueError(
        "This tokenizer file is not supported because of its pre-tokenizer."
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if _SYMBOL_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
