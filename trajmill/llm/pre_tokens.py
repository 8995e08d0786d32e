"""Split texts into pre-tokens whose token counts sum to the token count of the full text."""

import numpy as np
import pyarrow as pa
import sentencepiece

from trajmill import storage
from trajmill.llm.bpe_tokenizer import BpeTokenizer

METASPACE = "▁"

# A normalizer_spec message (field 3 of a SentencePiece model) with an empty character map (2), no dummy prefix (3)
# and no whitespace removal (4). Appending it to a serialized model overrides those fields.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


class SentencePiecePreTokenizer:
    """Splits normalized text at every character boundary that no vocabulary piece can span."""

    def __init__(self, path: str) -> None:
        filesystem, path = storage.resolve_filesystem(path)
        with filesystem.open_input_stream(path, compression=None) as stream:
            model = stream.read()
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._verbatim = sentencepiece.SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )

        piece_ids = range(self._whole.get_piece_size())
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        if not any(map(self._whole.is_byte, piece_ids)):
            # Without byte fallback, a run of unknown characters is one piece, so only split before a space.
            self._can_cut[:, np.arange(256) != ord(" ")] = False
        for piece_id in piece_ids:
            if not (self._whole.is_byte(piece_id) or self._whole.is_control(piece_id)):
                piece = list(
                    self._whole.id_to_piece(piece_id).replace(METASPACE, " ").encode()
                )
                self._can_cut[piece[:-1], piece[1:]] = False

    def split(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens."""
        normalized = [
            self._whole.normalize(text).replace(METASPACE, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = np.cumsum([0, *map(len, normalized)])
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, text_starts), pre_tokens
        )

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token."""
        return list(map(len, self._verbatim.encode(pre_tokens, num_threads=1)))


class BpePreTokenizer:
    """Splits text into the words used by a byte-level BPE tokenizer."""

    def __init__(self, path: str) -> None:
        self._tokenizer = BpeTokenizer(path)

    def split(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens."""
        return self._tokenizer.split(texts).cast(pa.large_list(pa.large_string()))

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the token count of each pre-token."""
        return [len(self._tokenizer.word_ids(word)) for word in pre_tokens]


PreTokenizer = SentencePiecePreTokenizer | BpePreTokenizer


def load_pre_tokenizer(path: str) -> PreTokenizer:
    """Load a ``.json`` file in the ``tokenizers`` library format, or any other file as a SentencePiece model."""
    return (
        BpePreTokenizer(path)
        if path.endswith(".json")
        else SentencePiecePreTokenizer(path)
    )
