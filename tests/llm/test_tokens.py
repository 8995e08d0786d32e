"""Test the BPE automaton against a reference merge, and encoding, decoding and counts against the tokenizer libraries."""

import itertools
import json
import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents
from trajmill.llm import bpe, production, queries, token_counts
from trajmill.llm.automaton import TokenAutomaton
from trajmill.llm.bpe_tokenizer import BpeTokenizer, get_tokenizer_path


def make_garbled_rows():
    """Return the edge-case rows plus deliberately garbled texts as (doc_id, text) tuples."""
    rng = random.Random(0)
    fragments = [
        *" \n\r\t\x00\x1c\x85\xa0▁'.,é́Σİſ丝😀1",
        "  ",
        "'s",
        "ing",
        "The",
        "<s>",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts += ["a".join(map(chr, rng.choices(code_points, k=20))) for _ in range(300)]
    return [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a" * 50_001, " " * 5000, "ΟΔΟΣ <|ENDOFTEXT|>"], 10),
    ]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for merge in merges:
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = ["".join(merge)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe_merge(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        if "".join(merge := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(merge)
            tokens.append("".join(merge))
    automaton = TokenAutomaton("ab", merges)
    for word in itertools.chain.from_iterable(
        itertools.product("ab", repeat=length) for length in range(9)
    ):
        assert [
            automaton.tokens[label] for label in automaton.path(word)
        ] == reference_bpe_merge(word, merges)
    reachable_tokens = [
        (n, token)
        for n, token in enumerate(automaton.tokens)
        if reference_bpe_merge(token, merges) == [token]
    ]
    for (label, token), (next_label, next_token) in itertools.product(
        reachable_tokens, repeat=2
    ):
        is_valid_pair = reference_bpe_merge(token + next_token, merges) == [
            token,
            next_token,
        ]
        assert automaton.can_follow(label, next_label) == is_valid_pair


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer = BpeTokenizer(get_tokenizer_path(name))
    rows = make_garbled_rows()
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sorted_rows(bpe.encode(documents(spark, rows), tokenizer)) == sorted_rows(
        expected
    )
    assert bpe.round_trip(documents(spark, []), tokenizer).isEmpty()

    expected += [(-1, [127, 60_000, 300])]
    ids_df = spark.createDataFrame(
        [*expected, (-2, None), (-3, [None, -5])], "doc_id long, ids array<int>"
    ).coalesce(1)
    expected_texts = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert sorted_rows(bpe.decode(ids_df, tokenizer)) == sorted_rows(
        [*expected_texts, (-2, ""), (-3, "")]
    )


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        BpeTokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize(
    ("name", "common_rows"),
    [
        ("piece_bpe_32k.model", 50),
        ("piece_bpe_32k.model", 0),
        ("word_bpe_49k.json", 50),
    ],
)
def test_token_counts_match_reference_regardless_of_common_pre_tokens(
    spark, monkeypatch, name, common_rows
):
    monkeypatch.setattr(token_counts, "COMMON_ROWS", common_rows)
    path = get_tokenizer_path(name)
    rows = make_garbled_rows()
    is_json = name.endswith(".json")
    reference = (
        tokenizers.Tokenizer.from_file(path)
        if is_json
        else sentencepiece.SentencePieceProcessor(model_file=path)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        token_counts.count_tokens(documents(spark, rows), path)
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no-rows", "no-text"])
def test_count_tokens_handles_empty_input_and_null_text(spark, rows):
    counts_df = token_counts.count_tokens(
        documents(spark, rows), get_tokenizer_path("piece_bpe_32k.model")
    )
    assert sorted_rows(counts_df) == [(1, 0, 0)] * len(rows)


def test_queries_match_reference_tokenizers(spark, data_dir):
    encoding_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(production.ENCODING_TOKENIZER)
    )
    counting_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(production.COUNTING_TOKENIZER)
    )
    expected_round_trips, expected_counts = [], []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        text = row["text"] or ""
        ids = encoding_tokenizer.encode(text, add_special_tokens=False).ids
        n_pieces = len(counting_tokenizer.encode(text))
        hash_inputs = [
            " ".join(map(str, ids)),
            encoding_tokenizer.decode(ids, skip_special_tokens=False),
        ]
        expected_round_trips.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
        expected_counts.append(
            (row["doc_id"], len(text.encode()), n_pieces, n_pieces > 4096)
        )
    assert sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sorted_rows(
        expected_round_trips
    )
    assert sorted_rows(queries.document_token_counts(spark, data_dir)) == sorted_rows(
        expected_counts
    )
