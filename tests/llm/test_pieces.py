import os
from functools import cache
from itertools import cycle, islice
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from roadlens.llm.pieces import DEFAULT_MODEL, PieceTokenizer, unigram_transition
from roadlens.llm.viterbi import StreamingViterbi
from tests.llm.texts import EDGE_CASE_TEXTS, corpus
from tests.support import as_tuples


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("aabbc", max_size=90),
)
def test_streaming_viterbi_finds_optimal_segmentation(scores, text):
    score_fn = unigram_transition(scores)

    @cache
    def best_score(suffix):
        prefixes = (
            {suffix[0], *(piece for piece in scores if suffix.startswith(piece))}
            if suffix
            else ()
        )
        return max(
            (
                score_fn("", prefix) + best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = list(StreamingViterbi(scores, score_fn).split(text))
    assert "".join(pieces) == text
    assert sum(score_fn("", piece) for piece in pieces) == best_score(text)


def test_yields_pieces_incrementally_from_unbounded_input():
    scores = {"a": -3, "b": -3, "c": -3, "ab": -1, "bca": -9}
    pieces = StreamingViterbi(scores, unigram_transition(scores)).split(cycle("abc"))
    assert list(islice(pieces, 1000)) == ["ab", "c"] * 500


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, tiny_dir):
    rng = Random(7)
    alphabets = ["  aet", "=-*_. ", "theingrsoa", " \n\t0é梦😀\x00<s>"]
    texts = ["".join(rng.choices(a, k=rng.randrange(300))) for a in alphabets * 100]
    texts += [" " * n + "x" * n for n in range(70)] + EDGE_CASE_TEXTS
    texts += pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]

    def expected_row(doc_id, text):
        ids = None if text is None else library.encode(text)
        return doc_id, ids, len(ids or ()), True

    tokenizer = PieceTokenizer(spark)
    assert as_tuples(tokenizer.tokenize(corpus(spark, rows))) == [
        expected_row(*row) for row in rows
    ]
    assert tokenizer.tokenize(corpus(spark, [])).collect() == []


def test_literal_whitespace_marker_does_not_round_trip(spark):
    assert (
        not PieceTokenizer(spark)
        .tokenize(corpus(spark, [(1, "a\u2581b")]))
        .first()
        .round_trip
    )


def test_decode_handles_control_tokens_invalid_utf8_and_invalid_ids(spark, library):
    word_ids = library.encode("road")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        [1, *word_ids, 2],
        [*word_ids, lead_byte_id],
        [*word_ids, -1, 10**6, None],
        [],
        None,
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    texts = [
        text
        for _, text in as_tuples(df.select("n", PieceTokenizer(spark).decode("ids")))
    ]
    assert texts == [
        "road",
        "road\ufffd",
        library.decode([*word_ids, 0, 0, 0]),
        "",
        None,
    ]
