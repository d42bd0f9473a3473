from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import words
from tests.llm.texts import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbZ[@ \t\n\r\x00\x0eé😀", max_size=40), min_size=1
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_match_iff_words_match(texts, n):
    tokenized = words.TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, bounds = words.hash_ngrams(tokenized.hashes(), tokenized.bounds, n)
    pairs = set()
    for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
        tokens = words_of(text)
        ngrams = [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        ]
        pairs |= set(zip(ngrams, hashes[start:end].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = {"a" * 24} | {
        "a" * n + "b" + "a" * m for n in range(24) for m in range(24)
    }
    assert len(set(words.TokenizedTexts.of(pa.array(variants)).hashes())) == len(
        variants
    )


def test_slices_preserve_all_rows_in_order():
    texts = pa.array(["a" * 700_000, None, "", *["word " * 50] * 5000])
    slices = list(words.iter_text_slices(texts))
    assert len(slices) > 2 and pa.concat_arrays(slices) == texts
