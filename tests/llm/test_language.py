"""Tests for Kneser-Ney probabilities and held-out language identification accuracy."""

from collections import Counter

import numpy as np
import pytest

from aftercare.llm.kneser_ney import CharacterModel
from aftercare.llm.language import LanguageSettings, fit_languages, identify_languages
from tests.compare import assert_rows, make_df
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, random_text

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages. The first two share half their syllables.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES[:12],
    "bb": SYLLABLES[6:],
    "cc": ["при", "вет", "мир", "до", "ска"],
}


def codes(ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def reference_probability(counts: Counter, ngram: str, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    next_char_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not next_char_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(next_char_counts) * lower_order_prob
    ) / sum(next_char_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = random_text(120, 0)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    alphabet = sorted({*text, "?"})
    model = CharacterModel(
        codes(counts), np.array(list(counts.values())), len(alphabet)
    )
    for context in ("ka", "a ", "?a", "??"):
        ngrams = [context + char for char in alphabet]
        probabilities = model.probabilities(codes(ngrams))
        assert probabilities == pytest.approx(
            [reference_probability(counts, ngram, len(alphabet)) for ngram in ngrams],
            1e-5,
        )
        assert probabilities.sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def models(spark):
    doc_counts = {"aa": 900, "bb": 900, "cc": 40}
    rows = [
        (lang, random_text(5 + n % 200, n, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(doc_counts[lang])
    ]
    rows += [(None, "unlabelled text"), ("aa", None), ("dd", "1234"), rows[0]]
    return fit_languages(
        make_df(spark, LABELLED_SCHEMA, rows), LanguageSettings(sample_documents=2_400)
    )


def test_held_out_texts_are_identified_with_low_rejection_rate(spark, models):
    rows = [
        (lang, random_text(15 + n, 10_000 + n, syllables).title())
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(150)
    ]
    result = identify_languages(make_df(spark, LABELLED_SCHEMA, rows), models).collect()
    assert models.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result)
    assert np.mean([row.rejected for row in result]) < 0.04


def test_unknown_language_is_rejected(spark, models):
    rows = [
        (n, random_text(40, n, ["the", "ing", "and", "ro", "st"])) for n in range(30)
    ]
    result = identify_languages(documents(spark, rows), models).collect()
    assert all(
        row.rejected and row.lang_pred in SYLLABLES_BY_LANGUAGE for row in result
    )


def test_fits_language_with_only_duplicate_documents(spark):
    rows = [("cc", random_text(30, 0, SYLLABLES_BY_LANGUAGE["cc"]))] * 5_000 + [
        ("aa", random_text(30, n)) for n in range(100)
    ]
    assert fit_languages(
        make_df(spark, LABELLED_SCHEMA, rows), LanguageSettings(sample_documents=20)
    ).languages == ["aa", "cc"]


def test_handles_edge_case_rows(spark, models):
    rows = [*edge_case_rows(), (99, "12 + 34 ́")]
    result = identify_languages(
        documents(spark, rows, "score", "lang_pred"), models
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES_BY_LANGUAGE
            if has_letter
            else (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        )
        assert 0 <= row.score <= 1
    assert identify_languages(documents(spark, []), models).count() == 0


@pytest.mark.parametrize(
    "labelled, expected",
    [([], ("und", 0.0)), ([("zz", "same"), ("yy", "same")], ("yy", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, labelled, expected):
    result = identify_languages(
        documents(spark, [(1, "some")]),
        fit_languages(make_df(spark, LABELLED_SCHEMA, labelled)),
    )
    assert_rows(result.select("lang_pred", "score"), [expected])
