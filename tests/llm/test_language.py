from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from gelsieve.llm.language import (
    HypervectorSpace,
    fit_language_model,
    identify_language,
    trigrams_of,
)
from gelsieve.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic training sentences.
EXAMPLES = [
    (
        "en",
        "the weather is rather nice this morning and the children are playing with their friends",
    ),
    (
        "de",
        "das Wetter ist heute Morgen ziemlich schön und die Kinder spielen mit ihren Freunden",
    ),
    ("ru", "сегодня утром хорошая погода и дети играют со своими друзьями"),
    (None, "no language given"),
    ("xx", "123"),
    ("yy", None),
]


def examples(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string").coalesce(2)


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        random_bytes = hashlib.shake_128(f"0:{ord(letter)}".encode()).digest(
            dimensions // 8
        )
        return 1 - 2 * np.unpackbits(np.frombuffer(random_bytes, np.uint8)).astype(int)

    letters = "\0".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return sum(
        round(count**0.5)
        * np.roll(encode_letter(a), 128)
        * np.roll(encode_letter(b), 64)
        * encode_letter(c)
        for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items()
    )


def test_profile_sums_products_of_rotated_letter_vectors():
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 2_500)))
    for text in ("a", "Über 3 Brücken,  musst du gehn!", cjk_text):
        assert (
            HypervectorSpace(256).profile(trigrams_of(text))
            == reference_profile(text, 256)
        ).all()


def test_prototype_is_normalized_profile_sum_and_ties_break_alphabetically(spark):
    texts = [generate_text(seed % 5, 30) for seed in range(9)]
    model = fit_language_model(
        examples(spark, [(lang, text) for lang in "ba" for text in texts]),
        HypervectorSpace(256),
    )
    profile_sum = sum(reference_profile(text, 256) for text in texts)
    assert np.allclose(model.prototypes, profile_sum / np.linalg.norm(profile_sum))
    assert model.predict(texts[0])[0] == "a"


def test_predicts_known_language_or_undetermined_for_unseen_and_edge_case_texts(spark):
    model = fit_language_model(examples(spark, EXAMPLES))
    unseen = {
        "The other children play": "en",
        "DIE FREUNDE SPIELEN": "de",
        "1 " * 900_000 + "Дети играют": "ru",
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*unseen, *EDGE_CASE_TEXTS, "one"]]),
        "Score",
        "lang",
    )
    rows = identify_language(docs, model).collect()
    assert (
        model.languages == ("de", "en", "ru")
        and len(rows) == len(unseen) + len(EDGE_CASE_TEXTS) + 1
    )
    assert [row.lang_pred for row in rows[:3]] == list(unseen.values())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_predicts_dominant_language_for_mixed_language_text(spark):
    model = fit_language_model(examples(spark, EXAMPLES))
    sentences = dict(EXAMPLES)
    for main_lang, foreign_lang in (("en", "de"), ("de", "en")):
        assert (
            model.predict(
                " ".join([sentences[main_lang]] * 450 + [sentences[foreign_lang]] * 50)
            )[0]
            == main_lang
        )


def test_repeated_word_does_not_dominate_prototype(spark):
    rows = [("a", generate_text(seed, 300)) for seed in range(60)]
    # Fit with and without a synthetic spam document.
    clean_model, noisy_model = (
        fit_language_model(examples(spark, rows + spam_rows))
        for spam_rows in ([], [("a", "spam " * 10_000)])
    )
    assert clean_model.prototypes[0] @ noisy_model.prototypes[0] > 0.99


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_language_model(examples(spark, []))
    assert model.predict("some words") == ("und", 0)
    assert identify_language(documents(spark, []), model).collect() == []
