"""Texts without a letter have no language."""

from strata.llm.language_id import LanguageModel, predict_languages


def test_numbers_of_any_kind_are_no_letters(spark):
    model = LanguageModel({("en", "the"): 5, ("fr", "les"): 5})
    texts = ["² ½", "Ⅷ ٣", "12 ?!", "² the", "x²", None]
    found = predict_languages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string"), model).collect()
    assert [r.lang_pred == "und" for r in sorted(found)] == [True, True, True, False, False, True]
