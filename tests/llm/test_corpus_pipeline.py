"""Stages of the corpus pipeline on small invented corpora."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Columns named like what the operators add or need inside.
CLASHING = ["score", "lang_pred", "n_lines", "n_dropped", "secrets", "component_id", "key", "position", "n_chars"]
ODD = [None, "", " ", "\n\n", "12", "x", "a long word " * 20_000]
LINE = "one line that every one of these texts repeats"


def documents(spark, texts):
    rows = [(i, text, "en", *[f"{c}-{i}" for c in CLASHING[:-1]], -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string", *(f"{c} string" for c in CLASHING[:-1]), "n_chars long"]))


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_take_odd_texts_and_keep_the_documents_own_columns(spark, name):
    # The password is made up.
    texts = [*ODD, *(f"text number {i} with a few words\n{LINE}\npassword = made-up-{i:09}" for i in range(6)), ODD[-1]]
    docs = documents(spark, texts)
    kept = STAGES[name](spark, docs, "").collect()
    assert kept and kept[0].__fields__ == docs.columns
    for r in kept:
        assert [r[c] for c in CLASHING[:-1]] == [f"{c}-{r['doc_id']}" for c in CLASHING[:-1]]
    found = {r["doc_id"]: r["text"] for r in kept}
    if name == "language_id":
        assert set(found) == {i for i, text in enumerate(texts) if text and any(c.isalpha() for c in text)}
    elif name == "near_dedup":
        assert 6 in found and 13 not in found and set(range(7, 13)) & set(found)
    else:
        assert set(found) == set(range(len(texts)))
    if name == "line_dedup":
        assert [LINE in found[i] for i in range(7, 13)] == [False] * 5 + [True] and found[0] == ""
    if name == "secret_scan":
        assert found[7].endswith("\n[secret]") and found[0] is None
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def test_packing_places_every_document(spark, tokenizer_dir):
    packed = STAGES["packing"](spark, documents(spark, ODD), "").collect()
    assert {r["doc_id"] for r in packed} == set(range(len(ODD)))
    assert STAGES["packing"](spark, documents(spark, ODD).limit(0), "").count() == 0


def test_texts_in_unknown_languages_go_unless_too_short_to_tell(spark):
    # Made-up words in two alphabets; only Latin ones are labelled.
    rows = [(i, "river bank water bridge stone " * 20, "en") for i in range(5)]
    rows += [(5, "вода камень мост " * 20, None), (6, "ж", None), (7, "water", None)]
    kept = STAGES["language_id"](spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r["doc_id"] for r in kept} == {0, 1, 2, 3, 4, 6, 7}


def test_a_corpus_without_labels_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "a text with letters", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = ["the river rose above its banks after a week of rain", "seven bakers opened their shops before the sun came up",
             "old maps show a road where the forest now stands", "a violin needs new strings long before it needs a new bow"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {r["text"]: r["doc_id"] for r in kept} == {texts[0]: None, texts[1]: None, texts[2]: 5, texts[3]: 5}
    assert len(kept) == 4
