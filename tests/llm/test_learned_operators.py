"""Learned filters on held-out rows, and near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import language, neighbours, quality_model, quality_rules

# Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "te", "su"], "bb": ["grun", "stav", "pelk", "vord", "schi"]}


def invented_text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, invented_text(rng, lang, rng.randint(5, 80)), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "123 !!", None), (903, "中文字", None), (904, "kalomite " * 30_000, None)]
    table = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    filters = language.learn_languages(table.where("doc_id < 200"))
    found = {r["doc_id"]: r for r in language.predict_languages(table, filters).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert found[903]["lang_pred"] in ("aa", "bb") and found[903]["score"] == 0
    assert found[904]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_examples_is_unknown(spark):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    assert language.predict_languages(none, language.learn_languages(none)).first()["lang_pred"] == "und"


@pytest.mark.parametrize("doc_id", ["id", "cast(null as long)"])
def test_samples_thin_copies_like_other_rows(spark, doc_id):
    copies = spark.range(20_000).selectExpr(f"{doc_id} as doc_id", "'one text' as text")
    chance = language.sampling_chance(copies, "text")
    assert 1_700 < copies.where(chance < 0.1).count() < 2_300


def test_many_languages_and_labelled_texts_without_letters(spark):
    """Seventy invented languages, each with an alphabet of its own, and one known only from texts without letters."""
    alphabets = {f"l{i:02}": [chr(0x4E00 + 40 * i + j) for j in range(40)] for i in range(70)}
    rng = random.Random(8)
    rows = [(None, " ".join("".join(rng.choices(letters, k=3)) for _ in range(200)), lang) for lang, letters in alphabets.items() for _ in range(4)]
    rows += [(None, text, lang) for text in ("", " ", "12 !") for lang in ("l00", "void")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_languages(table)
    assert sorted(filters.languages) == [*alphabets, "void"]
    for r in language.predict_languages(table, filters).collect():
        assert r["lang_pred"] == (r["lang"] if len(r["text"]) > 4 else "und")


def test_shares_equal_looking_n_grams_up_in_sets():
    rng = random.Random(9)
    texts = {lang: invented_text(rng, lang, 300) for lang in SYLLABLES}
    known = {lang: language.distinct_grams(text) for lang, text in texts.items()}
    filters = language.LanguageFilters.build(known)
    for text in (invented_text(rng, "aa", 40), texts["aa"][:500] + texts["bb"][:300], "É " + texts["bb"]):
        # The same n-grams, taken from the text one by one.
        data = b" " + bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in text.lower().encode()) + b"  "
        grams = [data[i:i + 4] for i in range(len(data) - 3) if data[i + 1] != 32 and data[i + 2] != 32]
        exact = [sum(int.from_bytes(g, "little") in set(gram.tolist()) for g in grams) / len(grams) for gram in known.values()]
        assert np.allclose(filters.shares(text), exact, atol=0.005)


def test_false_answers_of_full_filters_are_corrected():
    rng = np.random.default_rng(0)
    filters = language.LanguageFilters.build({"full": rng.integers(0, 1 << 32, 900_000).astype(np.uint32), "small": language.distinct_grams("kalomite sukalo")})
    assert filters.false_yes[0] > 0.5
    assert filters.shares("kalomite sukalo")[1] == 1 and filters.shares("grunstav pelkvord schigrun stavpelk")[0] < 0.5


def test_copies_of_a_text_count_once_on_one_side(spark):
    rows = spark.createDataFrame([(i, "en", i % 10) for i in range(500)], "doc_id long, stratum string, text_hash long")
    sides = quality_rules.one_of_each(rows, "text_hash").collect()
    assert sorted(r["text_hash"] for r in sides) == list(range(10))
    assert {r["tuning"] for r in sides} == {True, False}


def test_copies_end_in_few_crowds(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TOGETHER", 16)  # so that a small table has as many stretches as a large one
    rng = np.random.default_rng(6)
    copied, others = rng.normal(size=8), rng.normal(size=(40, 8))
    rows = [(i, copied.tolist()) for i in range(2_000)] + [(2_000 + i, v.tolist()) for i, v in enumerate(others)]
    found = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r["n_links"], r["component_id"]) for r in found.where("vec_id < 2000").collect()} == {(1_999, 0)}
    units = neighbours.unit_vectors(spark.createDataFrame(rows[:2_000], "vec_id long, embedding array<double>"))
    assert neighbours.condense(units, 0.95).select("node").distinct().count() < 8


def quality_rows(rng: random.Random, n: int) -> list[tuple[int, str, int]]:
    """Made-up texts; the poor ones shout or consist of symbols."""
    rows = []
    for i in range(n):
        text, good = invented_text(rng, "aa", rng.randint(60, 120)), rng.random() < 0.7
        rows.append((i, text if good else text.upper() if i % 2 else text.replace(" ", " | "), int(good)))
    return rows


def test_rule_ensemble_on_held_out_texts(spark):
    rows = spark.createDataFrame(quality_rows(random.Random(4), 600), "doc_id long, text string, label int")
    measured = quality_model.with_statistics(rows)
    model = quality_model.fit_rules(measured.where("doc_id < 300"))
    assert 0 < len(model.rules) < 100 and len(model.describe()) == len(model.rules)
    scored = measured.where("doc_id >= 300").select("label", model.score().alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in scored]) > 0.98


def test_rule_ensemble_without_both_labels_gives_the_share(spark):
    rows = spark.createDataFrame([(1, "a b", None), (2, None, 1), (3, "", 1)], "doc_id long, text string, label int")
    measured = quality_model.with_statistics(rows)
    assert measured.select(quality_model.fit_rules(measured).score().alias("s")).distinct().first()["s"] == pytest.approx(0.75)
    none = measured.where("label = 0")
    assert measured.select(quality_model.fit_rules(none).score().alias("s")).first()["s"] == 0.5


def test_counts_equal_the_definition():
    word = re.compile(r"[^\x20\x09-\x0D]+")
    rng = random.Random(6)
    texts = ["", "a", "é # b|c\n\né # b|c\n \n", "x y z x y z x y", "\x85 \x1c"]
    texts += ["".join(rng.choices("ab \n#", k=rng.randint(0, 60))) for _ in range(300)]
    for text in texts:
        words, seen, repeated = word.findall(text), set(), 0
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        for line in text.split("\n"):
            if word.search(line):
                repeated += line in seen
                seen.add(line)
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside))
        assert quality_rules.text_counts(text)[:5] == wanted, text


def test_risk_bound_is_exact():
    # With no rejection in n texts the bound solves (1 - rate) ** n = error.
    assert quality_rules.risk_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01)
    # Published Clopper-Pearson limit for 10 of 100 at 97.5 %.
    assert quality_rules.risk_bound(10, 100, 0.025) == pytest.approx(0.17622, abs=1e-5)
    assert quality_rules.risk_bound(5, 5, 0.05) == 1


def test_cutoffs_reject_poor_texts_and_keep_the_promise(spark):
    rows = spark.createDataFrame(quality_rows(random.Random(8), 3_000), "doc_id long, text string, label int")
    counted = quality_rules.with_counts(rows).selectExpr("*", "'all' AS stratum", "doc_id % 3 = 0 AS tuning").cache()
    cutoffs = quality_rules.certify(counted.where("label = 1 AND doc_id < 2000"))
    assert len(cutoffs) == 1 and cutoffs[0].risk <= quality_rules.MAX_RISK
    new = counted.where("doc_id >= 2000").select("label", quality_rules.rejected(cutoffs).alias("out")).collect()
    assert all(r["out"] for r in new if r["label"] == 0)
    assert np.mean([r["out"] for r in new if r["label"] == 1]) <= 0.02
    few = quality_rules.certify(counted.where("label = 1 AND doc_id < 60"))
    assert few == [] and quality_rules.certify(counted.where("false")) == []


def compare_all(rows: list[tuple[int, list[float] | None]]) -> list[tuple[int, int, int]]:
    units = [None if v is None or None in v or not np.isfinite(v).all() or not np.any(v) else np.array(v) / np.linalg.norm(v) for _, v in rows]
    linked = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and a @ b >= 0.95] for i, a in enumerate(units)]
    group = list(range(len(rows)))
    for _ in rows:
        following = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]
        if following == group:
            break
        group = following
    names = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(linked[i]), names[group[i]]) for i in range(len(rows)))


def test_vector_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    def around(centre: np.ndarray, spread: float, n: int) -> list[np.ndarray]:
        return [centre / np.linalg.norm(centre) + spread * rng.standard_normal(len(centre)) / np.sqrt(len(centre)) for _ in range(n)]

    # Copies, tight and loose crowds (the loose ones lie across the limit), a chain, and vectors of their own.
    vectors = [*around(rng.standard_normal(16), 0.05, 120), *around(rng.standard_normal(16), 0.22, 60), *around(rng.standard_normal(16), 0.3, 40)]
    vectors += [np.array([np.cos(i * 0.25), np.sin(i * 0.25), *[0.0] * 14]) for i in range(12)]
    vectors += [vectors[0] * 3, vectors[0], *rng.standard_normal((300, 16))]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    rows += [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None, *[1.0] * 15]), (9_004, [1e300] * 16), (rows[0][0], rows[0][1])]
    found = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == compare_all(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_a_large_loose_group_loses_no_link(spark):
    rng = np.random.default_rng(5)
    # Cosines of about 0.96: nearly all are linked, but too far apart to be a crowd.
    x = np.eye(64)[0] + 0.2 / 8 * rng.standard_normal((3_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(rows).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == ((x @ x.T >= neighbours.THRESHOLD).sum(1) - 1).tolist()
    assert {r["component_id"] for r in found.values()} == {0}


def test_a_search_that_fails_its_audit_compares_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_ROUNDS", 0)
    monkeypatch.setattr(neighbours, "_COMPARED", 100)
    test_vector_links_equal_comparing_all_pairs(spark)


def test_vectors_of_every_length_are_linked(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.0]), (4, [2.0, 0.0]), (5, [1.0]), (6, [])]
    found = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [
        (0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)]


def test_no_vectors_have_no_links(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.near_duplicate_vectors(none).count() == 0
