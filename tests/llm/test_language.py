import math
import os
import random

import numpy as np
import pytest

from harvestframe.llm import language

WORDS = {"en": "the water and house with people think over right should great",
         "de": "der wasser und haus mit leute denken über recht sollte gross",
         "fr": "le eau et maison avec gens penser sur droit devrait grand"}


def all_cuts(word, prob):
    if not word:
        return 1.0
    return sum(prob.get(word[:k], 0) * all_cuts(word[k:], prob)
               for k in range(1, len(word) + 1))


def test_forward_pass_sums_all_cuts():
    draw = random.Random(0)
    pieces = ["▁", "▁a", "a", "b", "c", "ab", "bc", "abc", "cab", "▁ab", "bcab", "bcabcabc"]
    prob = {p: draw.random() / 5 for p in pieces}
    index = {p: i + 2 for i, p in enumerate(pieces)}
    table = np.array([[0.0], [0.01], *[[prob[p]] for p in pieces]])
    words = ["a", "abc", "cabcab", "b", "abxc", "bcabcabcab"]
    got = {}
    for part, ids in language.lattices(words, index):
        got |= dict(zip(part.tolist(), language.forward(ids, table)[:, -1, 0].tolist(), strict=True))
    for i, word in enumerate(words):
        assert got[i] == pytest.approx(all_cuts("▁" + word, prob | {"x": 0.01}))


def test_vocabulary_keeps_its_long_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert max(map(len, language.read_vocabulary(path))) > 10


def test_fitting_raises_the_likelihood():
    index = {p: i + 2 for i, p in enumerate(["▁", "▁th", "e", "th", "t", "h", "ing", "i", "n", "g"])}
    words, counts = ["the", "thing", "het"], np.array([9.0, 5.0, 1.0])

    def likelihood(rounds):
        prob = language.fit_pieces(words, counts, index, rounds)[:, None]
        return sum(counts[p] @ np.log(language.forward(ids, prob)[:, -1, 0])
                   for p, ids in language.lattices(words, index))

    assert likelihood(1) < likelihood(3) <= likelihood(8) + 0.5
    assert math.isclose(language.fit_pieces(words, counts, index).sum(), 1)


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS[lang].split(), k=12)), lang)
            for i in range(300) for lang in [draw.choice(list(WORDS))]]
    odd = [(900, None, "en"), (901, "", "de"), (902, "12 + 3 = !?", "fr"), (903, "wasser " * 20_000, None),
           (903, "wasser " * 20_000, None), (904, "x" * 5_000, "en"), (905, "Ελληνικά", None)]
    table = spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id long, text string, lang string, score string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = language.identify_languages(table, path).collect()
    assert len(out) == len(rows) + len(odd)
    got = {r.doc_id: r for r in out}
    held = [(got[i].lang_pred, lang) for i, _, lang in rows if got[i].held_out]
    assert len(held) > 30 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in out)


def test_nothing_to_learn_from(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert language.identify_languages(documents(), path).count() == 0


def test_signs_are_no_letters():
    assert language.words_of("½ ² ① 12_") == []
    assert language.words_of("Über½drei a²b") == ["über", "drei", "a", "b"]
