"""Language, toxicity, personal data and page text on small made-up rows."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from tidewater.llm import personal_data
from tidewater.llm.language import DICTIONARY_BYTES, identify_languages, learn_dictionaries, predicted_languages
from tidewater.llm.pages import _Site, extract_main_text, lines_of, shared_lines
from tidewater.llm.personal_data import all_spans, mask, mask_personal_data, pattern_spans, train_tagger
from tidewater.llm.tagger import Tagger
from tidewater.llm.toxicity import REJECT_FROM, Lexicon, document_toxicity, learn, score_toxicity


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = predicted_languages(spark, folder).join(labels, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_a_rare_language_leaves_the_others_their_dictionaries(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 5 == 0
    rare = [(-1, "hei maailma", "fi"), (-2, "12 34", "zxx")]  # made up for the test
    dictionaries = learn_dictionaries(docs.where(~held_out).unionByName(spark.createDataFrame(rare, docs.schema)))
    assert {lang: len(raw) for lang, raw in dictionaries.items()} == {"fi": 11} | dict.fromkeys(("de", "en", "es", "fr"), DICTIONARY_BYTES)
    found = identify_languages(docs.where(held_out), dictionaries).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    docs = documents(spark, odd_texts() + [(50, "12 34 !")])
    got = {r.doc_id: r for r in identify_languages(docs, learn_dictionaries(docs)).collect()}
    assert {d for d, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 50}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(docs, {}).where("lang_pred = 'und'").count() == docs.count()


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def test_lexicon_finds_all_words_one_edit_away():
    terms = [w + "zz" + v for w, v in zip(words(3, 40), words(4, 40), strict=True)]
    terms = [t for t in terms if len(t) >= 6]
    lexicon = Lexicon(terms)
    rng = np.random.default_rng(1)
    for term in terms:
        for _ in range(20):
            at, letter = int(rng.integers(0, len(term))), "abcdz"[int(rng.integers(0, 5))]
            for word in (term[:at] + letter + term[at + 1 :], term[:at] + term[at + 1 :], term[:at] + letter + term[at:], term[:at] + "qq" + term[at:]):
                want = 2 if word in terms else int(any(one_edit_apart(word, t) for t in terms))
                assert lexicon.find(word) == want, (word, term)


def test_short_terms_are_found_misspelt():
    for term in ("scum", "idiot"):
        lexicon = Lexicon([term], innocent=["sum"])
        for at in range(len(term)):
            for word in (term[:at] + term[at + 1 :], term[:at] + "x" + term[at + 1 :], term[:at] + "x" + term[at:], term + "x"):
                assert lexicon.find(word) == int(word != "sum"), word


def test_texts_with_misspelt_terms_only_are_toxic(spark):
    # All texts are made up for the test; no term is misspelt in those that are learned from.
    terms = ["idiot", "trash", "loser", "scum", "worthless"]
    texts = [" ".join([*words(i, 20), *(terms[i // 4 % 5 :][:2] if i % 4 == 0 else ["oser"]), *words(i + 1000, 20)]) for i in range(400)]
    docs = documents(spark, texts)
    model = learn(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    assert model.lexicon.terms == set(terms)
    tried = documents(spark, ["you idoit idot, trsh and scumm", "worthles losr, worthlesss scun", "oser oser oser oser", "a plain text"])
    got = {r.doc_id: r.toxicity >= REJECT_FROM for r in score_toxicity(tried, model).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False}


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.8
    assert np.mean(clean) < 0.02


def test_toxicity_without_labels_and_of_odd_texts(spark):
    docs = documents(spark, odd_texts()).withColumnRenamed("source", "toxicity")
    model = learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    got = score_toxicity(docs, model).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.toxicity <= 1 for r in got)


def test_patterns():
    text = "Write to a.b@mail.example.com or +1 (017) 555-7713; 4111 1111 1111 1111, 10.0.0.255, 10.0.0.256."
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713"),
    ]


def test_patterns_equal_a_plain_search():
    """Random made-up texts of the signs that addresses and numbers consist of."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
        return {
            "email": True, "ip": kind == "ip" and max(map(int, text.split("."))) <= 255, "phone": 8 <= len(digits) <= 15,
            "card": 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
        }[kind]

    rng, found = np.random.default_rng(4), set()
    for signs in ("a@._%", "12.", "0123456789 -", "+123 ()-.", "a1@.+-_ \n"):
        for _ in range(1500):
            text = "".join(rng.choice(list(signs), 60))
            expected = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if passes(k, m[0])]
            assert pattern_spans(text) == expected, text
            found |= {kind for kind, *_ in expected}
    assert found == set(plain)


@pytest.mark.parametrize("sign", ["7", "x", "a.", "1.", "+1", "a@", "1 "])
def test_unbroken_runs_take_linear_time(sign):
    begin = time.process_time()
    pattern_spans(sign * (1_000_000 // len(sign)) + "@")
    assert time.process_time() - begin < 5


def test_tagger_slopes_match_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger.new(6, 3, 4, rng)
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    chars, tags = rng.integers(0, 6, (5, 7)), rng.integers(0, 3, (5, 7))
    for name, slope in tagger.gradients(chars, tags)[1].items():
        weight, at = tagger.weights[name], tuple(rng.integers(0, n) for n in slope.shape)
        loss, value = [], weight[at]
        for step in (1e-5, -1e-5):
            weight[at] = value + step
            loss.append(tagger.gradients(chars, tags)[0])
        weight[at] = value
        assert slope[at] == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)


@pytest.fixture(scope="module")
def tagger():
    rng = np.random.default_rng(2)
    texts = []
    for i in range(400):
        a, b, c, d = rng.integers(0, 10, (4, 4))
        number = f"+1 ({a[0]}{a[1]}{a[2]}) 555-{''.join(map(str, b))}"
        other = [f"{c[0]}.{c[1]}", f"in {''.join(map(str, d))}", f"w{c[0]}@mail{d[0]}.example.com"][i % 3]
        texts.append(" ".join([*words(i, 1 + i % 17), number, *words(i + 1, 5), other, *words(i + 2, 4)]))
    return train_tagger(texts)


def test_tagger_adds_what_patterns_miss(tagger):
    text = "abc de " * 20 + "(017) 555-7713 fed cab"
    [(base, spans)] = all_spans([text], tagger)
    assert base == []
    assert [text[a:b] for _, a, b in spans] == ["(017) 555-7713"]


def test_copies_count_once_in_the_taggers_sample(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "train_tagger", sorted)
    texts = [f"call {i}" for i in range(5)]
    assert personal_data.learn_personal_data(documents(spark, texts * 20), limit=5) == texts


def test_masking(spark, tagger):
    assert mask("to a@b.c now", [("email", 3, 8), ("email", 5, 8)]) == "to [email] now"
    docs = documents(spark, [*odd_texts(), (90, "from 10.0.0.1 on")])
    got = sorted(((r.doc_id, r.text) for r in mask_personal_data(docs, tagger).collect()), key=str)
    assert got == sorted([*odd_texts(), (90, "from [ip] on")], key=str)


PAGE = """<html><head><title>t</title><style>p {{}}</style></head><body><nav><a href=/>Home</a></nav>
<div>Site news: {0}</div><div class="cookie-notice">Cookies {1}</div><div>Everywhere the same</div>
<article><h1>Story {1}</h1><p>One &amp; <b>two</b><p>three<br>four<script>var x = "</p>";</script></p>
<div class="comments">Reader {1} says</div></article><form>Search {1}</form><footer>&copy; {1}</footer></body></html>"""


def test_page_text(spark):
    rows = [(i, f"https://host.example/{i}.html?x={i}", PAGE.format("all", i)) for i in range(4)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://plain.example/a", "just <i>text</i> &lt;here&gt; <")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in range(4)} == {i: f"Story {i}\nOne & two\nthree four" for i in range(4)}
    assert (got[10], got[11], got[12]) == ("", "", "just text <here>")


@pytest.mark.parametrize("wrapper", ["form", "div class='layout with-sidebar'", "div id=page class=no-header", "div class='widget'"])
def test_an_article_stays_whatever_is_around_it(wrapper):
    page = f"<{wrapper}><nav>Menu</nav><article><p class=share>Share<p>Story<ol class=comments><li><article>Reader</article></ol></article>"
    page += f"<div class=sidebar><article>Teaser</article></div></{wrapper.split()[0]}>"
    assert [x.text for x in lines_of(page) if not x.set_apart] == ["Story"]


def test_unmarked_pages_lose_their_common_lines(spark):
    rows = [(i, f"http://h.example/{i}", f"<div>Welcome</div><div>Text {i}</div><div>Good bye</div>") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["Text 0", "Text 1", "Text 2"]


@pytest.mark.parametrize("order", ["aaab", "baaa", "aaa", "baab", "aabb"])
def test_copies_of_unmarked_pages_keep_their_text(spark, order):
    story = {"a": "The river rose over night", "b": "A bakery opens in the old mill"}  # made up for the test
    page = "<div>Welcome</div><div>{}</div><div>{}</div>"
    rows = [(i, f"http://h.example/{i}", page.format(story[c], "" if i % 2 else i)) for i, c in enumerate(order)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(story[c] in got[i] for i, c in enumerate(order))
    if len(set(order)) > 1:
        assert not any("Welcome" in text for text in got.values())


def test_many_copies_wait_for_another_page():
    """Made-up pages: 25 million characters of near copies, then a page with the same template."""
    site, story = _Site(), "The river rose over night. " * 4000
    pages = [f"<div>Welcome</div><div>{story}</div><div>{i // 2}</div>" for i in range(480)] + ["<div>Welcome</div><div>A bakery opens</div>"]
    got = [row for i, page in enumerate(pages) for row in site.add(i, "", lines_of(page))] + list(site.end())
    assert got == [(i, "", f"{story.strip()}\n{i // 2}") for i in range(480)] + [(480, "", "A bakery opens")]


def test_shared_lines():
    assert shared_lines(["a", "b", "c", "a"], ["b", "a", "c", "a"]) in ({0, 2, 3}, {1, 2, 3})
    assert lines_of("") == []
