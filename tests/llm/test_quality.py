"""Quality rules: measures against plain Python, and verdicts on good and bad texts made up for the tests."""

import math
from collections import Counter, defaultdict

import pytest
from brute import prose, words

from offerlens.llm import quality

# Ordinary pages, written for the tests.
ENGLISH = ("When I was a boy my father kept a small shop near the harbour, and most of what I know about people I learned "
           "behind that counter. Fishermen came in before dawn for tobacco and coffee. They said little, paid what they "
           "owed, and went out again into the dark. Later in the morning the women arrived with their baskets and their "
           "news, and then the place was full of talk until noon. My father listened to everyone but repeated nothing. He "
           "told me once that a shop is only worth as much as the trust that people put in it, and that trust, unlike "
           "flour or rope, cannot be ordered from the city. ")
DUTCH = ("Het huis van de oude man staat op een heuvel buiten de stad. Hij woont daar al meer dan veertig jaar, samen met "
         "zijn hond en twee katten. Elke ochtend loopt hij naar de bakker om vers brood te halen, en daarna drinkt hij "
         "koffie bij het raam. ")
POLISH = ("Stary dom stoi na wzgórzu za miastem i od lat należy do tej samej rodziny. Każdego ranka gospodarz idzie do "
          "piekarni po świeży chleb, a potem pije kawę przy oknie. Latem przyjeżdżają wnuki, które pomagają mu w ogrodzie. ")
RUSSIAN = ("Старый дом стоит на холме за городом и уже много лет принадлежит одной семье. Каждое утро хозяин идёт в "
           "булочную за свежим хлебом, а потом пьёт кофе у окна. Летом приезжают внуки, и они помогают ему в саду. ")


@pytest.fixture(scope="module")
def references(spark, sf001):
    return quality.corpus_references(spark, sf001)


def _page(sentences, lang):
    """Over 100 words; a new word after every six keeps runs from repeating."""
    found = (sentences * 4).split()[:130]
    return " ".join(w if i % 6 else f"{prose(i, 1)} {w}" for i, w in enumerate(found)), lang


def _judged(spark, texts, references):
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    return {r.doc_id: r for r in quality.judge_quality(docs, references).select("row.doc_id", "*").collect()}


def test_measures(spark, references):
    base = prose(1, 120)
    texts = [None, "", " \t\n", "one", "a b", "a b", "É è\n\n\nß 東京  end ", "x" * 5000, base, base, f"{base} {base}",
             prose(3, 60) + "\n" + base + "\n#*x\n#*x", prose(5, 9000)]
    rows = [(i, t, "en" if i % 3 else None, "n") for i, t in enumerate(texts)]
    rows += [rows[8], (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string").repartition(3)

    def measures(text):
        found, places, covered = words(text), defaultdict(list), set()
        for i in range(len(found) - 7):
            places[tuple(found[i:i + 8])].append(i)
        for starts in places.values():
            if len(starts) > 1:
                covered.update(j for i in starts for j in range(i, i + 8))
        lines = [s for s in (text or "").split("\n") if words(s)]
        return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))

    got = quality.judge_quality(docs, references).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((i, *measures(t)) for i, t, *_ in rows)
    assert quality.judge_quality(docs.limit(0), references).count() == 0


def test_references_and_distance_equal_plain_counts(spark):
    texts = ["The cat, the DOG and (the) cow. " * 5, "A dog. And a cat! " * 7]
    docs = [(i, texts[i % 2], "en") for i in range(40)] + [(90, "le chat", "fr"), (91, None, "en"), (92, "x", None)]
    labels = [(i, 1) for i in range(30)] + [(i, 0) for i in range(30, 40)] + [(90, 1), (91, 1), (92, 1), (None, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = quality.measure_references(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert list(found) == ["en"]  # one French document is too few
    plain = Counter((w[:-1] if w[-1] in ".,!" else w).lower() for t in texts for w in words(t))
    ranked = sorted(plain.items(), key=lambda x: (-x[1], x[0]))
    assert found["en"].words == [w for w, _ in ranked]
    shares = [n / sum(plain.values()) for _, n in ranked] + [0.0]
    assert found["en"].word_shares == pytest.approx(shares)
    characters = "".join(texts)
    assert found["en"].class_shares[1] == pytest.approx(sum(c.isupper() for c in characters) / len(characters))

    text = "the dog " * 60
    judged = _judged(spark, [(text, "en"), (text, "fr"), (text, None)], found)
    own = [0.5 if w in ("the", "dog") else 0.0 for w, _ in ranked] + [0.0]
    distance = math.sqrt(sum(p * math.log2(2 * p / (p + q)) if p else 0 for a, b in zip(own, shares)
                             for p, q in ((a, b), (b, a))) / 2)
    assert judged[0].word_distance == pytest.approx(distance)
    assert judged[1].word_distance is None and judged[2].class_distance is None


def test_every_good_document_counts(spark):
    n = 25_000
    docs = spark.range(n).selectExpr("id as doc_id", "concat('the w', id) as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "1 as quality")
    found = quality.measure_references(docs, labels.union(labels))["en"]
    assert found.words[0] == "the" and found.word_shares[1] == pytest.approx(1 / (2 * n))


def test_good_pages_are_kept_in_any_language(spark, references):
    texts = [(ENGLISH, "en"), _page(DUTCH, "nl"), _page(POLISH, "pl"),
             _page(RUSSIAN, "ru"), _page(DUTCH, None)]
    judged = _judged(spark, texts, references)
    assert min(r.n_words for r in judged.values()) >= quality.MIN_WORDS_COMPARED
    assert [judged[i].kept for i in range(5)] == [True] * 5, judged
    assert judged[0].word_distance is not None


@pytest.mark.parametrize("lang", ["en", "de", "fr", "es"])
def test_junk_is_rejected(spark, references, lang):
    made_up = prose(8, 150).split()
    texts = ["BUY!! " + " ".join(made_up).upper(), " | ".join(made_up), " ".join(w + "***" for w in made_up),
             ". ".join(prose(i, 12).capitalize() for i in range(50)) + " die end.", "too short", "", None]
    judged = _judged(spark, [(t, lang) for t in texts], references)
    assert not any(r.kept for r in judged.values())
    assert [judged[i].base_failed for i in range(7)] == [False] * 4 + [True] * 3


def test_no_labels_leave_the_base_rules(spark):
    docs = spark.createDataFrame([(1, prose(1, 150), "en")], "doc_id long, text string, lang string")
    none = quality.measure_references(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none == {}
    assert quality.judge_quality(docs, none).first().kept
