import random

from blotter.llm.spelling import FORM_RATIO, document_words, pivots, spelling_variants

SCHEMA = "word string, n long"


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= FORM_RATIO * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Made-up words over few letters, so that pairs repeat within words and many words are near.
    draw = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(7, 12)))
        counts[word] = draw.choice([2, 30, 400, 5000])
        for _ in range(6):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b", "éa", "ab"]) + word[at + 1 :]
            counts[word] = draw.choice([1, 2, 30, 400])
    rows = [(w, n // 2) for w, n in counts.items()] + [(w, n - n // 2) for w, n in counts.items()] + [(None, 5), ("a" * 20_000, 3)]
    counts["a" * 20_000] = 3
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == expected(counts)


def test_forms_lead_through_several_words_to_a_root(spark):
    words = [("lettering", 5000), ("letterin", 400), ("letteri", 30), ("lettery", 2), ("unrelated", 9)]
    got = {r["word"]: r["root"] for r in spelling_variants(spark.createDataFrame(words, SCHEMA)).collect()}
    assert got == {"lettering": "lettering", "letterin": "lettering", "letteri": "lettering", "lettery": "lettering", "unrelated": "unrelated"}


def test_an_empty_table_gives_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ d'Or or7OR", 0), (1, None, 0), (None, "", 0), (None, "x X", 0)], "doc_id long, text string, n int")
    got = sorted(map(tuple, document_words(docs).collect()), key=repr)
    assert got == sorted([(1, "Été", 1), (1, "ÉtÉ", 1), (1, "d", 1), (1, "or", 3), (None, "x", 2)], key=repr)


def test_pivots_are_the_rarest_two_that_do_not_overlap():
    draw = random.Random(3)
    for _ in range(200):
        prefix = [(at, draw.randint(1, 9)) for at in sorted(draw.sample(range(1, 12), draw.randint(3, 6)))]
        weight = dict(prefix)
        least = min(weight[a] + weight[b] for a in weight for b in weight if b > a + 1)
        a, b = sorted(pivots(prefix))
        assert b > a + 1 and weight[a] + weight[b] == least
