"""Spelling families agree with a brute-force pairwise link test and union-find."""

import unicodedata

import pytest

from blotter.plans.spelling import key_spelling_groups, spelling_groups


def form(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalpha())


def linked(a, b):
    fa, fb = form(a), form(b)
    if not fa or not fb:
        return False
    if fa == fb:
        return True
    wa, wb = a.split(" "), b.split(" ")
    if len(wa) != len(wb):
        return False
    for x, y in zip(wa, wb):
        x, y = form(x), form(y)
        if x == y:
            continue
        short, long = sorted((x, y), key=len)
        if len(short) < 4 or not long.startswith(short):
            return False
    return True


def brute_force(keys):
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if linked(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


# Made-up report keys for the test: near spellings, accents, short words,
# punctuation-only keys and mixed-direction prefixes.
KEYS = [
    "crim mischief",
    "criminal mischief",
    "criminal mischief ",
    "crime mischief",
    "crimi misc",
    "criminal misc",
    "non-criminal",
    "non - criminal",
    "cafe / bakery",
    "café / bakery",
    "the",
    "thef",
    "theft",
    "thefts",
    "---",
    "...",
    "street",
    "street ",
    "st",
    "crim mis",
    "crimi mischief",
]


def test_matches_brute_force(spark):
    df = spark.createDataFrame([("location", k) for k in KEYS], "report string, key string")
    got = {r["key"]: (r["group"], r["size"]) for r in spelling_groups(df).collect()}
    assert got == brute_force(KEYS)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_matches_brute_force_on_report_keys(spark, request, tables):
    source = request.getfixturevalue(tables)
    result = key_spelling_groups(spark, source).collect()
    for report in ["type", "location"]:
        keys = sorted(r["key"] for r in result if r["report"] == report)
        got = {r["key"]: (r["group"], r["size"]) for r in result if r["report"] == report}
        assert got == brute_force(keys)


def test_long_keys_and_long_chains_finish(spark):
    words = [f"street{'abcdefghij'[i % 10]}" for i in range(30)]
    chain = ["abcd" + "e" * i for i in range(1000)]
    keys = [("type", " ".join(words)), ("type", " ".join(w[:4] for w in words)), *[("location", k) for k in chain]]
    groups = spelling_groups(spark.createDataFrame(keys, "report string, key string"))
    assert sorted({(r["report"], r["size"]) for r in groups.collect()}) == [("location", 1000), ("type", 2)]
