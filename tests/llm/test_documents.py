"""Every operator on small documents against a plain version of its rule, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import byte_pairs, licenses, line_rules, line_windows, mixing, near_duplicates, passages, personal_data, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, row string, kept string"


def texts():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)]

    def prose(n):
        words = [str(w) for w in rng.choice(vocabulary, n)]
        return "\n".join(" ".join(words[i : i + 9]) + "." for i in range(0, n, 9))

    first, second = prose(120), prose(200)
    passage = prose(45)
    near = first.replace(first.split()[60], "changed", 1)
    return [
        None, "", " \n\t ", "one", "one", "Four words are here", first, first, near, near.upper().replace("W", "w"),
        second, prose(70) + "\n" + passage + "\n" + prose(70), passage, "same same same " * 40, second + "\n" + second,
        "naïve café — 日本語 \U0001f600 don't 12,345  　x", "a" * 50_000, prose(20_000),
        "Ask jo.b@site.example.com or +1 (269) 555-3296, 10.20.30.40, 4111 1111 1111 1111. Again (269) 555-3296",
        "Released under the MIT License.\nMenu | Home | About | Contact | Help",
    ]  # made-up texts, addresses and numbers


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["b", None, "a"][i % 3], len(t or ""), "x", "x", "x") for i, t in enumerate(texts())]
    rows.append((None, "a row without an id that is kept as it is", None, None, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_line_rules(docs, empty):
    found = by_id(line_rules.with_line_verdict(docs).select("doc_id", "verdict.*"))
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert measures == tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert found[6]["kept"] and not found[13]["kept"]
    assert line_rules.clean_documents(docs).columns == docs.columns
    assert line_rules.with_line_verdict(empty).count() == 0


def test_lines_fail_by_rule(spark):
    lines = ["This ends well.", "", "no end", "Home | About us | Contact", "BUY!! NOW!! HERE!!", "Please log in."]
    judged = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", line_rules.line_passes(F.col("line")).alias("ok"))
    assert [r["ok"] for r in judged.orderBy("n").collect()] == [True, True, False, False, False, False]


def test_lines_of_many_languages(spark):
    clean = ["今日は雨が降っています。明日は晴れるでしょう", "यह एक सामान्य वाक्य है।", "هل هذا سؤال عادي؟", "Er ging nach oben.", "Elle lira la suite du roman."]
    furniture = ["Tous droits réservés.", "Unsere Datenschutzerklärung.", "Política de privacidad.", "Haga clic aquí."]
    rows = [(line, True) for line in clean] + [(line, False) for line in furniture]
    judged = spark.createDataFrame(rows, "line string, stays boolean").select("line", "stays", line_rules.line_passes(F.col("line")).alias("ok"))
    assert [r["line"] for r in judged.collect() if r["ok"] != r["stays"]] == []


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (1 + i * 37 % 90), None if i % 5 == 4 else f"s{i % 5 % 3}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixed_copies(table).cache()
    per_source = mix.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 90 for r in per_source)
    assert sum(r["target"] for r in per_source) == pytest.approx(1.5 * sum(r["source_size"] for r in per_source))
    assert mix.agg(F.max("copies")).first()[0] <= 2
    again = mixing.mixed_copies(table.repartition(7))
    assert {r["doc_id"]: r["copies"] for r in again.collect()} == {r["doc_id"]: r["copies"] for r in mix.collect()}
    assert mixing.mixed_copies(empty).count() == 0


def test_mix_of_odd_documents(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mixed_copies(docs).count() == docs.count()


def test_repeated_lines(docs, empty):
    found = by_id(line_windows.with_line_removal(docs).select("doc_id", "removal.*"))
    seen = set()
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        worded = [k for k, line in enumerate(lines) if WORD.search(line)]
        removed = set()
        for window in zip(worded, worded[1:], worded[2:], strict=False):
            key = tuple(lines[k] for k in window)
            removed |= set(window) if key in seen else set()
            seen.add(key)
        assert (found[i]["removed"] or []) == sorted(removed)
        assert (found[i]["text"] or "") == "\n".join(line for k, line in enumerate(lines) if k not in removed)
    assert line_windows.remove_repeated_lines(docs).columns == docs.columns
    assert line_windows.with_line_removal(empty).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def families(sets):
    family = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((family[i], family[j]))
                family = {k: low if v == high else v for k, v in family.items()}
    return family


def test_near_duplicates(docs, empty):
    found = by_id(near_duplicates.near_duplicates(docs))
    sets = {i: shingles(t) for i, t in enumerate(texts())}
    expected = families(sets)
    assert {i: (found[i]["n_shingles"], found[i]["component_id"]) for i in sets} == {i: (len(sets[i]), expected[i]) for i in sets}
    assert found[None]["kept"]
    assert near_duplicates.first_of_each_family(docs).columns == docs.columns
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_links_join_all_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 60, 100).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(100) < rng.uniform(0, 0.12), rng.integers(0, 1 << 60, 100).astype(np.uint64), base)) for _ in range(60)]
    expected = families({i: set(s.tolist()) for i, s in enumerate(sets)})
    family = {i: i for i in range(60)}
    for a, b in near_duplicates.linked_forest(np.arange(60), sets):
        low, high = sorted((family[a], family[b]))
        family = {k: low if v == high else v for k, v in family.items()}
    assert family == expected


def test_corpus_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(200)]
    changed = ["changed" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # 176 of 216 shingles in common
    pair = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.near_dedup(spark, pair, "").collect()] == [1]
    assert near_duplicates.near_duplicates(pair).where("kept").count() == 2


def test_byte_pairs_equal_ranked_merges(docs, empty):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PRE_TOKEN, mergeable_ranks={w: i for i, w in enumerate(ranks)}, special_tokens={})
    found = by_id(byte_pairs.with_decoded(byte_pairs.encoded(docs)))
    for i, text in enumerate(texts()):
        assert found[i]["ids"] == plain.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert byte_pairs.encoded(empty).count() == 0


def test_corpus_ids_come_with_their_text(spark, docs):
    found = by_id(corpus_pipeline.token_ids(spark, docs, ""))
    assert all(bytes(found[i]["decoded"]) == (text or "").encode() for i, text in enumerate(texts()))


def test_passages(docs, empty):
    found, seen = by_id(passages.without_repeated_passages(docs)), set()
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert hashlib.sha256(found[i]["text"].encode()).digest() == hashlib.sha256(left.encode()).digest()
    assert passages.without_repeated_passages(empty).count() == 0


def test_no_index_holds_copies_of_a_common_window(spark, monkeypatch):
    """A passage in ever new surroundings, with a low limit for common anchors."""
    passage = [f"p{i}" for i in range(40)]
    rows = [(d, " ".join([f"a{d}_{i}" for i in range(25)] + passage + [f"b{d}_{i}" for i in range(25)])) for d in range(30)]
    index = passages.repeated_windows

    def without_copies(segments):
        runs = [run[i : i + 160] for run in segments["run"] for i in range(0, len(run) - 152, 8)]
        assert max(Counter(runs).values()) <= 3
        return index(segments)

    monkeypatch.setattr(passages, "COMMON_ANCHOR", 3)
    monkeypatch.setattr(passages, "repeated_windows", without_copies)
    found = by_id(passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[d]["n_removed"] for d in range(30)] == [0] + [40] * 29


def test_token_files_round_trip(spark, docs, empty):
    named = docs.where("doc_id IS NOT NULL")
    folder = token_files.shared_folder(spark, "test")
    found = by_id(token_files.token_checksums(token_files.write_token_files(named, folder), folder))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    start = 0
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), crc)
        start += len(ids)
    assert token_files.write_token_files(empty, folder).count() == 0


def test_words_are_encoded_as_in_their_texts():
    """Made-up strings of letters, marks and spaces that normalise, lower-case or part in unusual ways."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer_json = f.read()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    signs = [*"aZé\u0130\u03a3\u03c3ß\u0338\u0307\ufb1d\u1100\uac00½1'.,;!?$<>- \n\u3000", "'s", "</w>", "<|endoftext|>"]
    pick = random.Random(7)
    odd = ["".join(pick.choices(signs, k=pick.randint(0, 20))) for _ in range(5000)]
    found = token_files.word_encoder(tokenizer_json, np.dtype("<u2"))(odd)
    for text, ids in zip(odd, found, strict=True):
        assert np.frombuffer(ids, dtype="<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_personal_data(docs, empty):
    found = by_id(personal_data.personal_data(docs))
    text = texts()[18]
    kinds = {(s["kind"], text[s["from"] : s["to"]]) for s in found[18]["base_spans"]}
    assert kinds == {
        ("email", "jo.b@site.example.com"), ("phone", "+1 (269) 555-3296"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"),
    }  # made-up data
    assert all(set(map(tuple, r["base_spans"])) <= set(map(tuple, r["spans"])) for r in found.values())
    assert personal_data.personal_data(empty).count() == 0


def plain_finds(text):
    """(kind, from, to) by the patterns alone, one kind after the other."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text) if right(kind, m.group())]


def test_patterns_equal_plain_ones():
    draw = random.Random(6)
    pieces = ["+1 ", "a.b", "@", "x-y", ".", "-", " ", "4111 1111 1111 1111", "12", "255", "256", "0", "(", ")", "\n", "é", "5555555555554444", "10.0.0.1"]
    for _ in range(20_000):  # made-up data
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        found = [(personal_data.KINDS[kind], start, end) for kind, start, end in personal_data.pattern_spans(text)]
        assert found == plain_finds(text), text


def test_training_texts_are_few_and_differ(spark):
    rows = spark.range(30_000).selectExpr("CASE WHEN id % 3 = 0 THEN 'copy 1' ELSE concat('text ', id) END AS text")
    chosen = personal_data.training_texts(rows, 500)
    assert len(chosen) == len(set(chosen)) == 500
    assert sorted(personal_data.training_texts(rows.where("text < 'text 10003'"), 500)) == sorted(
        r["text"] for r in rows.where("text < 'text 10003'").distinct().collect()
    )


def test_field_finds_a_shortened_number():
    sample = [f"call +1 ({200 + i}) 555-{1000 + i} or write a.{i}@mail.example.com by {i} May" for i in range(200)]  # made-up numbers
    field = personal_data.fit_field(sample)
    text = "call +1 (269) 555-3296 today, 12 times. Or (269) 555-3296"
    (added,) = personal_data.added_spans(field, [text], [personal_data.pattern_spans(text)])
    assert [text[a:b] for _, a, b in added] == ["(269) 555-3296"]


def test_license_notices(docs, empty):
    found = licenses.license_notices(docs).collect()
    assert [(r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in found] == [(19, "MIT", 0, 4)]
    assert licenses.license_notices(empty).count() == 0


def test_changed_license_text_is_found(spark):
    name, text = licenses.TEMPLATES[4]
    changed = "Some words first. " * 30 + text.replace("obtaining", "getting") + " And more words." * 30
    (found,) = licenses.license_notices(spark.createDataFrame([(1, changed)], "doc_id long, text string")).collect()
    assert found["license"] == name and 0.8 <= found["containment"] < 1


def test_related_licenses_are_told_apart(spark):
    """Notices as authors write them, alone and one after the other."""
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    notices = [
        ("GPL-2.0", gnu.format("General Public License", "2")),
        ("GPL-3.0", gnu.format("General Public License", "3")),
        ("LGPL-3.0", gnu.format("Lesser General Public License", "3")),
        ("AGPL-3.0", gnu.format("Affero General Public License", "3")),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"),
        ("ISC", licenses.TEMPLATES[[name for name, _ in licenses.TEMPLATES].index("ISC") + 2][1]),
        ("CC0-1.0", "The author has waived all copyright and related or neighboring rights to this work."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ]
    rows = [(i, text) for i, (_, text) in enumerate(notices)] + [(99, "\n".join(text for _, text in notices))]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in found if r["doc_id"] != 99} == {i: name for i, (name, _) in enumerate(notices)}
    together = sorted((r["first_word"], r["license"]) for r in found if r["doc_id"] == 99)
    assert [name for _, name in together] == [name for name, _ in notices]
    assert len(found) == 2 * len(notices)


def test_each_license_template_is_its_own_best_match(spark):
    rows = [(i, text) for i, (_, text) in enumerate(licenses.TEMPLATES)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)]
