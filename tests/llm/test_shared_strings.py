import random
from collections import Counter

import numpy as np
import pandas as pd

from blotter.llm import shared_strings
from blotter.llm.shared_strings import CORE_BYTES, WINDOW_BYTES, merged_transforms, shard_transform, without_shared_strings

SCHEMA = "doc_id long, text string, kept string, row int"


def expected(texts):
    """Bytes left, bytes removed and stretches removed, by comparing all windows."""
    windows = Counter(t[i : i + WINDOW_BYTES] for t in texts for i in range(len(t) - WINDOW_BYTES + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - WINDOW_BYTES + 1):
            if windows[t[i : i + WINDOW_BYTES]] > 1:
                gone[i : i + WINDOW_BYTES] = True
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    return out


def made_up_texts():
    draw = random.Random(2)

    def prose(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))

    passage, other = prose(900), prose(350)
    near = passage[:300] + "X" + passage[301:]
    texts = [None, "", "short", prose(800), passage, prose(50) + passage + prose(30), near + other, other + prose(9) + other]
    texts += [prose(20) + passage[k : k + 420] + prose(20) for k in range(0, 480, 37)]
    return texts + ["a" * 3000, "ab" * 700, prose(500) * 2, prose(60) + "a" * 399]


def test_strings_equal_a_comparison_of_all_windows(spark):
    texts = made_up_texts()
    rows = [(i // 2 if i < 8 else None, t, "k", 1) for i, t in enumerate(texts)]
    got = without_shared_strings(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    want = [(r[0], *e) for r, e in zip(rows, expected([(t or "").encode() for t in texts]))]
    assert sorted(((r[0], *r[1:4], bytes(r["kept"])) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_an_empty_table_gives_no_documents(spark):
    assert without_shared_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_merged_transforms_order_the_suffixes_of_all_shards():
    draw = random.Random(4)
    shards = []
    for _ in range(5):
        strings = {tuple(draw.choice((1, 2)) for _ in range(draw.randint(1, 30))) for _ in range(8)}
        shards.append(np.array([c for s in strings for c in (*s, 0)]))
    transforms = [shard_transform(s) for s in shards]
    interleave, alike = merged_transforms([t[1:] for t in transforms], 6)
    suffixes = []
    for number, (shard, (order, _, _)) in enumerate(zip(shards, transforms)):
        for at in order.tolist():
            rest = shard[at : at + 6].tolist()
            ends = rest.index(0) if 0 in rest else None
            suffixes.append((rest if ends is None else rest[:ends], None if ends is None else (number, at + ends)))
    in_order = [suffixes[i] for i in interleave]
    assert all(a[0] <= b[0] for a, b in zip(in_order, in_order[1:]))
    assert [bool(x) for x in alike[1:]] == [a == b for a, b in zip(in_order, in_order[1:])]


def test_segments_are_compared_across_shards(monkeypatch):
    monkeypatch.setattr(shared_strings, "SHARD_SYMBOLS", 200)
    draw = random.Random(6)
    side = WINDOW_BYTES - CORE_BYTES
    rows, texts = [], []
    for i in range(60):
        before, after = (bytes(draw.choice(b"ab") for _ in range(n)) for n in (3, 3))
        around = b"x" * (side - 3) + before, after + b"y" * (side - 3)
        rows.append((i, 0, 7, i, True, side, b"".join(around)))
        texts.append(around[0] + b"#" * CORE_BYTES + around[1])
    columns = ["row", "at", "core", "seal", "once", "before", "around"]
    table = pd.DataFrame(rows, columns=columns).drop_duplicates("around")
    texts = [texts[i] for i in table["row"]]
    marked = {i: np.zeros(len(t), dtype=bool) for i, t in zip(table["row"], texts)}
    for row, start, end in shared_strings.repeated_windows(table).itertuples(index=False):
        marked[row][start:end] = True
    assert [int(m.sum()) for m in marked.values()] == [e[1] for e in expected(texts)]
