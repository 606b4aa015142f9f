"""The stages of the pipeline over odd rows: repeated and missing ids, and columns that bear the names the operators use."""

from collections import Counter

import corpus_pipeline
from blotter.llm.mixing import mix_documents, mixed_copies

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "dropped_id", "verdict", "removal", "row", "copies"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, dropped_id long, verdict string, removal string, row int, copies int"


def prose(seed, n=90):
    """Made-up sentences that pass the line rules."""
    return "\n".join(" ".join(f"word{(seed * 7919 + i * 31 + j) % 9973}" for j in range(9)) + "." for i in range(0, n, 9))


def table(spark):
    rows = [(i if i % 5 else None, prose(i), "en", "ab"[i % 2], 0, i, "v", "r", i, 7) for i in range(1, 41)]
    rows += [(7, prose(107), "en", "a", 0, 1, "v", "r", 1, 7), (7, prose(207), "en", None, 0, 1, "v", "r", 2, 7)]
    rows += [(50, None, None, None, None, None, None, None, None, None), (None, "", None, "a", 0, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_all_stages_in_a_row_keep_columns_and_lose_no_clean_document(spark):
    docs = table(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        assert docs.columns == COLUMNS, name
        if name != "source mix":
            assert docs.where("doc_id IS NULL").count() == 8, name
        assert {(r["verdict"], r["removal"]) for r in docs.select("verdict", "removal").collect()} == {("v", "r")}
    name, stage = corpus_pipeline.STAGES[-1]
    tokens = stage(spark, docs, "")
    assert Counter(bytes(r["decoded"]).decode() for r in tokens.collect()) == Counter(r["text"] for r in docs.collect())


def test_the_mix_takes_rows_without_id_and_ids_of_several_sources_by_their_source(spark):
    # Source b is small beside its weight, so it is due two copies of everything.
    rows = [(i, prose(i, 180), "a") for i in range(30)] + [(None, prose(1), "b"), (None, prose(2), "b"), (3, prose(3), "b"), (None, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter((r["doc_id"], r["text"]) for r in mix_documents(docs).where("source = 'b'").collect())
    assert taken == {(None, prose(1)): 2, (None, prose(2)): 2, (3, prose(3)): 2}
    due = mixed_copies(docs).where("source = 'a'").selectExpr("sum(copies * size) AS taken", "max(target) AS target", "max(copies) AS most").first()
    assert abs(due["taken"] - due["target"]) <= 90 and due["most"] <= 2
