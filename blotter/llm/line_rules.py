"""Line-first cleaning: lines are judged before documents.

Each line of a text is held against three kinds of rule. Lines that fail one
are removed, and a document that loses too much of its text with them is
rejected as a whole, as is one that is too short or repeats itself.

* punctuation: a line must end at least one sentence, and must not string
  doubled exclamation or question marks together;
* navigation: menu separators between short labels;
* boilerplate: a short line with a phrase of web page furniture.

Everything is a Spark expression over one row, so there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import SPACE_CLASS, words_column

MIN_WORDS = 50
#: Most words, in percent, that may lie in three-word runs found twice or more.
MAX_REPEATED_PERCENT = 50
#: Most characters, in percent, that a document may lose with its failed lines.
MAX_LOST_PERCENT = 40

#: A word that ends a sentence, closing quotes and brackets included; full-width marks end one without a space.
SENTENCE_END = rf"[.!?…:;؟؛۔।॥։።][\"'”’»)\]]*([{SPACE_CLASS}]|$)|[。！？｡．]"
#: Three words with doubled marks close together.
SHOUTED_MARKS = r"([!?]{2,}[^!?]{0,30}){3}"
#: Two menu separators with a short label after each.
MENU = r"( [|»›•>] [^|»›•>]{1,40}){2}"
#: Phrases of page furniture in English, French, German and Spanish, looked for in lines of up to FURNITURE_CHARACTERS characters.
FURNITURE = (
    r"(?i)\b(accept (all )?cookies|all rights reserved|back to top|click here|enable javascript|log in|lorem ipsum|"
    r"privacy policy|read more|share this|sign up|skip to content|subscribe now|terms of (service|use)|"
    r"accepter (tous )?les cookies|tous droits r[éÉ]serv[éÉ]s|haut de page|cliquez ici|politique de confidentialit[éÉ]|lire la suite|"
    r"aller au contenu|abonnez-vous|mentions l[éÉ]gales|"
    r"(alle )?cookies akzeptieren|alle rechte vorbehalten|zurück nach oben|hier klicken|datenschutzerkl[äÄ]rung|jetzt weiterlesen|"
    r"zum inhalt springen|jetzt abonnieren|nutzungsbedingungen|"
    r"aceptar (todas las )?cookies|todos los derechos reservados|volver arriba|haga clic aqu[íÍ]|pol[íÍ]tica de privacidad|leer m[áÁ]s|"
    r"saltar al contenido|suscr[íÍ]bete|aviso legal)(?!\p{L})"
)
FURNITURE_CHARACTERS = 200


def line_passes(line: Column) -> Column:
    """Whether a line stays; lines without a word do."""
    furniture = (F.length(line) <= FURNITURE_CHARACTERS) & line.rlike(FURNITURE)
    worded = line.rlike(f"[^{SPACE_CLASS}]")
    return ~worded | (line.rlike(SENTENCE_END) & ~line.rlike(SHOUTED_MARKS) & ~line.rlike(MENU) & ~furniture)


def _repeated_words(entries: Column) -> Column:
    """Words in three-word runs that occur twice or more, given (run, at) entries sorted by run."""
    last = F.size(entries) - 1
    repeated = F.filter(
        entries,
        lambda e, i: ((i > 0) & (F.get(entries, i - 1)["run"] == e["run"]))
        | ((i < last) & (F.get(entries, i + 1)["run"] == e["run"])),
    )
    positions = F.sort_array(F.transform(repeated, lambda e: e["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(
        positions,
        start,
        lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )


def with_line_verdict(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the column `verdict`, a struct of measures, the text left and the decision.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, clean_text. A null text counts as empty: no words,
    rejected. Texts of any length are judged whole; repeated rows are judged
    alike, each on its own. Other columns of docs pass through untouched, a
    column named verdict is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "verdict"])
    read = docs.select(row.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = read.select("row", "text", words_column(F.col("text")).alias("words"), F.split("text", "\n", -1).alias("lines"))
    runs = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(
                F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at")
            ),
        ),
    )
    worded = F.filter("lines", lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    measured = split.select(
        "row",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        worded.alias("worded"),
        F.sort_array(runs).alias("ordered"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"),
    )
    counted = measured.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("ordered")), F.lit(0)).cast("long").alias("n_repeat_words"),
        "clean_text",
        (100 * (F.length("text") - F.length("clean_text")) > MAX_LOST_PERCENT * F.length("text")).alias("lost"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("lost"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text")
    # One generated row per document: filters on the verdict read it instead of being computed anew further down.
    return judged.select("row", F.explode(F.array(F.struct(*fields))).alias("verdict")).select("row.*", "verdict")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines; n_chars follows the text, and all other columns stay."""
    judged = with_line_verdict(docs.select("text", F.struct("*").alias("row"))).where("verdict.kept")
    changed = {"text": F.col("verdict.clean_text"), "n_chars": F.length("verdict.clean_text").cast("long")}
    return judged.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_line_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Per document of the table: its measures and whether the line rules keep it."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return with_line_verdict(docs).select("doc_id", "verdict.*").drop("clean_text")
