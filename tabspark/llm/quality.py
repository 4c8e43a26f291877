"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

Everything is a Spark expression.  Measures come from the words and lines of the
whole text; each rule keeps a document whose measure, as a share of a base
measure, lies within bounds.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8

#: The commonest function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Turkish.
STOP_WORDS = (
    "the of and a to in is that for it as was with be by on are this or at from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par sur au avec "
    "el y los se del las con no su al lo como más o pero sus "
    "di il che è e per non una sono della si da "
    "os do dos em um uma não é para com mais "
    "het een van dat niet zijn op te voor met "
    "w i na z że nie się do jest to jak po "
    "bir ve bu ne için çok ile da daha gibi").split()
#: Letters of these languages.  Where many others stand, the text is in a language whose function words aren't known.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZäöüßÄÖÜéèêëàâîïôûùçœæÉÈÊËÀÂÎÏÔÛÙÇŒÆñáíóúÑÁÍÓÚìòÌÒãõÃÕąćęłńśźżĄĆĘŁŃŚŹŻğışİĞŞ]]"
STOP_FORMS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]


class Rule(NamedTuple):
    """Keep a document if ``least <= measure / per <= most``; a ``per`` of None compares the measure itself."""

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None


RULES = (
    Rule("length", "n_words", None, 20, None),
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", None, 0.25),
    Rule("stop_words", "n_stop_words", "n_known_words", 0.04, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def within(rule: Rule) -> Column:
    """The rule as a comparison without division, so that an empty base keeps nothing out."""
    base = F.col(rule.per) if rule.per else F.lit(1)
    checks = [F.col(rule.measure) >= rule.least * base] if rule.least is not None else []
    checks += [F.col(rule.measure) <= rule.most * base] if rule.most is not None else []
    return reduce(Column.__and__, checks, F.lit(True))


def _joined_hashes(hashes: str, apart: int) -> Column:
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + apart)))


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text``.  A null text has no words and no lines."""
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    none = F.array().cast("array<string>")
    df = df.withColumns({
        "_words": F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[ \t-\r]+")),
        "_lines": F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")})
    # Hashes of 1, 2, 4 and at last 8 words: each step joins a hash with the one that follows it.
    df = df.withColumn("_windows", F.when(F.size("_words") > WINDOW, F.col("_words")))
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_FORMS))).cast("long")})
    # Letters are counted only where function words are rare.
    unknown = (10 * F.col("n_stop_words") < F.col("n_words")) & (100 * F.regexp_count(whole, F.lit(OTHER_LETTERS)) > F.col("word_chars"))
    df = df.withColumn("n_known_words", F.when(unknown, 0).otherwise(F.col("n_words")))
    for apart in (1, 2, 4):
        df = df.withColumn("_windows", _joined_hashes("_windows", apart))
    df = df.withColumn("_windows", F.slice("_windows", 1, F.size("_words") - WINDOW + 1))
    # Only texts with a repeated window need the places of their windows, sorted by content.
    places = F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("place")))
    df = df.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.array_sort(places)))
    same = lambda x, i: x["window"] == F.get(F.col("_sorted"), i)["window"]
    repeated = F.filter("_sorted", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    df = df.withColumn("_repeated", F.array_sort(F.transform(repeated, lambda x: x["place"])))
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda done, place: F.struct((done["total"] + place + WINDOW - F.greatest(done["end"], place)).alias("total"),
                                     (place + WINDOW).alias("end")),
        lambda done: done["total"])
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows", "_sorted", "_repeated"))


def judge(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` (names, in order) and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those where more than 30 % of
    the words stand in repeated windows of eight words.  Null and empty texts fail.
    Columns of ``df`` with the name of a measure are replaced.  Repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    failed = F.array_compact(F.array(*[F.when(~within(rule), F.lit(rule.name)) for rule in rules]))
    return (measured(df, text)
            .withColumns({"base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
                          "failed_rules": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` that no rule rejects, with its columns.

    Rows go by an explode of nothing, because Spark would push a filter below the
    measures and there compute each of them anew inside the next.
    """
    judged = judge(df.select(F.struct("*").alias("_row"), F.col(text)), text, rules)
    return judged.select(F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")).select("_row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge(documents).drop("text")
