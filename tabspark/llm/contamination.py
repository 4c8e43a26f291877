"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders.  Runs of template words are joined by their hash.  Where enough
runs of a question line up with a document, but for a few words more or less
between them, the words behind them are compared: most stand unchanged, or most
values become the same other value each time.  Different values may become equal.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.llm.near_duplicates import few
from tabspark.llm.staging import Staged

#: Words of a run, by the least words of a question: one changed word leaves half of the runs from 23 and 11 words on.
WINDOWS = {23: 8, 8: 4}
#: This share of a question's runs must line up with a document.
LEAST_SHARE = 0.5
#: This share of the words must be unchanged, or else of the values consistent.
LEAST_ALIKE = 0.5
#: A run counts only if it holds this share of ordinary words, and a question only if it holds so many of them.
LEAST_ORDINARY = 0.5
LEAST_WORDS = 5
#: Runs line up if words added or left out between them are at most this share of the question.
SLACK = 0.25

NUMBER, NAME, UNIT = "0", "Xname", "xunit"
UNITS = ("km|cm|mm|m|miles?|feet|inch|inches|kg|g|mg|pounds?|tons?|l|ml|litres?|liters?|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|degrees?")


def plain(text: Column) -> Column:
    """Words of letters and digits with one blank between them; 1,200 and 3.5 are one word each."""
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?:(?!(?<=\p{N})[.,]\p{N})[^\p{L}\p{N}])++", " "))


def joined_names(words: Column) -> Column:
    """``plain`` words, with capitalised ones in a row joined to one."""
    return F.regexp_replace(words, r" (?=\p{Lu}\p{Ll})(?<=(?:^| )\p{Lu}\p{Ll}\p{L}{0,40} )", "_")


#: How texts are read: with names as placeholders, and with every word in lower case, which finds copies in another case.
READINGS = [joined_names, F.lower]


def template(words: Column) -> Column:
    """A reading with placeholders, word for word."""
    named = F.regexp_replace(words, r"(?<![^ ])\p{Lu}\p{Ll}[\p{L}_]*+", NAME)
    numbered = F.regexp_replace(named, r"\p{N}[\p{N}.,]*+", NUMBER)
    return F.lower(F.regexp_replace(numbered, rf"(?<=\b0 )(?:{UNITS})\b", UNIT))


def window_size(n_words: Column) -> Column:
    """Words of the runs by which a question is found; a short one is a single run."""
    size = n_words
    for least in sorted(WINDOWS):
        size = F.when(n_words >= least, WINDOWS[least]).otherwise(size)
    return size


def windows(df: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """(key, reading, n_words, size, place, window): the hash of every run of so many template words, for each reading."""
    df = df.select(key, plain(F.col("text")).alias("_plain"))
    df = df.select(key, *[F.split(template(read(F.col("_plain"))), " ").alias(f"_{k}_0") for k, read in enumerate(READINGS)])
    runs = []
    for k in range(len(READINGS)):
        words = F.size(f"_{k}_0")
        df = df.withColumn(f"_{k}_1", F.transform(f"_{k}_0", lambda x: F.xxhash64(F.lit(k), x)))
        for half in (1, 2):
            if max(sizes, default=0) >= 2 * half:
                df = df.withColumn(f"_{k}_{2 * half}", _joined(f"_{k}_{half}", half))
        for size in sizes:
            part = max(x for x in (1, 2, 4) if x <= size)
            hashes = F.col(f"_{k}_{part}") if part == size else _joined(f"_{k}_{part}", size - part)
            hashes = F.slice(hashes, F.lit(1), F.greatest(F.lit(0), words - size + 1))
            runs.append(F.struct(F.lit(k).alias("reading"), words.alias("n_words"), F.lit(size).alias("size"), hashes.alias("hashes")))
    # The hashes get their own column, so that the rows of single runs do not each carry all of them.
    return (df.select(key, F.explode(F.array(*runs)).alias("run")).select(key, "run.*")
            .select(key, "reading", "n_words", "size", F.posexplode("hashes").alias("place", "window")))


def telling_runs(asked: DataFrame, sizes: list[int]) -> DataFrame:
    """Runs of the questions that hold enough ordinary words, with their number in each question as ``n_runs``.

    Runs of little but placeholders stand in any table of numbers or list of names.
    """
    templates = F.array(*[F.split(template(read(plain(F.col("text")))), " ") for read in READINGS])
    ordinary = lambda words: F.size(F.filter(words, lambda x: ~x.isin(NUMBER, NAME.lower(), UNIT)))
    runs = (windows(asked, "item_id", sizes).where(F.col("size") == window_size(F.col("n_words")))
            .join(asked.select("item_id", templates.alias("_templates")), "item_id").withColumn("_template", F.get("_templates", F.col("reading"))))
    run = F.slice("_template", F.col("place") + 1, F.col("size"))
    return (runs.where((ordinary(run) >= LEAST_ORDINARY * F.col("size")) & (ordinary(F.col("_template")) >= LEAST_WORDS))
            .withColumn("n_runs", F.count(F.lit(1)).over(Window.partitionBy("item_id", "reading", "size")))
            .drop("_templates", "_template").withColumnRenamed("place", "item_place"))


def _joined(hashes: str, apart: int) -> Column:
    return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + apart)))


def stem(unit: Column) -> Column:
    """A unit without the ending of its plural."""
    return F.regexp_replace(unit, "(?<=inch)es$|s$", "")


def alike() -> Column:
    """Whether most of the ``aligned`` words are unchanged, or most ``slots`` change as others with their value do.

    A question that is a single run must have most words unchanged.
    """
    same = F.size(F.filter("aligned", lambda x: ~x["changed"]))
    times = lambda pair: F.size(F.filter("slots", lambda x: (x["asked"] == pair["asked"]) & (x["given"] == pair["given"])))
    commonest = lambda asked: F.array_max(F.transform(F.filter("slots", lambda x: x["asked"] == asked), times))
    consistent = F.aggregate(F.array_distinct(F.col("slots")["asked"]), F.lit(0), lambda n, asked: n + commonest(asked))
    return (same >= LEAST_ALIKE * F.size("aligned")) | (
        (F.col("n_words") > F.col("size")) & (consistent >= LEAST_ALIKE * F.size("slots")))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, share, n_slots, n_changed) for each question found in a document.

    ``share`` is the share of the question's runs found, ``n_slots`` the number of
    placeholders among them and ``n_changed`` how many hold another value than the
    question.  Questions of fewer than eight words must stand in the document as a
    whole, and those of fewer than five ordinary words are not searched.  Texts without words, and null ones, match nothing.  Repeated rows give one
    result.  Other columns are ignored.
    """
    asked = benchmark.select("item_id", "text").where(plain(F.col("text")) != "").distinct()
    lengths = [F.size(F.split(read(plain(F.col("text"))), " ")) for read in READINGS]
    needed = asked.select(F.explode(F.array(*map(window_size, lengths))).alias("size")).distinct().collect()
    sizes = sorted(row["size"] for row in needed) or [max(WINDOWS.values())]
    staged = Staged(documents.sparkSession, "contamination")
    questions = staged.write(telling_runs(asked, sizes), "questions")
    found = windows(documents.select("doc_id", "text"), "doc_id", sizes).select("doc_id", "place", "window").join(few(questions), "window")
    # Two runs whose shifts differ by no more than the slack share at least one of the overlapping bands.
    shift, slack = F.col("place") - F.col("item_place"), F.ceil(SLACK * F.col("n_words"))
    band = F.floor(shift / slack)
    n_found = F.size(F.array_distinct(F.col("runs")["item_place"]))
    found = (found.withColumn("band", F.explode(F.array(band - 1, band)))
             .groupBy("doc_id", "item_id", "reading", "n_words", "size", "n_runs", "band")
             .agg(F.collect_set(F.struct("item_place", shift.alias("shift"))).alias("runs"))
             .withColumn("share", n_found / F.col("n_runs"))
             .where(F.col("share") >= LEAST_SHARE))
    found = staged.write(found, "found")

    def with_words(df: DataFrame, name: str) -> DataFrame:
        """The words of ``text`` and their template, in the reading of each row."""
        chosen = F.get(F.array(*[read(plain(F.col("text"))) for read in READINGS]), F.col("reading"))
        df = df.withColumn("_read", chosen).withColumn(f"{name}_words", F.split(F.lower("_read"), " "))
        return df.withColumn(f"{name}_template", F.split(template(F.col("_read")), " ")).drop("text", "_read")

    # The ids alone are small enough to be sent where the runs are not; then only texts with runs are moved.
    texts = documents.select("doc_id", "text").join(few(found.select("doc_id").distinct()), "doc_id", "left_semi")
    lined = with_words(texts.join(few(found), "doc_id"), "doc").drop("doc_template")
    # Stored, so that words are split once for each row and not again wherever they are read.
    lined = staged.write(with_words(lined.join(few(asked), "item_id"), "item"), "lined")
    return (compared(lined)
            .withColumn("n_changed", F.size(F.filter("slots", lambda x: x["changed"])))
            .withColumn("first_word", first_word().cast("long"))
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("first_word", "share", F.size("slots").alias("n_slots"), "n_changed"),
                          F.when(alike(), F.struct("share", -F.col("n_changed"), -F.col("first_word")))).alias("best"))
            .where("best is not null")
            .select("doc_id", "item_id", "best.*"))


def compared(lined: DataFrame) -> DataFrame:
    """Adds ``aligned``, each word of the found runs with the document's word, and ``slots``, those with placeholders.

    Where runs of different shifts cover a word, an unchanged one counts.
    """
    kind = lambda i: F.get("item_template", i)
    value = lambda word, i: F.when(kind(i) == UNIT, stem(word)).otherwise(word)

    def pair(i: Column, shift: Column) -> Column:
        asked, given = value(F.get("item_words", i), i), value(F.get("doc_words", i + shift), i)
        return F.struct(i.alias("at"), (asked != given).alias("changed"), shift.alias("shift"), asked.alias("asked"),
                        given.alias("given"), kind(i).isin(NUMBER, NAME.lower(), UNIT).alias("is_slot"))

    covered = F.flatten(F.transform("runs", lambda run: F.transform(
        F.sequence(run["item_place"], run["item_place"] + F.col("size") - 1), lambda i: F.struct(i.alias("at"), run["shift"].alias("shift")))))
    lined = lined.withColumn("covered", F.array_distinct(covered))
    lined = lined.withColumn("pairs", F.array_sort(F.transform("covered", lambda x: pair(x["at"], x["shift"]))))
    first = lambda x, i: (i == 0) | (F.get("pairs", i - 1)["at"] != x["at"])
    return lined.withColumn("aligned", F.filter("pairs", first)).withColumn("slots", F.filter("aligned", lambda x: x["is_slot"]))


def first_word() -> Column:
    """The place of the first word found among the ``plain`` words of the document."""
    place = F.array_min(F.transform("runs", lambda run: run["item_place"] + run["shift"]))
    return place + F.regexp_count(F.array_join(F.slice("doc_words", F.lit(1), place), " "), F.lit("_"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark questions found in the documents; documents without any have no row."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
