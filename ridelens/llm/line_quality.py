"""Quality rules from how often a host repeats its lines across documents.

A line that stands in many different documents of one host is part of the
site, not of the text. Such lines are removed, and a document that loses most
of its words with them is rejected. Copies of one document must not make its
own lines look common. So equal texts count once, and a text counts only if it
has a line of its own: one that neither begins nor ends like a frequent line of
the host, as a line with a changed word still does. Near copies of one document
have none and are left for de-duplication; a page of a site has one, however
much of it is menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import SPACES, let, read_table, stored
from ridelens.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LINE_DOCS = 20
MIN_LEFT_PERCENT = 50
END_WORDS = 5  # words that tell how a line begins or ends
WINDOW = 3


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in ``tokens``.

    Every run becomes one number, its hash above its position. Sorting puts
    equal runs side by side; the positions of those are then sorted again and
    each adds the words up to the next, ``window`` at most.
    """

    def count(w: Column, bits: Column) -> Column:
        last = F.size(w) - window
        key = F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.call_function(
                "shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(window)]), bits
            ).bitwiseOR(i.cast("long")),
        )
        # Equal hashes differ in the position bits only.
        near = lambda x, y: F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
        flagged = let(
            F.sort_array(key),
            lambda s: F.filter(s, lambda x, i: near(x, F.get(s, i + 1)) | near(x, F.get(s, i - 1))),
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        at = F.sort_array(F.transform(flagged, lambda x: x.bitwiseAND(mask)))
        # Walking from the last run to the first, each adds its words up to the next one.
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(2**62).alias("next"))
        walk = lambda a, x: F.struct(
            (a["n"] + F.least(a["next"] - x, F.lit(window))).alias("n"), x.alias("next")
        )
        total = F.aggregate(F.reverse(at), start, walk)["n"]
        return F.when(last >= 1, total).otherwise(F.lit(0).cast("long"))

    return let(tokens, lambda w: let(F.length(F.bin(F.size(w).cast("long"))), lambda b: count(w, b)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` with word, symbol and repetition counts of the whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(lines_with_words(text), lambda x: F.xxhash64(x))
    counted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r"))).alias("w"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("w.n") < MIN_WORDS) | (100 * F.col("w.r") > MAX_REPEAT_PERCENT * F.col("w.n"))
    return counted.select(
        "doc_id", "text_hash", F.col("w.n").alias("n_words"), "word_chars", "n_symbols",
        "n_dup_lines", F.col("w.r").alias("n_repeat_words"), failed.alias("base_failed"),
    )


def normalised(line: Column) -> Column:
    """Letter case, digits and spacing don't tell two lines of a site apart."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"), SPACES, " ")


def common_lines(docs: DataFrame, host: str, max_docs: int) -> DataFrame:
    """``(doc_id, text_hash, line, n_words)`` for every line of a document that its host repeats too often."""
    ends = lambda w: F.struct(
        F.size(w).alias("n"),
        F.xxhash64(F.slice(w, 1, END_WORDS)).alias("head"),
        F.xxhash64(F.slice(w, F.greatest(F.size(w) - END_WORDS + 1, F.lit(1)), END_WORDS)).alias("tail"),
    )
    line = lambda x: let(normalised(x), lambda t: F.struct(F.xxhash64(t).alias("line"), let(words(t), ends).alias("w")))
    hashed = docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64(host).alias("host"),
        F.transform(lines_with_words(F.col("text")), line).alias("lines"),
    )
    rows = (
        hashed.select("doc_id", "text_hash", "host", F.inline("lines"))
        .groupBy("doc_id", "text_hash", "host", "line")
        .agg(F.sum("w.n").alias("n_words"), F.min("w.head").alias("head"), F.min("w.tail").alias("tail"))
    )
    rows = stored(rows, "host_lines")
    often = rows.groupBy("host", "line").agg(
        F.count_distinct("text_hash").alias("texts"), F.min("head").alias("head"), F.min("tail").alias("tail")
    )
    often = stored(often.where(F.col("texts") > max_docs), "frequent_lines")
    # Broadcast if they are few, so that the rows of a very frequent line stay spread over all tasks.
    found = rows.join(broadcast_if_small(often.select("host", "line")), ["host", "line"])
    found = stored(found.select("doc_id", "text_hash", "host", "line", "n_words"), "frequent_line_places")
    places = found.select("host", "text_hash", "line").distinct()
    own = (
        rows.select("host", "text_hash", "head", "tail")
        .join(broadcast_if_small(places.select("host", "text_hash").distinct()), ["host", "text_hash"], "left_semi")
        .join(broadcast_if_small(often.select("host", "head")), ["host", "head"], "left_anti")
        .join(broadcast_if_small(often.select("host", "tail")), ["host", "tail"], "left_anti")
        .select("host", "text_hash").distinct()
    )
    common = places.join(own, ["host", "text_hash"], "left_semi").groupBy("host", "line").agg(F.count("*").alias("n"))
    common = broadcast_if_small(common.where(F.col("n") > max_docs).select("host", "line"))
    return found.join(common, ["host", "line"]).select("doc_id", "text_hash", "line", "n_words")


def judge_documents(docs: DataFrame, host: str = "source", max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Text measures and verdict per row of ``docs (doc_id, text, host)``.

    ``base_failed`` marks texts under 50 words or made of repeated runs;
    ``n_common_words`` counts words in lines that the host repeats in more than
    ``max_docs`` different documents; ``kept`` needs at least half the words
    to be left without them. A NULL or empty text has no words and fails. Rows
    without a host form one host. Repeated rows each get the same verdict.
    """
    measured = text_measures(docs)
    lost = common_lines(docs, host, max_docs).groupBy("doc_id", "text_hash").agg(
        F.sum("n_words").alias("n_common_words")
    )
    same = F.col("m.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("m.text_hash") == F.col("c.text_hash"))
    left = F.col("n_words") - F.col("n_common_words")
    return (
        measured.alias("m")
        .join(lost.alias("c"), same, "left")
        .select("m.*", F.coalesce("c.n_common_words", F.lit(0)).cast("long").alias("n_common_words"))
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words")))
    )


def keep_good_documents(docs: DataFrame, host: str = "source", max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """The rows of ``docs`` that pass, without the lines their host repeats too often.

    All columns stay; ``text`` (and ``n_chars``, if there is one) changes only
    where a line was removed.
    """
    common = common_lines(docs, host, max_docs).groupBy("doc_id", "text_hash").agg(
        F.sum("n_words").alias("lost"), F.collect_set("line").alias("common")
    )
    # The columns of docs are kept in one, so that none can clash with those made here.
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    counts = let(words(F.coalesce("text", F.lit(""))), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r")))
    joined = rows.alias("d").join(common.alias("c"), same, "left").select(
        "doc", "doc.text", "common", F.coalesce("lost", F.lit(0)).alias("lost")
    ).withColumn("counts", counts)
    n = F.col("counts.n")
    good = joined.where(
        (n >= MIN_WORDS)
        & (100 * F.col("counts.r") <= MAX_REPEAT_PERCENT * n)
        & (100 * (n - F.col("lost")) >= MIN_LEFT_PERCENT * n)
    )
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", F.xxhash64(normalised(x)))), "\n"
    )
    return with_text(good, F.when(F.col("common").isNotNull(), left).otherwise(F.col("text")), docs.columns)


def with_text(rows: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` held in the struct ``doc``, with a new ``text`` and, where present, its length in ``n_chars``."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for the whole ``documents`` table."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("text_hash")
