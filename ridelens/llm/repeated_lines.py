"""Repeated runs of lines, found by prefix doubling over line ids; later copies are deleted.

A document is a sequence of line ids, the hashes of its lines. As when a
suffix array is built, the id of a run of twice the length is made from the
ids of its halves, so a run of any length has an id from two overlapping runs
of half to full length. Suffixes that agree on such an id form an interval of
the array with that common prefix; its smallest position is the first copy.

Intervals are cut where the common prefix reaches ``min_words`` words, seen
from its first line and from its last one. Their union is every line of every
repeated run with that many words, however long the run is, and one shuffle of
two small rows per line finds them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.line_quality import lines_with_words, with_text, words
from ridelens.llm.text import let, read_table, stored

MIN_WORDS = 50


def _doubled(ids: Column, length: int) -> Column:
    """Ids of runs of ``2 * length`` lines from those of ``length``; NULL beyond the end."""

    def both(x: Column, i: Column) -> Column:
        return F.when(F.get(ids, i + length).isNotNull(), F.xxhash64(x, F.get(ids, i + length)))

    return F.transform(ids, both)


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, copy, from, to, run)``: per line the shortest run with enough words from it and up to it."""
    lines = F.transform(
        lines_with_words(F.coalesce("text", F.lit(""))),
        lambda x: F.struct(F.xxhash64(x).alias("id"), F.size(words(x)).alias("n")),
    )
    df = docs.select("doc_id", F.xxhash64("text").alias("copy"), lines.alias("lines"))
    df = df.select("doc_id", "copy", F.col("lines.n").alias("n"), F.col("lines.id").alias("ids0"))
    levels = min_words.bit_length()  # every line has a word, so no run needs more lines than words
    for k in range(1, levels):
        df = df.withColumn(f"ids{k}", _doubled(F.col(f"ids{k - 1}"), 2 ** (k - 1)))

    def reach(i: Column, part: Column) -> Column:
        """How many lines of ``part`` it takes to have enough words; NULL if it has too few."""
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        step = lambda a, n: F.when(a["words"] >= min_words, a).otherwise(
            F.struct((a["lines"] + 1).alias("lines"), (a["words"] + n).alias("words"))
        )
        end = F.aggregate(part, start, step)
        return let(end, lambda e: F.when(e["words"] >= min_words, e["lines"]))

    ahead = lambda x, i: F.struct(
        i.alias("from"), (i + reach(i, F.slice("n", i + 1, F.lit(min_words)))).alias("to")
    )
    first = lambda i: F.greatest(i + 2 - min_words, F.lit(1))
    behind = lambda x, i: F.struct(
        (i + 1 - reach(i, F.reverse(F.slice("n", first(i), i + 2 - first(i))))).alias("from"), (i + 1).alias("to")
    )
    spans = F.filter(
        F.array_distinct(F.concat(F.transform("n", ahead), F.transform("n", behind))),
        lambda r: r["from"].isNotNull() & r["to"].isNotNull(),
    )
    length = F.col("to") - F.col("from")
    run = F.coalesce(*[
        F.when(
            length >= 2**k,
            F.xxhash64(length, F.get(f"ids{k}", F.col("from")), F.get(f"ids{k}", F.col("to") - 2**k)),
        )
        for k in reversed(range(levels))
    ])
    exploded = df.withColumn("span", F.explode(spans)).select("*", "span.*")
    return exploded.select("doc_id", "copy", "from", "to", run.alias("run"))


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, copy, spans)``: the line spans of each text that stood earlier in the corpus.

    Lines are numbered without blank ones, ends are exclusive, and ``copy`` is
    the hash of the text. Earlier means a smaller ``doc_id``, then an earlier
    line.
    """
    runs = stored(_runs(docs.where("doc_id IS NOT NULL"), min_words), "line_runs")
    place = F.struct("doc_id", "from")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(firsts, "run").where(place > F.col("first"))
    return later.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated line runs of ``min_words`` words or more.

    Lines are compared as they are. The first copy in ``doc_id`` order stays
    whole, so a document that only repeats earlier ones ends with no words.
    Adds ``n_lines`` (lines with words) and ``n_dropped``; other columns stay,
    ``n_chars`` follows the text. NULL and empty texts have no lines, and rows
    without ``doc_id`` are left alone. Rows with an equal id and text are one
    document.
    """
    found = later_copies(docs.select("doc_id", "text"), min_words)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("copy"))
    joined = rows.join(found, ["doc_id", "copy"], "left").select("doc", "doc.text", "spans")
    # Spans become the set of dropped line numbers; blank lines carry no number.
    numbers = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["from"], s["to"] - 1))))
    total = F.size(lines_with_words(F.coalesce("text", F.lit(""))))
    kept = F.array_except(F.sequence(F.lit(0), total - 1), numbers)
    worded = lines_with_words(F.col("text"))
    left = F.array_join(let(worded, lambda w: F.transform(kept, lambda i: F.get(w, i))), "\n")
    changed = F.col("spans").isNotNull()
    dropped = F.when(changed, F.size(numbers)).otherwise(0)
    counted = F.col("doc").withField("n_lines", total.cast("long")).withField("n_dropped", dropped.cast("long"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.when(changed, left).otherwise(F.col("text"))
    return with_text(joined.withColumn("doc", counted), text, [*columns, "n_lines", "n_dropped"])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and what is left of every text of the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")
