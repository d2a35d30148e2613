"""Removal of passages and runs of lines that the corpus already held, with SQL functions only.

Two things count as a repeat: ``PASSAGE_WORDS`` words in a row, wherever they begin and end,
and ``WINDOW`` whole lines in a row or one long line. Runs of lines are compared by their
hashes. For passages, every text is first cut into pieces at its punctuation. A piece that the
corpus holds once cannot lie in a repeated passage, so only passages between such pieces are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotline.functions.fields import evaluate_once
from lotline.llm.storage import stored
from lotline.operators.joins import broadcast_checked

# Words in the shortest passage that is removed wherever it begins and ends.
PASSAGE_WORDS = 50

# Whole lines in the shortest run that is removed however short its lines are.
WINDOW = 3

# A line of so many characters counts as a run of its own.
LONG_LINE = 200

# A word that ends with one of these ends a piece.
PIECE_ENDS = ".!?,;:"

# What ends a line: a line break or, as pages often keep whole paragraphs on one line, the end of a sentence.
LINE_END = r"\n|[.!?] "

SPACE = " \t\n\x0b\f\r"

# The last character of the white space between two lines.
LINE_BREAK = rf"[\n ](?<={LINE_END})"


def _words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.split(F.ltrim(text, F.lit(SPACE)), r"(?<=\s)(?=\S)", -1)


def _bare_words(text: Column) -> Column:
    """The words of a text without white space."""
    return F.array_remove(F.split(text, r"\s+", -1), "")


def _single_spaced(line: Column) -> Column:
    """A line that begins with a word, with one space between its words and none after them."""
    line = F.rtrim(line, F.lit(SPACE))
    return F.when(line.rlike(r"[\t-\r]|  "), F.regexp_replace(line, r"\s+", " ")).otherwise(line)


def _line_ends(words: Column) -> Column:
    """Number of words up to the end of each line that ends before the text does or with it.

    A line ends at a line break, and, as pages often keep whole paragraphs on one line, at
    the end of a sentence.
    """

    def end(word: Column, i: Column) -> Column:
        ends = F.endswith(word, F.lit("\n"))
        for mark in ".!?":
            ends = ends | F.endswith(word, F.lit(mark + " "))
        return F.when(ends, i + 1)

    return F.array_compact(F.transform(words, end))


def _identified(documents: DataFrame) -> DataFrame:
    """``key, doc_id, text, document`` of each distinct row.

    ``key`` stands for an id with its text, so different texts under one id, or without an
    id, are documents of their own. Of rows with equal ids and texts one stays.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    rows = documents.select(F.xxhash64(doc_id, F.isnull(doc_id), text).alias("key"), doc_id.alias("doc_id"), text.alias("text"), F.struct(*documents.columns).alias("document"))
    again = stored(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-rows")
    if again.isEmpty():
        return rows
    again = broadcast_checked(again)
    return rows.join(again, "key", "left_anti").union(rows.join(again, "key", "left_semi").dropDuplicates(["key"]))


def _numbered(rows: DataFrame) -> DataFrame:
    """``key, number, is_copy``: rows counted from 0 by ``doc_id``, those without one last.

    ``is_copy`` marks texts that an earlier row holds too.
    Rows are dealt out by ranges of ids; only one row for each range is looked at together.
    """
    order = ["no_id", "doc_id", "key"]
    ids = rows.select(F.isnull("doc_id").alias("no_id"), "doc_id", "key", F.xxhash64("text").alias("content")).repartitionByRange(*order)
    ids = stored(ids.withColumn("range", F.spark_partition_id()), "ids")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ids.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    numbers = stored(ids.join(F.broadcast(sizes), "range").select("key", "content", (F.col("offset") + within).alias("number")), "numbers")
    copied = numbers.groupBy("content").agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").select("content", "first")
    is_copy = F.coalesce(F.col("number") > F.col("first"), F.lit(False))
    return stored(numbers.join(copied, "content", "left").select("key", "number", is_copy.alias("is_copy")), "copies")


def _place(begin: Column) -> Column:
    """A document's number and a place in it as one number, which orders all occurrences."""
    return F.coalesce(F.shiftleft(F.col("number"), 32) + begin, F.lit(0)).alias("place")


def _number() -> Column:
    return F.shiftright("place", 32).alias("number")


def _begin() -> Column:
    return F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("begin")


def _later(runs: DataFrame) -> DataFrame:
    """``number, begin`` of the runs whose hash occurs earlier too.

    All runs are dealt out by their hashes once; the search for first places and the
    comparison with them both read that.
    """
    runs = runs.repartition("hash")
    first = runs.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return runs.join(first.hint("shuffle_hash"), "hash").where("place > first").select(_number(), _begin())


def _joined(runs: DataFrame) -> DataFrame:
    """``number, begin, end`` of ``runs`` with those that touch or overlap made one."""
    in_order = Window.partitionBy("number").orderBy("begin", "end")
    runs = runs.withColumn("reached", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    opens = F.coalesce(F.col("begin") > F.lag("reached").over(in_order), F.lit(True))
    closes = F.coalesce(F.lead("begin").over(in_order) > F.col("reached"), F.lit(True))
    edges = runs.withColumns({"opens": opens, "closes": closes}).where("opens or closes")
    last = F.when(F.col("closes"), F.col("reached")).otherwise(F.lead("reached").over(in_order))
    return edges.select("number", "begin", last.alias("end"), "opens").where("opens").drop("opens")


def _repeated_lines(texts: DataFrame) -> DataFrame:
    """``number, begin, end`` in lines of the parts that consist of runs of lines that occur earlier too."""
    lines = F.split(F.ltrim("text", F.lit(SPACE)), rf"(?<=\s)(?<={LINE_END})(?=\S)", -1)
    lines = evaluate_once(texts, ["number", lines.alias("lines")])
    lines = evaluate_once(lines, ["number", "lines", F.transform("lines", _single_spaced).alias("bare")]).select("*", F.posexplode("lines").alias("i", "line"))
    runs = lines.select("*", F.explode(F.array(F.lit(1), F.lit(WINDOW))).alias("size"))
    runs = runs.where(F.when(F.col("size") == 1, F.length("line") >= LONG_LINE).otherwise(F.col("i") + WINDOW <= F.size("lines")))
    run = F.array_join(F.slice("bare", F.col("i") + 1, F.col("size")), " ")
    # The lowest bit of a place tells a long line from a run of several.
    later = _later(runs.select(F.xxhash64(run).alias("hash"), _place(2 * F.col("i") + F.when(F.col("size") == 1, 0).otherwise(1))))
    begin = F.shiftright("begin", 1)
    return _joined(later.select("number", begin.alias("begin"), (begin + F.when(F.col("begin") % 2 == 0, 1).otherwise(WINDOW)).alias("end")))


def _open_ranges(texts: DataFrame) -> DataFrame:
    """``number`` and ``ranges`` of the words where a passage may begin that occurs twice.

    These are the passages without a whole piece that the corpus holds once. The end of a
    text counts as such a piece.
    """
    words = evaluate_once(texts, ["number", _bare_words(F.col("text")).alias("words")])
    ends = F.array_compact(F.transform("words", lambda w, i: F.when(F.lit(PIECE_ENDS).contains(F.substring(w, -1, 1)), i + 1)))
    n = F.size("words")
    words = evaluate_once(words, ["number", "words", F.concat(ends, F.array(n + 1)).alias("ends")])
    pieces = words.select("*", F.posexplode("ends").alias("i", "end"))
    # Only the end of the piece before it shows where a piece begins, so that word belongs to it.
    pieces = pieces.where((F.col("i") > 0) | (F.col("end") > n))
    pieces = pieces.withColumn("begin", F.when(F.col("end") > n, n).otherwise(F.get("ends", F.greatest(F.col("i") - 1, F.lit(0))) - 1))
    size = F.col("end") - F.col("begin")
    own = F.when(F.col("end") > n, F.xxhash64("number", F.lit("end"))).otherwise(F.xxhash64(F.slice("words", F.col("begin") + 1, size)))
    pieces = pieces.select(own.alias("hash"), _place(F.col("begin")), size.alias("size"))
    once = pieces.groupBy("hash").agg(F.count("*").alias("n"), F.min("place").alias("place"), F.min("size").alias("size")).where("n = 1")
    once = once.select(_number(), _begin(), "size")
    before = F.lag("begin").over(Window.partitionBy("number").orderBy("begin"))
    last = F.least(F.col("begin"), F.col("begin") + F.col("size") - PASSAGE_WORDS - 1)
    ranges = once.select("number", F.coalesce(before + 1, F.lit(0)).alias("first"), last.alias("last")).where("first <= last")
    return ranges.groupBy("number").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _repeated_passages(texts: DataFrame) -> DataFrame:
    """``number, begin, end`` in words of the parts that consist of passages that occur earlier too."""
    ranges = broadcast_checked(stored(_open_ranges(texts), "open-ranges"))
    words = evaluate_once(texts.join(ranges, "number"), ["number", "ranges", _bare_words(F.col("text")).alias("words")])
    words = evaluate_once(words, ["number", "ranges", F.transform("words", lambda w: F.xxhash64(w)).alias("words")])
    starts = words.select("number", "words", F.inline("ranges")).select("number", "words", F.explode(F.sequence("first", "last")).alias("start"))
    passage = F.xxhash64(F.slice("words", F.col("start") + 1, PASSAGE_WORDS))
    later = _later(starts.select(passage.alias("hash"), _place(F.col("start"))))
    return _joined(later.select("number", "begin", (F.col("begin") + PASSAGE_WORDS).alias("end")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the ``document`` as it came.

    A passage of ``PASSAGE_WORDS`` words or a run of lines goes where an earlier document, by
    ``doc_id``, or an earlier part of the same one, holds the same; its first occurrence
    stays. White space does not count. ``n_removed`` counts the lines that lost text, in whole
    or in part. NULL counts as empty. Of rows with equal ids and texts one is returned.
    Documents without an id come after all others.
    """
    rows = _identified(documents)
    rows = rows.join(broadcast_checked(_numbered(rows)), "key")
    rows = rows.withColumn("is_copy", F.when(F.col("is_copy"), F.size(_bare_words(F.col("text"))) >= PASSAGE_WORDS).otherwise(False))
    # A copy of an earlier text goes as a whole and tells nothing new about others.
    texts = rows.where("not is_copy").select("number", "text")
    repeats = _repeated_passages(texts).withColumn("in_lines", F.lit(False)).union(_repeated_lines(texts).withColumn("in_lines", F.lit(True)))
    # Begin and end share a number, as one row for each text with repeats may be broadcast.
    both = F.shiftleft(F.col("begin").cast("long"), 32) + F.col("end")
    parts = [F.collect_list(F.when(F.col("in_lines") == in_lines, both)).alias(name) for name, in_lines in (("passages", False), ("line_runs", True))]
    repeats = broadcast_checked(stored(repeats.groupBy("number").agg(*parts), "repeats"))

    left = F.ltrim("text", F.lit(SPACE))
    n_lines = F.regexp_count(left, F.lit(rf"{LINE_BREAK}(?=\S|\z)")) + 1
    found = rows.join(repeats, "number", "left")
    kept = ["doc_id", "text", "document", "is_copy", "passages", "line_runs"]
    spaced = F.when(F.col("passages").isNotNull(), _words(F.col("text")))
    found = evaluate_once(found, [*kept, n_lines.alias("n_lines"), spaced.alias("spaced")])
    n = F.size("spaced")
    ends = F.array_distinct(F.concat(_line_ends(F.col("spaced")), F.array(n)))
    found = evaluate_once(found, [*kept, "n_lines", "spaced", ends.alias("ends")])
    line_begin = lambda i: F.when(i > 0, F.get("ends", F.greatest(i - 1, F.lit(0)))).otherwise(0)
    begin, end = lambda r: F.shiftright(r, 32).cast("int"), lambda r: r.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    in_passages = F.transform("passages", lambda r: F.sequence(begin(r), end(r) - 1))
    in_line_runs = F.transform("line_runs", lambda r: F.sequence(line_begin(begin(r)), F.get("ends", end(r) - 1) - 1))
    gone = F.array_distinct(F.flatten(F.concat(in_passages, in_line_runs)))
    line_of = F.flatten(F.transform("ends", lambda e, i: F.array_repeat(i, e - line_begin(i))))
    found = evaluate_once(found, [*kept, "n_lines", "spaced", gone.alias("gone"), line_of.alias("line_of")])
    rest = F.transform(F.array_except(F.sequence(F.lit(0), n - 1), "gone"), lambda i: F.get("spaced", i))
    touched = F.size(F.array_distinct(F.transform("gone", lambda i: F.get("line_of", i))))
    all_lines = F.col("n_lines") - F.when(left.rlike(rf"{LINE_BREAK}\z"), 1).otherwise(0)
    return found.select(
        "doc_id",
        F.when(F.col("is_copy"), "").when(F.col("passages").isNull(), F.col("text")).otherwise(F.array_join(rest, "")).alias("text"),
        F.col("n_lines").cast("long").alias("n_lines"),
        F.when(F.col("is_copy"), all_lines).when(F.col("passages").isNull(), 0).otherwise(touched).cast("long").alias("n_removed"),
        "document",
    )
