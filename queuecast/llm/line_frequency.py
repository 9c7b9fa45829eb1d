"""Quality rules from repeated lines, in DataFrame operations only.

Lines that many documents of a host share are menus, notices and templates.
Their normalised hashes are counted over distinct documents per host; lines
above the limits are removed, and a document that loses most of its words is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from queuecast import storage

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _words(text) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def _solid_lines(text) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _line_key(line) -> Column:
    """Hash of a line without case, outer blanks and differences in numbers."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and words in repeated three-word runs."""
    text = F.col("_text")
    docs = docs.withColumns({"_text": F.coalesce("text", F.lit(""))}).withColumns({"_words": _words(text), "_lines": _solid_lines(text)})
    words = F.col("_words")
    run = lambda at: [F.get(words, at + step) for step in range(3)]
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    docs = docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_starts": starts, "_hashes": F.transform(starts, lambda at: F.xxhash64(*run(at)))})
    # equal runs have equal hashes: only texts with a repeated hash need their runs sorted and compared
    suspect = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    docs = docs.withColumn("_runs", F.when(suspect, F.sort_array(F.transform("_starts", lambda at: F.struct(
        F.struct(*(word.alias(f"w{n}") for n, word in enumerate(run(at)))).alias("run"), at.alias("at"))))))
    runs = F.col("_runs")
    twice = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda n: F.coalesce(
        F.get(runs, n - 1)["run"] == F.get(runs, n)["run"], F.lit(False)) | F.coalesce(F.get(runs, n + 1)["run"] == F.get(runs, n)["run"], F.lit(False)))
    covered = F.flatten(F.transform(F.transform(twice, lambda n: F.get(runs, n)["at"]), lambda at: F.array(at, at + 1, at + 2)))
    docs = docs.withColumn("n_repeat_words", F.when(runs.isNotNull(), F.size(F.array_distinct(covered))).otherwise(0).cast("long"))
    return docs.drop("_text", "_words", "_lines", "_starts", "_hashes", "_runs")


def frequent_lines(docs: DataFrame, least_documents: int, least_share: float, most_documents: int) -> DataFrame:
    """Hashes of the lines (``host``, ``line``) above the limits among the distinct documents (``doc_id``) of their host."""
    lines = docs.select("host", "doc_id", F.explode(F.array_distinct(F.transform(_solid_lines(F.col("text")), _line_key))).alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("doc_id").alias("holders")).where(F.col("holders") > least_documents)
    totals = docs.groupBy("host").agg(F.count_distinct("doc_id").alias("documents"))
    above = (F.col("holders") > F.col("documents") * least_share) | (F.col("holders") > most_documents)
    return counts.join(totals, "host").where(above).select("host", "line")


def judge_documents(docs: DataFrame, host: str = "source", least_words: int = 50, most_repeated: float = 0.5, least_documents: int = 10,
                    least_share: float = 0.02, most_documents: int = 1000, least_left: float = 0.5) -> DataFrame:
    """Text statistics and a verdict for every row of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    Adds to ``doc_id``: the statistics; ``base_failed`` (fewer than
    ``least_words`` words, or a larger share than ``most_repeated`` of them in
    repeated three-word runs); ``frequent_lines`` (positions, among the lines
    that hold a word, of those above the limits); ``n_frequent_words``;
    ``kept``; and ``text_left``, the text without those lines.  A line is above
    the limits if more than ``least_documents`` distinct documents of its host
    hold it, and these are more than ``least_share`` of all its documents or
    more than ``most_documents``, however large the host.  A document is kept
    unless it failed or keeps less than ``least_left`` of its words.  Repeated
    rows count once; null texts are empty and fail; a null host is a host of
    its own.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("\0")).alias("host"))
    row = [F.xxhash64("doc_id", "host", "text").alias("_row"), F.hash("text", "host", "doc_id").alias("_check")]
    frequent = storage.write_table(frequent_lines(docs, least_documents, least_share, most_documents),
                                   storage.new_run_dir(docs.sparkSession, "frequent_lines"))
    lines = docs.select("host", *row, F.posexplode(_solid_lines(F.col("text"))).alias("at", "value"))
    lines = lines.select("host", "_row", "_check", "at", _line_key(F.col("value")).alias("line"), F.size(_words(F.col("value"))).alias("words"))
    # rows that repeat another one add the same positions, which a set holds once
    losses = lines.join(frequent, ["host", "line"]).groupBy("_row", "_check").agg(F.collect_set(F.struct("at", "words")).alias("lost"))
    stats = text_statistics(docs.select("doc_id", "text", *row))
    lost = F.coalesce("lost", F.array().cast("array<struct<at:int,words:int>>"))
    judged = stats.join(losses, ["_row", "_check"], "left").withColumns({
        "base_failed": (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        "frequent_lines": F.array_sort(lost["at"]), "n_frequent_words": F.aggregate(lost["words"], F.lit(0), lambda a, b: a + b).cast("long")})
    left = F.col("n_words") - F.col("n_frequent_words")
    text_left = F.when(F.size("frequent_lines") > 0, without_lines(F.col("text"), F.col("frequent_lines"))).otherwise(F.col("text"))
    return judged.withColumns({"kept": ~F.col("base_failed") & (left >= least_left * F.col("n_words")), "text_left": text_left}).drop(
        "_row", "_check", "lost", "text")


def without_lines(text: Column, positions: Column) -> Column:
    """The text without the lines at ``positions`` (counted among the lines that hold a word) and without blank lines."""
    lines = _solid_lines(text)
    every = F.when(F.size(lines) > 0, F.sequence(F.lit(0), F.size(lines) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(F.array_except(every, positions), lambda at: F.get(lines, at)), "\n")
