"""Benchmark decontamination with DataFrame functions only.

Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z. A benchmark item's
windows are its runs of 13 words; a shorter item is one window. A first scan tests every document against
a hash set of short word runs taken from the windows, stepping so far that no window can be missed: with
runs of g words, each window of L words holds one that starts at a multiple of L - g + 1. Documents with a
run in the set are then searched at every position, and each hit is verified on the window's words.

Null texts have no words and items without words or id are skipped. Documents are answered row by row;
rows that repeat an id are read as one document and share the hits of all of them. Rows without an id are
counted but never searched. Other columns are ignored. Benchmark data is broadcast only up to
``BROADCAST_WINDOWS`` windows; beyond that the joins shuffle and every document is searched in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.store import stored

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_WINDOWS = 200_000


def split_words(text: Column) -> Column:
    """The words of a text in their original case."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda word: word != "")


def window_at(words: Column, start: Column, width: Column | int) -> Column:
    """The words of one window as a string."""
    return F.translate(F.array_join(F.slice(words, start + 1, width), " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(words, width, items)``: the distinct windows of all items with the ids of the items that hold them."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), split_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("start")
    found = items.select("item_id", "words", "width", starts)
    found = found.select("item_id", "width", window_at(F.col("words"), F.col("start"), F.col("width")).alias("window"))
    return found.groupBy("window", "width").agg(F.collect_set("item_id").alias("items"))


def _run_lengths(width: int) -> tuple[int, int]:
    """Length of the runs to look for and the step between the positions to test."""
    run = width // 2 + 1
    return run, width - run + 1


def _may_hold_window(windows: DataFrame, widths: list[int]) -> Column:
    """Whether any tested run of a document's ``words`` is in the hash set of the windows' runs.

    Runs are hashed blind to the case of all letters, so the test can only find too much.
    """
    test = F.lit(False)
    for width in widths:
        run, step = _run_lengths(width)
        starts = windows.where(F.col("width") == width).select(F.split("window", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.lit(step))).alias("start"))
        known = starts.select(F.xxhash64(F.lower(F.array_join(F.slice("words", "start", run), " "))).alias("run")).distinct()
        hashes = ", ".join(f"{row.run}L" if row.run > -(2**63) else "long('-9223372036854775808')" for row in known.collect())
        tested = f"sequence(1, greatest(size(words) - {run - 1}, 1), {step})"
        test = test | F.expr(f"exists({tested}, i -> xxhash64(lower(array_join(slice(words, i, {run}), ' '))) in ({hashes}))")
    return test


def _spots(starts: Column, width: int) -> Column:
    return F.transform(starts, lambda i: F.struct(i.alias("start"), window_at(F.col("words"), i, width).alias("window")))


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """All documents as ``(doc_id, n_words)`` and the verified hits as ``(doc_id, start, width, items)``."""
    windows = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    bounded = windows.count() <= BROADCAST_WINDOWS
    words = split_words(F.col("text"))
    scanned = docs.select("doc_id", words.alias("words"))
    maybe = F.lit(True)
    if bounded:
        widths = sorted(row.width for row in windows.select("width").distinct().collect())
        maybe = _may_hold_window(windows, widths)
    scanned = stored(scanned.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("doc_id").isNotNull() & maybe, F.col("words")).alias("words")), "scanned-documents")
    suspects = scanned.where("words is not null")
    hits = None
    for width in range(1, window + 1) if not bounded else widths:
        last = F.size("words") - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
        found = suspects.select("doc_id", F.explode(_spots(starts, width)).alias("spot")).select("doc_id", "spot.*")
        own = windows.where(F.col("width") == width)
        found = found.join(F.broadcast(own) if bounded else own, "window").select("doc_id", "start", "width", "items")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = suspects.sparkSession.createDataFrame([], "doc_id long, start int, width int, items array<string>")
    return scanned.select("doc_id", "n_words"), stored(hits, "benchmark-hits")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """One row per document: ``(doc_id, n_words, n_hit, items, contaminated)``.

    n_hit counts the words inside any window, items lists the ids found in string order, and a document is
    contaminated when hit words make up ``percent`` of its words or more.
    """
    every, hits = find_windows(docs, benchmark, window)
    spots = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("word"))
    covered = spots.distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = hits.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = every.join(covered.join(items, "doc_id"), "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
    judged = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return result.select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"), judged.alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """The documents that are not contaminated, with all columns; rows without an id stay."""
    gone = contamination(docs, benchmark, window, percent).where("contaminated").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, with every hit word and the separators behind it cut out of the text."""
    _, hits = find_windows(docs, benchmark, window)
    spots = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("word"))
    cut = spots.groupBy("doc_id").agg(F.collect_set("word").alias("cut"))
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    lead = F.regexp_extract("text", rf"^({SEPARATORS})", 1)
    parts = F.regexp_extract_all("text", F.lit(rf"({word}(?:{SEPARATORS})?)"), F.lit(1))
    left = F.filter(parts, lambda part, i: ~F.array_contains("cut", i))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(left, "")))
    rows = docs.select("doc_id", "text", F.struct(docs.columns).alias("row"))
    return rows.join(cut, "doc_id", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
