"""Finds passages of benchmark items in training documents with a positional
inverted index, using DataFrame functions only.

The words of the corpus are counted, for those words that items use. Every
window of an item is then looked up by its rarest words: postings of these
words are stored with their positions, each list is moved by the word's offset
in the window, and where two lists meet, the phrase may start. The few places
left are compared word by word in the documents themselves. Passages that were
reworded are found by the same postings, where the rare words stand near each other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater import paths

#: Everything that separates words once A to Z are lower-cased: ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text in order; none for NULL."""
    low = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(low, SEPARATORS), "")


def item_windows(items: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(item, words, width, at, phrase): the windows of every item, each
    ``width`` words long; an item of fewer words is one window."""
    rows = items.select(F.col(key).alias("item"), words(text).alias("words")).where(F.size("words") > 0).distinct()
    rows = rows.withColumn("width", F.least(F.lit(width), F.size("words")))
    return rows.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))).alias("at")).withColumn(
        "phrase", F.slice("words", F.col("at") + 1, F.col("width")))


def postings(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(term, doc, pos) for every occurrence of the ``terms`` in ``docs``, which
    has a column ``doc`` to name its rows by."""
    found = docs.select("doc", F.posexplode(words(text)).alias("pos", "term"))
    return found.join(terms, "term", "left_semi").select("term", "doc", "pos")


class Index(NamedTuple):
    """Stored tables: the windows; their rarest words (window, term, offset, rank),
    ranked from 1; and the postings of these words."""

    windows: DataFrame
    rarest: DataFrame
    postings: DataFrame


def index(docs: DataFrame, windows: DataFrame, text: str, terms_used: int, repeated: bool = True) -> Index:
    """The index to look ``windows`` up by their ``terms_used`` rarest words. A word
    that stands in a window twice counts twice if ``repeated``, else once."""
    run = paths.new_run_dir(docs.sparkSession, "index")
    windows = paths.materialise(windows.withColumn("window", F.xxhash64("item", "phrase", "at")), run, "windows")
    used = windows.select("window", F.posexplode("phrase").alias("offset", "term"))
    if not repeated:
        used = used.groupBy("window", "term").agg(F.min("offset").alias("offset"))
    vocabulary = paths.materialise(used.select("term").distinct(), run, "vocabulary")
    seen = docs.select(F.explode(words(text)).alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").count()
    seen = paths.materialise(seen, run, "counts")
    # A window is small, so ranking its words gathers no more than ``width`` rows.
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "term", "offset"))
    rarest = used.join(seen, "term", "left").na.fill(0, ["count"]).withColumn("rank", rank).where(F.col("rank") <= terms_used)
    rarest = paths.materialise(rarest.select("window", "term", "offset", "rank"), run, "rarest")
    return Index(windows, rarest, paths.materialise(postings(docs, rarest.select("term").distinct(), text), run, "postings"))


def places(docs: DataFrame, windows: DataFrame, text: str = "text", terms_used: int = 2) -> DataFrame:
    """(doc, item, words, width, shift): where item word 0 would fall if the
    rarest words of a window of the item stand in ``doc`` as in the window."""
    windows, rarest, stored = index(docs, windows, text, terms_used)
    starts = stored.join(rarest, "term").select("window", "doc", (F.col("pos") - F.col("offset")).alias("start"), "rank").where("start >= 0")
    met = starts.where("rank = 1").drop("rank")
    for r in range(2, terms_used + 1):
        other = starts.where(F.col("rank") == r).drop("rank")
        single = windows.where(F.col("width") < r).select("window")
        met = met.join(other, ["window", "doc", "start"], "left_semi").union(met.join(single, "window", "left_semi"))
    return met.join(windows, "window").select("doc", "item", "words", "width", (F.col("start") - F.col("at")).alias("shift")).distinct()


def near_passages(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", width: int = 13, terms_used: int = 5, distance: int = 20) -> DataFrame:
    """(key, item, n_windows): documents that hold passages of items with words
    inserted, left out or swapped, and how many windows of the item they hold.

    A window is held where its rarest word stands with its other ``terms_used`` - 1
    rarest words at most ``distance`` words away, in any order. Windows that stand
    there in full are among them if ``distance`` is at least ``width`` - 1.
    """
    named = docs.select(F.col(key), F.sha2(F.col(text), 256).alias("doc"), F.col(text).alias("text"))
    windows, rarest, stored = index(named.select("doc", "text").distinct(), item_windows(items, item_key, item_text, width), "text", terms_used, repeated=False)
    found = stored.join(rarest, "term").select("window", "doc", "pos", "rank")
    # Positions meet in stretches of ``distance`` words, each with its neighbours,
    # so a word is compared only with those near it.
    stretch = F.floor(F.col("pos") / (distance + 1))
    first = found.where("rank = 1").select("window", "doc", F.col("pos").alias("first"), F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    others = found.where("rank > 1").select("window", "doc", "pos", "rank", stretch.alias("stretch"))
    near = first.join(others, ["window", "doc", "stretch"]).where(F.abs(F.col("pos") - F.col("first")) <= distance)
    near = near.groupBy("window", "doc", "first").agg(F.count_distinct("rank").alias("others"))
    needed = rarest.groupBy("window").agg((F.count("*") - 1).alias("others"))
    alone = found.join(needed.where("others = 0"), "window", "left_semi").select("window", "doc")
    held = near.join(needed, ["window", "others"], "left_semi").select("window", "doc").union(alone).distinct()
    held = held.join(windows.select("window", "item"), "window").groupBy("doc", "item").agg(F.count_distinct("window").alias("n_windows"))
    return named.select(key, "doc").join(held, "doc").select(key, "item", "n_windows")


def contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  width: int = 13, share: int = 20) -> DataFrame:
    """``docs`` with n_words, n_hit (words inside an occurrence of an item's
    window), items (their distinct keys as sorted strings) and contaminated.

    A document is contaminated if at least one in ``share`` of its words is hit.
    Rows without text or words have none hit. Repeated documents and items are
    judged alike; items without words match nothing. Columns of ``docs`` that
    bear these names are replaced.
    """
    run = paths.new_run_dir(docs.sparkSession, "decontamination")
    made = ("n_words", "n_hit", "items", "contaminated")
    # Rows are named by content, so that every scan finds the same names; a rare
    # clash only adds places to compare.
    doc = F.xxhash64(F.col(text)).alias("doc")
    found = places(docs.select(doc, text), item_windows(items, item_key, item_text, width), text)
    found = paths.materialise(found.groupBy("doc").agg(F.collect_set(F.struct("item", "words", "width", "shift")).alias("places")), run, "places")
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in made), F.xxhash64(F.col(text)).alias("__doc"))
    # Places hold the words of whole items, so they are never broadcast, however few they are.
    found = found.select(F.col("doc").alias("__doc"), F.col("places").alias("__places")).hint("shuffle_hash")
    rows = rows.join(found, "__doc", "left").withColumn("__words", words(text))

    def hits(place: Column) -> Column:
        """Starts in the document of the item's windows that stand there in full."""
        first = F.greatest(F.lit(0), -place["shift"])
        same = lambda i: F.slice("__words", place["shift"] + i + 1, place["width"]) == F.slice(place["words"], i + 1, place["width"])
        starts = F.filter(F.sequence(first, F.size(place["words"]) - place["width"]), same)
        return F.struct(place["item"].cast("string").alias("item"), F.flatten(F.transform(
            starts, lambda i: F.sequence(place["shift"] + i, place["shift"] + i + place["width"] - 1))).alias("at"))

    rows = rows.withColumn("__hits", F.filter(F.transform("__places", hits), lambda h: F.size(h["at"]) > 0))
    rows = rows.select(*(c for c in docs.columns if c not in made), F.size("__words").alias("n_words"),
                       F.coalesce(F.size(F.array_distinct(F.flatten("__hits.at"))), F.lit(0)).alias("n_hit"),
                       F.coalesce(F.array_sort(F.array_distinct("__hits.item")), F.array().cast("array<string>")).alias("items"))
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))
