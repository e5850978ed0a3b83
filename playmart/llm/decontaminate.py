"""Find benchmark passages in documents with a positional inverted index.

1. Every document word that also occurs in the benchmark is posted as
   (term, document, position) in a stored index.
2. For each window of consecutive benchmark words, its REPLACED + 2 rarest
   terms are looked up.  Their postings, shifted by the term's place in the
   item, say where the item would start in a document; two must agree on it,
   as two are in place however the replaced words are chosen.
3. There the item's other terms are intersected with the index.  A window
   with all its words in place is an exact match.  One with a few words
   replaced is a near match.

All of it is joins and aggregations, so no document or posting list is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.common import ascii_lower, if_small, saved

#: What separates words: all ASCII characters but digits and letters.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOW = 10

#: Words of a window that may differ in a near match.
REPLACED = 2

#: Closes every document in the index; its position is the number of words.
END = ""


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none if it is NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def token_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings (doc_id, at, term) of the given ``terms`` in ``docs``."""
    ended = F.concat(words(F.col("text")), F.array(F.lit(END)))
    tokens = docs.select("doc_id", F.posexplode(ended).alias("at", "term"))
    return saved(tokens.join(terms, "term").select("doc_id", "at", "term"), "token-index")


def _rarest_terms(places: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The terms of every window that the documents use least, with their place in the phrase.

    A term that no document uses counts as replaced and needs no lookup.
    """
    used = index.groupBy("term").agg(F.count("*").alias("used"))
    first = F.greatest(F.lit(0), F.col("place") - (window - 1))
    last = F.greatest(F.lit(0), F.least(F.col("place"), F.col("length") - window))
    per_window = places.join(used, "term", "left").withColumn("window", F.explode(F.sequence(first, last)))
    order = Window.partitionBy("phrase", "window").orderBy("used", "place")
    ranked = per_window.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= REPLACED + 2) & F.col("used").isNotNull())
    return saved(ranked.select("phrase", "length", "place", "term").distinct(), "rarest-terms")


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Match windows of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    An item shorter than ``window`` words is one window; one without words
    matches nothing.  A near match has at least two words in place and may
    reach over an end of the document.  Returns the matched windows (doc_id,
    item_id, ``at``, ``length`` and whether ``exact``), and every document's
    ``n_words``.
    Items with equal words are matched once and reported under each id.
    """
    named = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    named = saved(named.withColumn("phrase", F.xxhash64("words")).distinct(), "phrases")
    phrases = named.dropDuplicates(["phrase"])
    places = saved(
        phrases.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("place", "term")),
        "phrase-terms",
    )
    end = docs.sparkSession.createDataFrame([(END,)], "term string")
    index = token_index(docs, saved(places.select("term").distinct().unionByName(end), "terms"))

    needed = F.least(F.lit(window), F.col("length"))
    start = (F.col("at") - F.col("place")).alias("start")
    hits = index.join(_rarest_terms(places, index, window), "term").groupBy("doc_id", "phrase", "length", start).agg(F.count("*").alias("hits"))
    aligned = saved(hits.where(F.col("hits") >= F.least(F.lit(2), needed)).drop("hits"), "alignments")

    wanted = aligned.join(places.drop("length"), "phrase").withColumn("at", F.col("start") + F.col("place"))
    some = index.join(if_small(saved(aligned.select("doc_id").distinct(), "matched-ids")), "doc_id", "left_semi")
    in_place = Window.partitionBy("doc_id", "phrase", "start").orderBy("place")
    # Each word in place stands for the windows in which it is the first such word, after 0 to REPLACED others.
    present = F.array(*(F.count("*").over(in_place.rangeBetween(0, window - 1 - n)) for n in range(min(window, REPLACED + 1))))
    found = (
        some.join(wanted, ["doc_id", "at", "term"])
        .withColumn("since", F.col("place") - F.coalesce(F.lag("place").over(in_place), F.lit(-1)))
        .withColumn("counts", present)
        .select("*", F.posexplode("counts").alias("skipped", "present"))
        .where((F.col("skipped") < F.col("since")) & (F.col("place") - F.col("skipped") + needed <= F.col("length")))
        .where(F.col("present") >= F.greatest(F.least(F.lit(2), needed), needed - REPLACED))
        .select("doc_id", "phrase", (F.col("at") - F.col("skipped")).alias("at"), needed.alias("length"), (F.col("present") == needed).alias("exact"))
    )
    matches = found.join(named.select("phrase", "item_id"), "phrase").drop("phrase")
    return saved(matches, "matches"), index.where(F.col("term") == END).select("doc_id", F.col("at").alias("n_words"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What of each document is benchmark text.

    One row per document: ``n_words``, ``n_hit`` (words inside an exact
    match), ``items`` (sorted text ids of the items matched exactly; a NULL
    id marks words but isn't listed), ``near_items`` (items matched with words
    replaced, exact ones left out) and ``contaminated``.
    """
    matches, sizes = benchmark_matches(docs, items, window)
    spans = matches.where("exact").select("doc_id", "at", "length").distinct()
    hit = (
        spans.select("doc_id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("at"))
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    ids = matches.groupBy("doc_id", "item_id").agg(F.max("exact").alias("exact")).where("item_id is not null").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.sort_array(F.collect_set(F.when(~F.col("exact"), F.col("item_id").cast("string")))).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    return sizes.join(hit, "doc_id", "left").join(ids, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
