"""Recurring problems behind many exception messages.

Messages about one problem mostly differ in a number or a name. Numbers are masked first;
then wordings of equal length that differ in a single word are grouped, and so are those
linked by a chain of such pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.operators.components import linked_groups
from feedwatch.session import checkpointed

ANY = "<*>"
FEED = "batch_config_sk"


def exception_templates(events: DataFrame, min_words: int = 3) -> DataFrame:
    """Per template the number of distinct events, of feeds, and the earliest and latest event.

    A template is a group's words with ``<*>`` for those with a digit and wherever the group's
    messages differ. Messages of fewer than ``min_words`` words are only grouped with equal
    ones; events whose message is NULL or blank are left out. Wordings that differ in one word
    are found through what they share, the rest of the message, so no two are compared.
    """
    words = F.filter(F.split("event_message", r"[ \t\n\r]+"), lambda word: word != "")
    wording = F.array_join(F.transform(words, lambda word: F.when(word.rlike("[0-9]"), ANY).otherwise(word)), " ")
    own = events.select("event_sk", FEED, "event_ts", wording.alias("wording")).filter("wording <> ''").dropDuplicates(["event_sk"])
    # Far fewer rows than events: one for each wording and feed.
    used = checkpointed(own.groupBy(F.md5("wording").alias("id"), FEED).agg(
        F.min("wording").alias("wording"), F.count("*").alias("events"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")))
    wordings = used.groupBy("id").agg(F.min("wording").alias("wording"))
    roots = linked_groups(_one_word_apart(wordings, min_words))

    placed = wordings.join(roots, F.col("id") == F.col("node")).select("root", F.posexplode(F.split("wording", " ")).alias("place", "word"))
    merged = placed.groupBy("root", "place").agg(F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(ANY).alias("word"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda part: part.word)
    templates = roots.join(merged.groupBy("root").agg(F.array_join(in_order, " ").alias("template")), "root").select(F.col("node").alias("id"), "template")

    named = used.join(templates, "id", "left").withColumn("template", F.coalesce("template", "wording"))
    per_feed = named.groupBy("template", FEED).agg(F.sum("events").alias("events"), F.min("first").alias("first"), F.max("last").alias("last"))
    return per_feed.groupBy("template").agg(
        F.sum("events").alias("events"), F.count(FEED).alias("feeds"), F.min("first").alias("first_event_ts"), F.max("last").alias("last_event_ts"))


def _one_word_apart(wordings: DataFrame, min_words: int) -> DataFrame:
    """Links (``a``, ``b``) that tie together all wordings with equal words in all places but
    one: each is linked to the smallest ``id`` among them."""
    # Two hashes of a word at its place. Combined by XOR, they stand for a message, and
    # taking a word's own hashes out again leaves those of the rest.
    hashes = lambda word, place: (F.xxhash64(place, word), F.xxhash64(word, place))
    combined = lambda side: F.aggregate(F.transform("words", lambda word, place: hashes(word, place)[side]), F.lit(0).cast("long"), lambda all, one: all.bitwiseXOR(one))
    long_enough = wordings.select("id", F.split("wording", " ").alias("words")).filter(F.size("words") >= min_words)
    # In a step of its own, since columns beside an explode are computed for each of its rows.
    whole = long_enough.select("id", "words", F.size("words").alias("n"), combined(0).alias("x"), combined(1).alias("y"))
    places = whole.select("id", "n", "x", "y", F.posexplode("words").alias("place", "word"))
    x, y = hashes(F.col("word"), F.col("place"))
    rests = places.select("id", F.struct("n", "place", F.col("x").bitwiseXOR(x).alias("x"), F.col("y").bitwiseXOR(y).alias("y")).alias("rest"))
    shared = rests.groupBy("rest").agg(F.min("id").alias("b"), F.max("id").alias("most")).filter("b <> most").drop("most")
    return rests.join(shared, "rest").select(F.col("id").alias("a"), "b")
