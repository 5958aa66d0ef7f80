"""Phrases of any length that several authors use, such as slogans and copied passages.

The search starts from runs of a few words that enough authors use and lengthens them.
All places of a phrase go on together: as far as their next words agree, which the
least and the greatest continuation tell, they move in one step; where they part, each
next word with enough authors leads on.  So the number of steps follows how often
copies differ, not how long they are.  (Only a text that repeats one word many times
takes a step for each repetition.)

A phrase that always follows the same word is part of a longer one.  Its places are
dropped, which leaves few places within copied passages but their starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadscope.functions.text import ngrams, token_array
from threadscope.operators.grouping import require_columns
from threadscope.operators.threads import cut_lineage
from threadscope.session import fresh_output_dir

AHEAD = 128  # words that one step looks ahead
PHRASE = ["first_id", "first_pos"]  # the first place of a phrase stands for it


def _frequent(bodies: DataFrame, words: int, least: int) -> DataFrame:
    """``(id, author, before, at, gram)``: runs of ``words`` tokens that may come in
    ``least`` texts, ``at`` from 0, with the word before each ('' at the start).

    Only a number for each run is shuffled.  Runs that share a number by chance are
    told apart by whoever counts the runs that are left.
    """
    grams = ngrams("tokens", words)
    coded = bodies.select("id", F.posexplode(F.transform(grams, lambda g: F.xxhash64(g))).alias("at", "code"))
    alike = coded.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("code"))).filter(F.col("n") >= least)
    kept = alike.groupBy("id").agg(F.collect_list("at").alias("places"))
    texts = bodies.join(kept, "id").select("id", "author", "tokens", "places", grams.alias("grams"))
    return texts.select("id", "author", F.inline(F.transform("places", lambda at: F.struct(
        F.when(at > 0, F.get("tokens", at - 1)).otherwise("").alias("before"), at.alias("at"), F.get("grams", at).alias("gram")))))


def _starts(bodies: DataFrame, words: int, min_authors: int) -> DataFrame:
    """Places ``(id, pos)`` of the shortest phrases, ``pos`` from 1, with their phrase."""
    grams = cut_lineage(_frequent(bodies, words, min_authors))
    used = (grams.groupBy("gram", "author").agg(F.min("before").alias("low"), F.max("before").alias("high"))
            .groupBy("gram").agg(F.count(F.lit(1)).alias("authors"), F.min("low").alias("low"), F.max("high").alias("high")))
    kept = cut_lineage(used.filter((F.col("authors") >= min_authors) & ((F.col("low") == "") | (F.col("low") != F.col("high"))))
                       .select("gram"))
    places = cut_lineage(grams.select("id", (F.col("at") + 1).alias("pos"), "gram").join(kept, "gram"))
    first = places.groupBy("gram").agg(F.min(F.struct("id", "pos")).alias("first"))
    return places.join(first, "gram").select(
        F.col("first.id").alias("first_id"), F.col("first.pos").alias("first_pos"), "id", "pos", F.lit(words).alias("n_words"))


def _moved_on(places: DataFrame, bodies: DataFrame) -> DataFrame:
    """``places`` of phrases lengthened by the words that all their places share, with
    the words around them: null at an end of a text, '' where more words may agree."""
    seen = places.join(bodies, "id").select(
        *PHRASE, "id", "pos", "n_words", "author", "created_utc", F.get("tokens", F.col("pos") - 2).alias("before"),
        F.slice("tokens", F.col("pos") + F.col("n_words"), AHEAD).alias("ahead"))
    parted = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    shared = (seen.groupBy(*PHRASE).agg(F.min("ahead").alias("low"), F.max("ahead").alias("high"))
              .select(*PHRASE, F.when(parted == 0, F.size("low")).otherwise(parted - 1).alias("shared")))
    after = F.when(F.col("shared") < AHEAD, F.get("ahead", "shared")).otherwise("")
    return seen.join(shared, PHRASE).select(
        *PHRASE, "id", "pos", (F.col("n_words") + F.col("shared")).alias("n_words"), "author", "created_utc", "before",
        after.alias("after"))


def _uses(places: DataFrame) -> DataFrame:
    """Authors, first time and first place of each phrase, alone (``side`` 0), with the
    word before it (1) and with that after it (2)."""
    forms = F.array(*[F.struct(F.lit(side).alias("side"), word.alias("word"))
                      for side, word in enumerate([F.lit(""), F.col("before"), F.col("after")])])
    each = places.select(*PHRASE, "n_words", "author", "created_utc", F.struct("id", "pos").alias("place"), F.inline(forms))
    key = [*PHRASE, "n_words", "side", "word"]
    first = [F.min("created_utc").alias("created_utc"), F.min("place").alias("place")]
    return each.groupBy(*key, "author").agg(*first).groupBy(*key).agg(F.count(F.lit(1)).alias("authors"), *first)


def spreading_phrases(comments: DataFrame, min_authors: int = 3, least_words: int = 5) -> DataFrame:
    """``(phrase, n_words, n_authors, first_utc)``: the longest phrases that at least
    ``min_authors`` authors use, and when each was first posted.

    Phrases within a longer one of these are left out.  Words are the normalized tokens
    of a body.  Comments without body or author and those of deleted accounts don't count.
    """
    require_columns(comments, "body", "author", "created_utc")
    spark = comments.sparkSession
    texts = (comments.filter("body is not null and author != '[deleted]'")
             .select("author", token_array("body").alias("tokens"), "created_utc")
             .groupBy("author", "tokens").agg(F.min("created_utc").alias("created_utc"))
             .filter(F.size("tokens") >= least_words))
    # Stored, so that the numbers stay the same whenever a part is read again.
    bodies = cut_lineage(texts.withColumn("id", F.monotonically_increasing_id()))
    found = fresh_output_dir(spark, "spreading_phrases")
    places, step = cut_lineage(_starts(bodies, least_words, min_authors)), 0
    while step == 0 or not places.isEmpty():
        moved = cut_lineage(_moved_on(places, bodies))
        uses = cut_lineage(_uses(moved))
        authors = lambda side: F.max(F.when((F.col("side") == side) & F.col("word").isNotNull(), F.col("authors")))
        phrases = uses.groupBy(*PHRASE, "n_words").agg(
            authors(0).alias("n_authors"), F.coalesce(authors(1), F.lit(0)).alias("longer_before"),
            F.coalesce(authors(2), F.lit(0)).alias("longer_after"),
            F.min(F.when(F.col("side") == 0, F.col("created_utc"))).alias("first_utc"),
            (F.count_if(F.col("side") == 1) > 1).alias("varied"),
            (F.count_if((F.col("side") == 1) & F.col("word").isNull()) > 0).alias("starts_text"))
        (phrases.filter((F.col("longer_before") < min_authors) & (F.col("longer_after") < min_authors))
         .select(*PHRASE, "n_words", "n_authors", "first_utc").write.parquet(f"{found}/step={step}"))
        going_on = (uses.filter((F.col("side") == 2) & F.col("word").isNotNull() & (F.col("authors") >= min_authors))
                    .join(phrases.filter("varied or starts_text").select(*PHRASE), PHRASE, "left_semi")
                    .select(*PHRASE, F.col("word").alias("after"), "place"))
        places = moved.join(going_on, [*PHRASE, "after"]).select(
            F.col("place.id").alias("first_id"), F.col("place.pos").alias("first_pos"), "id", "pos",
            (F.col("n_words") + F.when(F.col("after") == "", 0).otherwise(1)).alias("n_words"))
        places, step = cut_lineage(places), step + 1
    whole = spark.read.parquet(found).join(bodies.select(F.col("id").alias("first_id"), "tokens"), "first_id")
    return whole.select(F.array_join(F.slice("tokens", F.col("first_pos"), F.col("n_words")), " ").alias("phrase"),
                        F.col("n_words").cast("long").alias("n_words"), "n_authors", "first_utc")
