"""Unsupervised call drivers: topics learned from transcript text with distributed LDA.

Each call's text (all turns of its valid transcript) is tokenised, stop
words are removed and the rest, hashed to a term space of fixed size, feeds
Spark ML's LDA, so the model does not grow with the vocabulary. A call's primary and
secondary topic are the two largest entries of its topic distribution; the
weekly share of calls per primary topic tracks how drivers move.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.scores import week_start
from callscope.session import reuse


def call_text(transcripts_latest: DataFrame) -> DataFrame:
    """(conversation_id, started_at, text) with every turn of the call joined by spaces."""
    return transcripts_latest.select(
        "conversation_id",
        "started_at",
        F.array_join(F.transform(F.coalesce(F.col("turns"), F.array()), lambda t: F.coalesce(t.getField("text"), F.lit(""))), " ").alias("text"),
    )


def term_number(word: Column, terms: int) -> Column:
    """The place of a word in a term space of fixed size."""
    return F.pmod(F.xxhash64(word), F.lit(terms)).cast("int")


def topic_labels(words: DataFrame, topics: DataFrame, terms: int) -> DataFrame:
    """``topic`` and ``label``: the words behind each topic's ``termIndices``, in order.

    Where words share a term, the most frequent one stands for it (ties: the first in order).
    """
    top = topics.select(F.col("topic").cast("bigint").alias("topic"), F.posexplode("termIndices").alias("at", "term"))
    each = words.select(F.explode("_words").alias("word")).withColumn("term", term_number(F.col("word"), terms))
    counts = each.join(F.broadcast(top.select("term").distinct()), "term").groupBy("term", "word").agg(F.count(F.lit(1)).alias("n"))
    names = counts.groupBy("term").agg(F.min_by("word", F.struct(-F.col("n"), "word")).alias("word"))
    ordered = top.join(names, "term", "left").groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("_all"))
    return ordered.select("topic", F.array_join(F.col("_all.word"), " ").alias("label"))


def topic_model(texts: DataFrame, k: int = 6, max_iter: int = 20, seed: int = 7, top_terms: int = 3, terms: int = 1 << 16):
    """Fit LDA and return (per-call topics, weekly topic shares, topic labels).

    Per call: primary_topic, primary_confidence, secondary_topic,
    secondary_confidence. Topic labels are the top terms of each topic, each
    named by its most frequent word. Words share one of ``terms`` numbers by
    their hash; none is left out.
    """
    tok = RegexTokenizer(inputCol="text", outputCol="_tok", pattern="[^a-z']+", toLowercase=True, minTokenLength=3)
    sw = StopWordsRemover(inputCol="_tok", outputCol="_words")
    words = sw.transform(tok.transform(texts))
    numbers = words.withColumn("_terms", F.transform("_words", lambda w: term_number(w, terms).cast("string")))
    count = CountVectorizerModel.from_vocabulary([str(i) for i in range(terms)], inputCol="_terms", outputCol="_tf")
    # The fit makes one pass per iteration: materialise the term counts once (a reliable checkpoint in the
    # shared folder) instead of re-tokenising every transcript on every pass.
    tf = reuse(count.transform(numbers).select("conversation_id", "started_at", "_tf"))
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="_tf", topicDistributionCol="_dist", optimizer="online", subsamplingRate=1.0).fit(tf)
    labels = reuse(topic_labels(words, lda.describeTopics(top_terms), terms))
    dist = lda.transform(tf).select("conversation_id", "started_at", vector_to_array("_dist").alias("_d"))
    ranked = F.array_sort(F.transform("_d", lambda p, i: F.struct((-p).alias("np"), i.cast("bigint").alias("topic"))))
    per_call = dist.select(
        "conversation_id",
        week_start(F.to_date("started_at")).alias("week_start"),
        F.get(ranked, 0).getField("topic").alias("primary_topic"),
        (-F.get(ranked, 0).getField("np")).alias("primary_confidence"),
        F.get(ranked, 1).getField("topic").alias("secondary_topic"),
        (-F.get(ranked, 1).getField("np")).alias("secondary_confidence"),
    )
    counts = per_call.groupBy("week_start", F.col("primary_topic").alias("topic")).agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("week_start")
    weekly = counts.withColumn("share", F.col("calls") / F.sum("calls").over(w))
    # the calendar week before; a topic without calls there had a share of zero if the week had any calls
    before = weekly.select(F.date_add("week_start", 7).alias("week_start"), "topic", F.col("share").alias("_was"))
    weeks = counts.select(F.date_add("week_start", 7).alias("week_start"), F.lit(0.0).alias("_none")).distinct()
    weekly = weekly.join(before, ["week_start", "topic"], "left").join(weeks, "week_start", "left")
    weekly = weekly.withColumn("share_change", F.col("share") - F.coalesce("_was", "_none")).drop("_was", "_none")
    return per_call, weekly.join(labels, "topic", "left"), labels
