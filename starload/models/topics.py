"""Cluster closure notes into topics using spherical k-means over hashed words.

Notes are short and usually cover one topic, so clustering suits them better than a mixture model.
However, two notes on the same topic may share no topical words, while both contain a crew name and
boilerplate. Each word is therefore expanded with related words (``associates``): those that
co-occur with it far more often than by chance, but not always. For example, "patched" expands to
the things that get patched. Names and boilerplate co-occur evenly with everything, so they have no
related words and carry little weight.

Crews often repeat the same note, so notes are deduplicated before tokenizing and tagging.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import measures
from starload.functions.text import words
from starload.models.store import ModelStore
from starload.operators.components import label_components
from starload.operators.lookup import lookup
from starload.schemas import CASE_ID
from starload.session import run_concurrently
from starload.sources.scratch import materialize

_NOTE = "closure_reason"
_HASHED_FEATURES = 2**16
_TERMS_PER_LABEL = 5
_NUM_INITIALIZATIONS = 3
# Merge clusters into one topic when the cosine similarity of their centroids exceeds this.
_TOPIC_MERGE_THRESHOLD = 0.6

# A related word must meet a minimum support (request count), confidence (share of the word's
# requests) and lift. Pairs at or above _PHRASE_SHARE are part of a fixed phrase and are excluded.
_FEWEST_REQUESTS = 3
_LEAST_SHARE = 0.05
_PHRASE_SHARE = 0.9
_LEAST_LIFT = 2
# Term frequency of a related word at 100% confidence. A note's own words count once each.
_RELATED_WORD_WEIGHT = 20


def tag_closed_requests(
    facts: DataFrame, store: ModelStore, max_topics: int = 16, seed: int = 0
) -> DataFrame:
    """Tag each closed request with a 1-based ``topic`` and its distinctive ``topic_terms``.

    Finds at most ``max_topics`` topics. Both columns are null if the request's note has no words.
    """
    closed = facts.where(F.col("status") == "CLOSED").select(
        "request_id", CASE_ID, _NOTE
    )
    notes = (
        closed.groupBy(_NOTE)
        .agg(measures.requests())
        .withColumn("words", _terms(F.col(_NOTE)))
    )
    notes = materialize(notes).where("size(words) > 0")

    tags = notes.selectExpr(
        _NOTE, "BIGINT(NULL) AS topic", "STRING(NULL) AS topic_terms"
    )
    if not notes.isEmpty():
        examples = materialize(
            notes.groupBy("words").agg(*measures.sum_measures("requests"))
        )
        freqs = _word_frequencies(examples)
        related = store.save_table("associates", _find_related_words(examples, freqs))
        examples = materialize(_with_related_words(examples, related))
        model = _fit(examples, max_topics, seed)
        store.save_pipeline(model)
        topic = (
            F.lit(_topic_numbers(model))[F.col("prediction")]
            .cast("long")
            .alias("topic")
        )
        tagged = materialize(
            model.transform(examples).select("words", "requests", topic)
        )
        labelled = tagged.join(F.broadcast(_topic_labels(tagged, freqs)), "topic").drop(
            "requests"
        )
        tags = lookup(notes, labelled, ["words"]).select(tags.columns)
    return lookup(closed, store.save_table("note_topics", tags), [_NOTE])


def _terms(note: Column) -> Column:
    """Return the note's sorted, distinct words, excluding stop words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    content_words = F.filter(words(note), lambda word: ~word.isin(stop_words))
    return F.sort_array(F.array_distinct(content_words))


def _explode_words(examples: DataFrame) -> DataFrame:
    return examples.withColumn("word", F.explode("words"))


def _word_frequencies(examples: DataFrame) -> DataFrame:
    """Return the count (``uses``) and share (``overall``) of requests containing each ``word``."""
    total = examples.agg(F.sum("requests")).first()[0]
    counts = (
        _explode_words(examples).groupBy("word").agg(F.sum("requests").alias("uses"))
    )
    return materialize(counts.withColumn("overall", F.col("uses") / total))


def _find_related_words(examples: DataFrame, freqs: DataFrame) -> DataFrame:
    """Return related words, repeated by weight, for each word that has at least two."""
    pairs = materialize(
        _explode_words(examples)
        .withColumn("other", F.explode(F.array_remove("words", F.col("word"))))
        .groupBy("word", "other")
        .agg(*measures.sum_measures("requests"))
        .where(F.col("requests") >= _FEWEST_REQUESTS)
    )
    other_freqs = freqs.toDF("other", "other_uses", "other_overall")
    observed = F.col("requests")
    expected = F.col("uses") * F.col("other_overall")
    share = observed / F.col("uses")
    repeated = F.array_repeat(
        "other", F.round(share * _RELATED_WORD_WEIGHT).cast("int")
    )
    return (
        lookup(lookup(pairs, freqs, ["word"]), other_freqs, ["other"], drawn_from=pairs)
        .where(
            observed
            >= F.greatest(expected * _LEAST_LIFT, expected + 4 * F.sqrt(expected))
        )
        .where(
            (share >= _LEAST_SHARE)
            & (observed < _PHRASE_SHARE * F.least("uses", "other_uses"))
        )
        .groupBy("word")
        .agg(F.flatten(F.collect_list(repeated)).alias("associates"))
        .where(F.size(F.array_distinct("associates")) > 1)
    )


def _with_related_words(examples: DataFrame, related: DataFrame) -> DataFrame:
    terms = F.concat("words", F.flatten(F.collect_list("associates"))).alias("terms")
    return (
        lookup(_explode_words(examples), related, ["word"])
        .groupBy("words", "requests")
        .agg(terms)
    )


def _fit(examples: DataFrame, k: int, seed: int) -> PipelineModel:
    """Fit k-means from several initializations and return the pipeline with the lowest cost."""
    vectorizer = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=_HASHED_FEATURES
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    ).fit(examples)
    vectors = materialize(vectorizer.transform(examples).select("features", "requests"))
    # The block solver fails when it finds fewer than k distinct initial centroids.
    estimators = [
        KMeans(
            k=k,
            weightCol="requests",
            solver="row",
            tol=1e-2,
            seed=seed * _NUM_INITIALIZATIONS + i,
        )
        for i in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        examples.sparkSession, [partial(e.fit, vectors) for e in estimators]
    )
    return PipelineModel(
        [*vectorizer.stages, min(models, key=lambda m: m.summary.trainingCost)]
    )


def _topic_numbers(model: PipelineModel) -> list[int]:
    """Map each cluster to a topic, merging similar clusters since a large k can split a topic."""
    centroids = np.array(model.stages[-1].clusterCenters())
    norms = np.linalg.norm(centroids, axis=1)
    is_similar = centroids @ centroids.T > _TOPIC_MERGE_THRESHOLD * np.outer(
        norms, norms
    )
    components = label_components(len(centroids), np.array(np.nonzero(is_similar)))
    return (np.unique(components, return_inverse=True)[1] + 1).tolist()


def _topic_labels(tagged: DataFrame, freqs: DataFrame) -> DataFrame:
    """Label each ``topic`` with the words contributing most to its divergence from the corpus."""
    sizes = tagged.groupBy("topic").agg(F.sum("requests").alias("size"))
    counts = (
        _explode_words(tagged)
        .groupBy("topic", "word")
        .agg(*measures.sum_measures("requests"))
    )
    share = F.col("requests") / F.col("size")
    by_divergence = Window.partitionBy("topic").orderBy(
        F.desc(share * F.log(share / F.col("overall"))), F.desc(share), "word"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        counts.join(freqs, "word")
        .join(F.broadcast(sizes), "topic")
        .withColumn("rank", F.row_number().over(by_divergence))
        .where(F.col("rank") <= _TERMS_PER_LABEL)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, " ").alias("topic_terms"))
    )
