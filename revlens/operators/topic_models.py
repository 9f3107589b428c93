"""Topic models trained with Spark ML.

* A supervised classifier trained on human topic labels, to label low-rated
  reviews without paying for model calls.
* An unsupervised LDA model over low-rated review texts.

Both take runs of Unicode letters and digits, and single emoji, as tokens (the
texts are mostly Indonesian with emoji and mixed case) and train distributed.
Tokens are hashed, so none is left out of a model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import strip_whitespace
from revlens.schema import TOPICS

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def canonical_labels(labels: DataFrame, topics=TOPICS) -> DataFrame:
    """One usable label per review: trimmed, matched case-insensitively to the topics.

    A review labelled several times takes its most frequent topic, ties going
    to the most recently labelled one.
    """
    t = F.lower(strip_whitespace("topic"))
    canon = None
    for x in topics:
        canon = (F.when(t == x.lower(), F.lit(x)) if canon is None else canon.when(t == x.lower(), F.lit(x)))
    votes = (labels.select("review_id", canon.alias("label"), "labeled_at")
             .where(F.col("label").isNotNull())
             .groupBy("review_id", "label")
             .agg(F.count(F.lit(1)).alias("n"), F.max("labeled_at").alias("latest")))
    return (votes.groupBy("review_id")
            .agg(F.max_by("label", F.struct("n", "latest", "label")).alias("label")))


def review_texts(history: DataFrame, feed: DataFrame) -> DataFrame:
    """One text per review id: its stored text, else its text in the feed."""
    stored = (history.where(F.col("content_original").isNotNull())
              .groupBy("review_id")
              .agg(F.max_by("content_original", F.struct("reviewed_at", "content_original")).alias("h_text")))
    fed = (feed.where(F.col("content").isNotNull())
           .groupBy(F.col("reviewId").alias("review_id"))
           .agg(F.min_by("content", F.struct("fetched_at", "content")).alias("f_text")))
    return (stored.join(fed, "review_id", "full")
            .select("review_id", F.coalesce("h_text", "f_text").alias("text")))


def low_rated_texts(history: DataFrame, max_score: int = 3) -> DataFrame:
    """One text per stored review that has a low-rated row with text."""
    return (history.where((F.col("score") <= max_score) & F.col("content_original").isNotNull())
            .groupBy("review_id")
            .agg(F.max_by("content_original", F.struct("reviewed_at", "content_original")).alias("text")))


def _tokens() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False,
                          toLowercase=True)


def train_topic_classifier(labelled: DataFrame, topics=TOPICS, num_features: int = 1 << 18):
    """Fit a multinomial naive Bayes model on (text, label) rows.

    Features are whole-number counts, whose sums don't depend on the order of
    rows.  Smoothing is small because it counts for every hashed feature, most of
    which no text has.

    Returns the fitted pipeline model; its ``prediction`` indexes ``topics``.
    """
    index = F.array_position(F.array(*[F.lit(t) for t in topics]), F.col("label")) - 1
    train = labelled.select("text", index.cast("double").alias("y"))
    pipe = Pipeline(stages=[
        _tokens(),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="y", modelType="multinomial", smoothing=0.01),
    ])
    return pipe.fit(train)


def predict_topics(model, texts: DataFrame, topics=TOPICS) -> DataFrame:
    """Label texts with the fitted classifier: predicted topic and its probability."""
    names = F.array(*[F.lit(t) for t in topics])
    scored = model.transform(texts.select("review_id", "text"))
    return scored.select(
        "review_id",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_topic"),
        F.array_max(vector_to_array("probability")).alias("confidence"))


def topic_classifier(labels: DataFrame, history: DataFrame, feed: DataFrame, topics=TOPICS) -> DataFrame:
    """Train on human labels and label every low-rated stored review."""
    labelled = canonical_labels(labels, topics)
    ids = labelled.select("review_id")
    texts = review_texts(history.join(ids, "review_id", "left_semi"),
                         feed.join(ids, feed["reviewId"] == ids["review_id"], "left_semi"))
    labelled = labelled.join(texts, "review_id")
    labelled = labelled.where(F.col("text").isNotNull())
    model = train_topic_classifier(labelled, topics)
    return predict_topics(model, low_rated_texts(history), topics)


def lda_topics(history: DataFrame, k: int = 6, max_iter: int = 20, num_features: int = 1 << 16,
               top_terms: int = 8, seed: int = 7, stop_words=()) -> DataFrame:
    """Fit LDA on low-rated texts; per review its dominant topic, weight and top terms.

    A topic is described by tokens that are frequent in its reviews and rarer in
    others.  A text without any token has null in all three columns.
    """
    texts = low_rated_texts(history)
    kept = StopWordsRemover(inputCol="tokens", outputCol="kept", stopWords=list(stop_words), caseSensitive=True)
    counts = HashingTF(inputCol="kept", outputCol="features", numFeatures=num_features)
    tokens = Pipeline(stages=[_tokens(), kept, counts]).fit(texts).transform(texts).select("review_id", "kept", "features")
    some = F.size("kept") > 0
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features",
              topicDistributionCol="dist").fit(tokens.where(some))
    dist = vector_to_array(F.col("dist"))
    best = (lda.transform(tokens).select("review_id", "kept", F.when(some, dist).alias("d"))
            .select("review_id", "kept", (F.array_position("d", F.array_max("d")) - 1).cast("int").alias("topic"),
                    F.array_max("d").alias("weight")))
    used = (best.select("topic", F.explode(F.array_distinct("kept")).alias("term"))
            .groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n")))
    score = F.col("n") * F.col("n") / F.sum("n").over(Window.partitionBy("term"))
    order = Window.partitionBy("topic").orderBy(F.col("score").desc(), "term")
    terms = (used.withColumn("score", score).withColumn("pos", F.row_number().over(order))
             .where(F.col("pos") <= top_terms).groupBy("topic")
             .agg(F.array_join(F.array_sort(F.collect_list(F.struct("pos", "term")))["term"], ", ").alias("top_terms")))
    return best.join(F.broadcast(terms), "topic", "left").select("review_id", "topic", "weight", "top_terms")


def topic_label_agreement(labels: DataFrame, history: DataFrame, topics=TOPICS) -> DataFrame:
    """How often the stored (model-assigned) topic agrees with the human label.

    Per human label: reviews carrying that label and at least one stored row
    with a known topic, how many of them have a stored row with the same
    topic, and that share in percent.
    """
    stored = (history.where(F.col("topic").isin(*topics))
              .groupBy("review_id").agg(F.collect_set("topic").alias("stored")))
    joined = canonical_labels(labels, topics).join(stored, "review_id")
    return (joined.groupBy("label")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.array_contains("stored", F.col("label"))).alias("agreeing"))
            .select(F.col("label").alias("topic"), "reviews", "agreeing",
                    (F.col("agreeing") / F.col("reviews") * 100.0).alias("agreement_pct")))
