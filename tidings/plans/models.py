"""Text models over announcement titles, trained and applied with Spark ML.

Titles are Chinese, so features are character bigrams (plus single
characters), hashed and IDF-weighted; a multinomial logistic regression is
trained on the cluster.  Every stage runs in the JVM.  The models learn from
all labelled rows; measuring them holds out a deterministic hash split of the
announcements.  How well titles tell event types over time is a job of its
own, which learns from earlier announcements and judges later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.labels import event_polarity
from tidings.plans.announcements import latest_versions
from tidings.sources.tables import read_table

# Hashed feature space: the model holds (classes x features) coefficients,
# which Spark's driver aggregates, so it stays moderate.
HASH_FEATURES = 1 << 14


def feature_pipeline(features: int = HASH_FEATURES) -> Pipeline:
    """Characters and character bigrams of ``title_text`` -> hashed TF-IDF."""
    chars = RegexTokenizer(inputCol="title_text", outputCol="chars", pattern="", gaps=True, toLowercase=False)
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    merge = SQLTransformer(statement="SELECT *, concat(chars, bigrams) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features")
    return Pipeline(stages=[chars, bigrams, merge, tf, idf])


def _prepare(titles: DataFrame) -> DataFrame:
    return titles.withColumn("title_text", F.coalesce(F.col("title"), F.lit("")))


def _holdout(df: DataFrame, key: str, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: about one row in ``share`` (by key hash) is held out."""
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(share))
    return df.where(h != 0), df.where(h == 0)


class TitleClassifier:
    """Hashed character-gram features and a multinomial logistic regression."""

    def __init__(self, label_col: str, features: int = HASH_FEATURES, max_iter: int = 50):
        self.label_col = label_col
        self.features = features
        self.max_iter = max_iter

    def fit(self, train: DataFrame) -> "TitleClassifier":
        prepared = _prepare(train).persist()
        self.featurizer: PipelineModel = feature_pipeline(self.features).fit(prepared)
        self.indexer = StringIndexer(inputCol=self.label_col, outputCol="label", handleInvalid="skip").fit(prepared)
        data = self.indexer.transform(self.featurizer.transform(prepared))
        self.model = LogisticRegression(maxIter=self.max_iter, regParam=0.01, family="multinomial").fit(data)
        prepared.unpersist()
        self.back = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.indexer.labels)
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.back.transform(self.model.transform(self.featurizer.transform(_prepare(rows))))

    def accuracy(self, test: DataFrame) -> float:
        scored = self.predict(test)
        return scored.select(F.avg((F.col("predicted") == F.col(self.label_col)).cast("double"))).first()[0] or 0.0


def _top_probability():
    return F.array_max(vector_to_array(F.col("probability")))


# --- polarity of event types outside the lexicon ---------------------------------

def polarity_training(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """One row per announcement whose events carry exactly one lexicon
    polarity: its title and that polarity."""
    titles = announcements.groupBy("announcement_id").agg(F.max("title").alias("title"))
    pol = (events.select("announcement_id", event_polarity("event_type").alias("polarity"))
           .where(F.col("polarity") != "").groupBy("announcement_id")
           .agg(F.countDistinct("polarity").alias("_n"), F.first("polarity").alias("polarity"))
           .where(F.col("_n") == 1).drop("_n"))
    return titles.join(pol, "announcement_id")


def _fitted(data: DataFrame, label: str, measure: bool) -> tuple[TitleClassifier, float | None]:
    """A classifier fitted on all of ``data``, or, to ``measure`` it, on a part, with its accuracy on the rest."""
    if not measure:
        return TitleClassifier(label).fit(data), None
    train, test = _holdout(data, "announcement_id")
    clf = TitleClassifier(label).fit(train)
    return clf, clf.accuracy(test)


def classify_polarity(events: DataFrame, announcements: DataFrame, measure: bool = False) -> tuple[DataFrame, float | None]:
    """Predict a polarity for every event whose type is outside the lexicon,
    from its announcement's title; with ``measure`` also returns the held-out
    accuracy."""
    clf, accuracy = _fitted(polarity_training(events, announcements), "polarity", measure)
    titles = announcements.groupBy("announcement_id").agg(F.max("title").alias("title"))
    unknown = (events.where(event_polarity("event_type") == "")
               .select("id", "announcement_id", "event_type").join(titles, "announcement_id"))
    scored = clf.predict(unknown)
    out = scored.select("id", "announcement_id", "event_type", "title",
                        F.col("predicted").alias("predicted_polarity"),
                        _top_probability().alias("probability"))
    return out, accuracy


def event_polarity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted polarity of events whose type the lexicon lacks, learned from titles."""
    out, _ = classify_polarity(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))
    return out


# --- event type from title ---------------------------------------------------------

def type_training(events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Titles with the event type most reported for their announcement
    (ties by smallest type)."""
    titles = announcements.groupBy("announcement_id").agg(F.max("title").alias("title"))
    counts = (events.where(F.col("event_type").isNotNull()).groupBy("announcement_id", "event_type")
              .agg(F.count(F.lit(1)).alias("n")))
    top = counts.groupBy("announcement_id").agg(
        F.min_by(F.col("event_type"), F.struct(-F.col("n"), F.col("event_type"))).alias("_t_type"))
    best = top.select("announcement_id", F.col("_t_type").alias("event_type"))
    return titles.join(best, "announcement_id")


def title_type_model(events: DataFrame, announcements: DataFrame, measure: bool = False) -> tuple[DataFrame, float | None]:
    """Train title -> event type and label announcements that have no events;
    with ``measure`` also returns the held-out accuracy."""
    clf, accuracy = _fitted(type_training(events, announcements), "event_type", measure)
    titles = announcements.groupBy("announcement_id").agg(F.max("title").alias("title"))
    bare = titles.join(events.select("announcement_id").distinct(), "announcement_id", "left_anti")
    scored = clf.predict(bare)
    out = scored.select("announcement_id", "title", F.col("predicted").alias("predicted_event_type"),
                        _top_probability().alias("probability"))
    return out, accuracy


def title_event_type_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted event type of announcements that have no extracted events."""
    out, _ = title_type_model(read_table(spark, root, "announcement_events"), read_table(spark, root, "announcements"))
    return out


# --- skill on later announcements -----------------------------------------------------

DEFAULT_SPLIT = "2024-03-22 00:00:00"


def judge_later_titles(events: DataFrame, announcements: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Learn event types from the titles published before ``split`` and judge
    the later ones: ``announcement_id, event_types, predicted_type, correct``.

    An announcement counts in its newest version and with at least one event
    type.  Naive Bayes needs one pass over the rows, whatever the number of
    types.  With nothing to learn from, ``predicted_type`` is NULL.
    """
    types = events.where("event_type is not null").groupBy("announcement_id").agg(
        F.array_sort(F.collect_set("event_type")).alias("event_types"))
    titled = latest_versions(announcements).where("title is not null and pubdate is not null").join(types, "announcement_id")
    earlier = F.col("pubdate") < F.lit(split).cast("timestamp_ntz")
    learned = _prepare(titled.where(earlier)).select("title_text", F.explode("event_types").alias("event_type")).persist()
    later = _prepare(titled.where(~earlier)).select("announcement_id", "event_types", "title_text")
    if learned.isEmpty():
        judged = later.withColumn("predicted_type", F.lit(None).cast("string"))
    else:
        labels = StringIndexer(inputCol="event_type", outputCol="label").fit(learned)
        model = Pipeline(stages=[feature_pipeline(), labels, NaiveBayes()]).fit(learned)
        features, _, classifier = model.stages
        names = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels.labels)
        judged = names.transform(classifier.transform(features.transform(later)))
    learned.unpersist()
    return judged.select("announcement_id", "event_types", "predicted_type",
                         F.coalesce(F.array_contains("event_types", F.col("predicted_type")), F.lit(False)).alias("correct"))


def skill(judged: DataFrame) -> DataFrame:
    """One row: the share of ``correct`` rows, and the share that the best single type would get (``fixed``)."""
    rows = judged.agg(F.avg(F.col("correct").cast("double")).alias("correct"), F.count(F.lit(1)).alias("rows"))
    best = judged.select(F.explode("event_types").alias("type")).groupBy("type").count().agg(F.max("count").alias("most"))
    return rows.join(best).select("correct", (F.col("most") / F.col("rows")).alias("fixed"))


def title_type_holdout(spark: SparkSession, root: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Event types judged from the titles of later announcements, learned from earlier ones."""
    return judge_later_titles(read_table(spark, root, "titled_events"), read_table(spark, root, "titled_announcements"), split)
