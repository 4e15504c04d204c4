"""Problem-category classification from description text (Spark ML).

Features are hashed counts of overlapping character pairs of the
lower-cased, NFKC-normalised description, which suits Chinese text without
a word segmenter. A multinomial naive Bayes model is trained in one
distributed pass and is deterministic for the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import nfkc, strip_white_space

# Every pair of adjacent non-space characters, overlapping.
CHAR_PAIRS = r"(?=(\S\S))"


def description_features(df: DataFrame) -> DataFrame:
    return df.withColumn("terms", F.regexp_extract_all(F.lower(nfkc("description")), F.lit(CHAR_PAIRS), 1))


def train_and_predict(train: DataFrame, test: DataFrame, num_features: int = 1 << 18,
                      smoothing: float = 0.5) -> DataFrame:
    """Fit on ``train`` (description, label) and predict ``test``
    (complaint_id, description). Returns complaint_id, predicted."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="multinomial"),
    ])
    model = pipeline.fit(description_features(train))
    labels = model.stages[0].labelsArray[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))
    scored = model.transform(description_features(test).withColumn("label", F.lit(labels[0])))
    return back.transform(scored).select("complaint_id", "predicted")


def category_classifier(clean: DataFrame) -> DataFrame:
    """Hold out complaints whose id ends in 7, train on the rest with the
    stripped category as label, and predict the held-out ones."""
    usable = clean.filter(F.col("description").isNotNull() & F.col("complaint_id").isNotNull())
    held_out = F.col("complaint_id").endswith("7")
    train = usable.filter(~held_out).select("description", strip_white_space("problem_category").alias("label"))
    test = usable.filter(held_out).select("complaint_id", "description")
    return train_and_predict(train, test)


def held_out_accuracy(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of held-out predictions equal to the stripped category."""
    truth = clean.select("complaint_id", strip_white_space("problem_category").alias("truth"))
    return (predictions.join(truth, "complaint_id")
            .agg(F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("n")))
