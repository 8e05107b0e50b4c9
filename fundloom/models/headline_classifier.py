"""A sentiment classifier trained on manually labelled articles.

It uses naive Bayes over hashed unigrams and bigrams. Training is a single aggregation, the model
size is independent of the corpus, and bigrams capture polarity shifts such as "fears faded".
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.text import has_content
from fundloom.models.scorers import CLASSES

# Manual label values, in the same order as CLASSES.
LABELS = (-1, 0, 1)
HASH_BUCKETS = 1 << 16

_TERMS_SQL = r"""
    SELECT * EXCEPT (words),
           words || zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))
               AS terms
    FROM (SELECT *, regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0) AS words FROM __THIS__)
"""


def train_classifier(examples_df: DataFrame) -> PipelineModel:
    """Fit the classifier on rows with a ``text`` and a ``label`` from ``LABELS``."""
    # Add one empty text per label to smooth the priors and keep classes that have no examples.
    labels_df = examples_df.sparkSession.range(
        min(LABELS), max(LABELS) + 1, numPartitions=1
    )
    train_df = examples_df.select("text", "label").union(
        labels_df.select(F.lit(""), "id")
    )
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col("label") - min(LABELS))
    )


def with_predictions(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted`` and the class probabilities of each ``text``. Blank text is neutral."""
    neutral_probs = F.lit([0.0, 1.0, 0.0])
    class_probs = F.when(has_content("text"), vector_to_array("probability")).otherwise(
        neutral_probs
    )
    predicted_label = (
        F.array_position("chances", F.array_max("chances")) - 1 + min(LABELS)
    )
    return (
        model.transform(df)
        .withColumn("chances", class_probs)
        .select(
            *df.columns,
            predicted_label.alias("predicted"),
            *(
                F.col("chances")[index].alias(f"p_{name}")
                for index, name in enumerate(CLASSES)
            ),
        )
    )
