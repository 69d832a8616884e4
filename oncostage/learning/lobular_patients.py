"""Score patients for lobular cancer from their report text, using the registry's morphology codes as labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    pmod,
    when,
)

from oncostage.functions.dates import DateBound, resolve_start_date
from oncostage.learning.models import save_model, words
from oncostage.operators.cohorts import is_coded_lobular
from oncostage.operators.corpus import normalize_readable_texts
from oncostage.operators.reports import identify_reports, filter_known_patients
from oncostage.operators.skew import prefilter
from oncostage.session import checkpoint

# Words are hashed into `WORD_HASH_BUCKETS` buckets to bound the size of each patient's term array.
# Each bucket is then hashed to a feature index.
WORD_HASH_BUCKETS = 2**20
NUM_FEATURES = 2**17

DEFAULT_SCORE = 0.5


def extract_patient_words(reports: DataFrame) -> DataFrame:
    """Return one (`ipp`, `word`) row per distinct word in each identified report. Empty texts yield a null word."""
    texts = normalize_readable_texts(filter_known_patients(reports))
    return texts.select(
        "ipp", explode_outer(array_distinct(words("folded"))).alias("word")
    )


def score_patients(patient_words: DataFrame, model: PipelineModel) -> DataFrame:
    """Return a `lobular_score` between 0 and 1 for each patient in the output of `extract_patient_words`."""
    return _score(_hash_patient_words(patient_words), model).select(
        "ipp", "lobular_score"
    )


def train_lobular_classifier(
    cohort: DataFrame, reports: DataFrame, model_path: str, test_from: DateBound
) -> DataFrame:
    """Train on labelled patients diagnosed before `test_from`, save the model and score all patients.

    Returns the `label`, `split` and `lobular_score` of each cohort patient with a readable report.
    """
    label = is_coded_lobular()
    is_before_cutoff = col("date_diag_tkc") < resolve_start_date(test_from)
    split = (
        when(label.isNull(), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    patients = checkpoint(
        cohort.select("ipp", label.alias("label"), split.alias("split"))
    )
    is_train = col("split") == "train"

    patient_words = extract_patient_words(
        prefilter(identify_reports(reports), patients)
    )
    examples = checkpoint(patients.join(_hash_patient_words(patient_words), "ipp"))
    if examples.where(is_train).isEmpty():
        return examples.select(
            *patients.columns, lit(DEFAULT_SCORE).alias("lobular_score")
        )
    model = _fit(examples.where(is_train))
    save_model(cohort.sparkSession, model, model_path)
    return _score(examples, model).select(*patients.columns, "lobular_score")


def _hash_patient_words(patient_words: DataFrame) -> DataFrame:
    """Collect each patient's distinct word hash buckets into `terms`, deduplicating before the aggregation."""
    bucket = when(
        isnotnull("word"), pmod(F.hash("word"), lit(WORD_HASH_BUCKETS))
    ).alias("code")
    return (
        patient_words.select("ipp", bucket)
        .distinct()
        .groupBy("ipp")
        .agg(collect_list("code").alias("terms"))
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on binary bag-of-words features, with L1 regularization for sparsity."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.06, elasticNetParam=1.0, maxIter=15
    )
    features_df = hashing_tf.transform(train_df).withColumn(
        "label", col("label").cast("double")
    )
    return PipelineModel([hashing_tf, regression.fit(features_df)])


def _score(patients: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(patients).withColumn(
        "lobular_score", vector_to_array(col("probability"))[1]
    )
