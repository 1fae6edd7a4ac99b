"""Predict which species are nationally threatened, to prioritise them for assessment.

A logistic regression is trained on the assessed species. Its features are a species' other red
lists, protections and indicator listings, plus its kingdom, presence and habitat. The model is
stored as a table of named weights, which can be read, saved and applied like any other table.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log1p,
    lower,
    struct,
    when,
)

from taxaledger.functions.logic import first_match
from taxaledger.functions.statuses import has_status_type, severity
from taxaledger.functions.taxa import is_accepted
from taxaledger.plans.standing import summarise_national_statuses
from taxaledger.sinks.dataset import Dataset
from taxaledger.sources.tables import read_tables
from taxaledger.vocabulary import (
    ANIMALS,
    HABITATS_DIRECTIVE,
    LOCAL_STATUS_TYPES,
    NATIONAL_PROTECTION,
    NATIONAL_RED_LIST,
    PLANTS,
    MAINLAND_PRESENCE_CODES,
    REGIONAL_RED_LIST,
    SPECIES,
)
from taxaledger.workspace import materialize

INTERCEPT = "intercept"

_HABITATS = range(1, 9)
# Labelled species whose ID is a multiple of this value are held out as the test set.
_TEST_SPLIT_MODULUS = 5
_REGULARISATION = 0.02
# Round weights to this many decimals so that scores do not depend on task completion order.
_WEIGHT_DECIMALS = 4


def predict_threat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each species' threat probability and publish `threat_model` and its test metrics."""
    examples = materialize(
        build_species_examples(*read_tables(spark, data_dir, "taxref", "bdc")),
        "examples",
    )
    weights = fit_weights(examples.filter(col("split") == "train"))
    predictions = examples.select(
        "cd_ref", "split", "label", threat_score(weights).alias("score")
    )

    dataset = Dataset(spark, output_dir)
    names = lit(list(weights))
    values = lit(list(weights.values()))
    weight_columns = inline(arrays_zip(names, values)).alias("predictor", "weight")
    dataset.replace(
        "threat_model", spark.range(1, numPartitions=1).select(weight_columns)
    )
    dataset.replace(
        "threat_model_quality",
        evaluate_model(predictions.filter(col("split") == "test")),
    )
    return predictions


def build_species_examples(taxref: DataFrame, bdc: DataFrame) -> DataFrame:
    """Return one row per accepted species with its `split`, nullable `label` and `predictors`."""
    status_features = _build_status_features(bdc)
    categorical_values = {
        "regne": (ANIMALS, PLANTS),
        "fr": MAINLAND_PRESENCE_CODES,
        "habitat": _HABITATS,
    }
    features = {name: col(name) for name in status_features.drop("cd_ref").columns}
    for column, values in categorical_values.items():
        features |= {f"{column} is {value}": col(column) == value for value in values}
    numeric_features = (
        coalesce(expr.cast("double"), lit(0.0)).alias(name)
        for name, expr in features.items()
    )

    label = col("threatened").cast("int")
    split = first_match(
        {
            "unlabelled": label.isNull(),
            "test": col("cd_ref") % _TEST_SPLIT_MODULUS == 0,
        },
        default="train",
    )
    return (
        taxref.filter(is_accepted() & (col("rang") == SPECIES))
        .join(summarise_national_statuses(bdc), "cd_ref", "left")
        .join(status_features, "cd_ref", "left")
        .select(
            "cd_ref",
            split.alias("split"),
            label.alias("label"),
            struct(*numeric_features).alias("predictors"),
        )
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a weight per feature, or only a smoothed base-rate intercept if a class is missing."""
    total_count, positive_count = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return {
            INTERCEPT: math.log(
                (positive_count + 1) / (total_count - positive_count + 1)
            )
        }
    feature_names = examples.schema["predictors"].dataType.names
    features = array_to_vector(array("predictors.*")).alias("features")
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
    model = estimator.fit(examples.select("label", features))
    weights = zip([INTERCEPT, *feature_names], [model.intercept, *model.coefficients])
    return {name: round(float(weight), _WEIGHT_DECIMALS) for name, weight in weights}


def threat_score(weights: Mapping[str, float]) -> Column:
    """Apply `weights` to a `build_species_examples` row to compute its threat probability."""
    terms = (
        col("predictors")[name] * weights[name] for name in weights if name != INTERCEPT
    )
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def evaluate_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier score and, if both classes are present, the ROC AUC."""
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        predictions
    )
    return predictions.agg(
        count("*").alias("species"),
        count_if(col("label") == 1).alias("threatened"),
        when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
        avg(F.pow(col("score") - col("label"), 2)).alias("brier_score"),
    )


def _build_status_features(bdc: DataFrame) -> DataFrame:
    """Build status features per taxon, excluding the national red list to avoid target leakage."""
    is_regional = has_status_type(REGIONAL_RED_LIST)
    aggregations = {}
    for name, condition in (("regional", is_regional), ("other", ~is_regional)):
        mean_severity = avg(when(condition, col("severity")))
        aggregations[f"on {name} red lists"] = mean_severity.isNotNull()
        aggregations[f"threat in {name} red lists"] = mean_severity - 1
    for status_type in (NATIONAL_PROTECTION, HABITATS_DIRECTIVE, *LOCAL_STATUS_TYPES):
        aggregations[f"rows of {status_type}"] = log1p(
            count_if(has_status_type(status_type))
        )
    return (
        bdc.filter(lower("lb_type_statut") != NATIONAL_RED_LIST.lower())
        .withColumn("severity", severity())
        .groupBy("cd_ref")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
