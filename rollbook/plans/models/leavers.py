"""A logistic regression model that predicts which students will not be enrolled anywhere the following year."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.operators.frames import summarise, union_all
from rollbook.plans.enrolment.summaries import (
    get_active_enrolments,
    get_class_cohorts,
    pupils,
)
from rollbook.sources.tables import Tables
from rollbook.workspace import materialize

# All categorical. A student's `status` is excluded to avoid target leakage: withdrawals are recorded after the fact.
FEATURES = ("cohort", "stage", "is_last_class", "school_closed", "sex")


def build_labelled_examples(tables: Tables, year: int) -> DataFrame:
    """Return the features and `departed` label per enrolled student and year, for `year` and the previous year.

    For a student in several classes, the features come from the class whose name sorts first.
    """
    classes = get_class_cohorts(tables).selectExpr(
        "*", "try_cast(cohort AS int) AS number"
    )
    schools = summarise(classes, ["sid"], last="max(number)").join(
        tables.schools, "sid"
    )
    class_details = materialize(
        schools.selectExpr("sid", "last", "status = 0 AS school_closed")
    ).join(classes, "sid")
    features_expr = (
        "struct(cohort, coalesce(number = last, false) AS is_last_class, school_closed)"
    )
    years = {"previous": year - 1, "current": year, "following": year + 1}
    student_history = summarise(
        get_active_enrolments(tables)
        .where(f"ayid BETWEEN {year - 1} AND {year + 1}")
        .join(class_details, "clid"),
        ["stuid"],
        **{
            name: f"min({features_expr}) FILTER (WHERE ayid = {ayid})"
            for name, ayid in years.items()
        },
    )
    unpivot_expr = f"stack(2, {year - 1}, previous, current IS NULL, {year}, current, following IS NULL)"
    return (
        student_history.join(pupils(tables), "stuid")
        .selectExpr("stuid", "sex", f"{unpivot_expr} AS (ayid, place, departed)")
        .where("place IS NOT NULL")
        .selectExpr(
            "stuid",
            "ayid",
            "departed",
            "sex",
            "place.*",
            "concat(place.cohort, place.is_last_class) AS stage",
        )
    )


def fit(training_data: DataFrame) -> PipelineModel:
    """Fit on one weighted row per feature and label combination, so iterations never scan student-level rows."""
    weighted_examples = summarise(
        training_data, [*FEATURES, "departed"], weight="double(count(*))"
    )
    # A pseudocount of 0.5 per label keeps the fit defined for a year in which nobody, or everybody, left.
    prior = training_data.sparkSession.sql(
        "VALUES (true, 0.5D), (false, 0.5D) AS prior (departed, weight)"
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(
            _with_label(union_all([weighted_examples, prior])).hint("rebalance")
        )
    )


def score(model: PipelineModel, students: DataFrame) -> DataFrame:
    """Return (stuid, departed, risk), where `risk` is the predicted probability of departing."""
    predictions = model.transform(students).withColumn(
        "chances", vector_to_array("probability")
    )
    return predictions.selectExpr("stuid", "departed", "chances[1] AS risk")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the student count, mean risk, actual departure rate and area under the ROC curve.

    The area is null unless both labels occur, so it is null until the next year's enrolments are available.
    """
    weighted_predictions = materialize(
        _with_label(summarise(predictions, ["risk", "departed"], weight="count(*)"))
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight", numBins=0
    )
    return summarise(
        weighted_predictions.withColumn(
            "area", lit(evaluator.evaluate(weighted_predictions))
        ),
        [],
        students="coalesce(sum(weight), 0)",
        mean_risk="sum(risk * weight) / sum(weight)",
        departure_rate="sum(label * weight) / sum(weight)",
        area_under_roc="if(min(label) < max(label), max(area), NULL)",
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "double(departed) AS label")
