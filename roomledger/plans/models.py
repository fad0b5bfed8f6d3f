"""Models behind the price-factor and review-quality questions.

Both are Spark ML pipelines (distributed fitting; features are built by
JVM-side transformers), trained on listing rows whose id is not a multiple of
five and evaluated on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions import price_full_amount
from roomledger.plans.dims import listing_rows
from roomledger.plans.warehouse import Warehouse

HOLDOUT_MODULUS = 5


def _held_out(col="id"):
    return (F.col(col) % HOLDOUT_MODULUS) == 0


def _categorical(cols: list[str]):
    stages, outs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=f"{c}_s", outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        outs.append(f"{c}_oh")
    return stages, outs


def _with_category_text(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_s": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in cols})


PRICE_CATEGORIES = ["neighbourhood_cleansed", "room_type", "property_type", "host_is_superhost",
                    "instant_bookable"]


def price_factor_model(wh: Warehouse) -> DataFrame:
    """Nightly price from listing attributes: log-price linear model with
    neighbourhood, room and property kind, accommodates and scores.

    Returns one row per held-out labelled listing row: (id, price_full, predicted).
    """
    rows = listing_rows(wh).drop("source").distinct()
    rows = rows.withColumn("price_full", price_full_amount("price")).filter(F.col("price_full").isNotNull())
    data = _with_category_text(rows, PRICE_CATEGORIES).withColumns({
        "acc": F.col("accommodates").cast("double"),
        "log_acc": F.log1p(F.col("accommodates").cast("double")),
        "label": F.log(F.col("price_full").cast("double")),
        "n_amenities": F.coalesce(F.size(F.split(F.col("amenities"), ",")), F.lit(0)).cast("double"),
    })
    numeric = ["acc", "log_acc", "n_amenities", "review_scores_rating", "review_scores_accuracy",
               "review_scores_communication"]
    imputer = Imputer(inputCols=numeric[3:], outputCols=[f"{c}_f" for c in numeric[3:]], strategy="median")
    cat_stages, cat_cols = _categorical(PRICE_CATEGORIES)
    assembler = VectorAssembler(inputCols=cat_cols + numeric[:3] + [f"{c}_f" for c in numeric[3:]],
                                outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[imputer, *cat_stages, assembler,
                             LinearRegression(featuresCol="features", labelCol="label", regParam=0.05,
                                              elasticNetParam=0.0)])
    train = data.filter(~_held_out() & (F.col("price_full") > 0))  # a price of 0 has no logarithm
    test = data.filter(_held_out())
    fitted = model.fit(train)
    return fitted.transform(test).select("id", F.col("price_full").cast("int").alias("price_full"),
                                         F.exp("prediction").alias("predicted"))


RATING_CATEGORIES = ["room_type", "property_type", "host_is_superhost"]


def review_score_model(wh: Warehouse) -> DataFrame:
    """Overall rating from the other scores and listing attributes, to fill
    missing ratings; predictions are clipped to [0, 100].

    Returns one row per held-out labelled row and per unlabelled row.
    """
    rows = listing_rows(wh).drop("source").distinct()
    data = _with_category_text(rows, RATING_CATEGORIES).withColumn(
        "n_reviews", F.col("number_of_reviews").cast("double"))
    numeric = ["review_scores_accuracy", "review_scores_communication", "n_reviews"]
    data = data.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in numeric[:2]})
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median")
    cat_stages, cat_cols = _categorical(RATING_CATEGORIES)
    assembler = VectorAssembler(
        inputCols=cat_cols + [f"{c}_f" for c in numeric] + [f"{c}_missing" for c in numeric[:2]],
        outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="review_scores_rating", maxIter=60, maxDepth=3,
                       stepSize=0.1, seed=7)
    model = Pipeline(stages=[imputer, *cat_stages, assembler, gbt])
    labelled = data.filter(F.col("review_scores_rating").isNotNull())
    fitted = model.fit(labelled.filter(~_held_out()))
    scored = data.filter(F.col("review_scores_rating").isNull() | _held_out())
    out = fitted.transform(scored)
    return out.select("id", "review_scores_rating",
                      F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("predicted"))
