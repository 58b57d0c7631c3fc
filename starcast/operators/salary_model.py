"""Expected annual salaries from a respondent's other answers.

The logarithm of the salary is a weighted sum over the answers given. Respondents are dealt
into folds, and a fold's estimates come from the others' salaries, so nobody's own salary
plays a part in their own estimate. Answers are hashed to a fixed number of weights: the
fit is one pass that sums a matrix of fixed size, however many respondents there are.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import strip_controls
from starcast.operators.survey import ANNUALIZED, classify_responses, picked_answers

# Pay is compared as typed, so its currency counts among the answers. Salary and pay period don't.
SINGLE_ANSWERS = (
    "country", "currency", "currency_symbol", "employment", "student", "education", "major", "org_size",
    "years_coding", "years_coding_pro", "job_satisfaction", "career_satisfaction", "hobby", "open_source",
)
LISTED_ANSWERS = ("dev_roles", "languages")
N_WEIGHTS = 1 << 10
N_FOLDS = 5
PRIOR_RESPONDENTS = 2.0  # an answer's weight is drawn to 0 as if by so many respondents
TYPICAL = (0.02, 0.98)  # salaries outside these shares of all are counted as if at their ends


def given_answers() -> Column:
    """All answers of a respondent, each with its question's name; missing ones are left out."""
    singles = [F.struct(F.lit(name).alias("name"), F.array(strip_controls(name)).alias("answers")) for name in SINGLE_ANSWERS]
    lists = [F.struct(F.lit(name).alias("name"), picked_answers(name).alias("answers")) for name in LISTED_ANSWERS]
    named = F.transform(F.array(*singles, *lists), lambda x: F.transform(x["answers"], lambda answer: F.concat(x["name"], F.lit("="), F.lower(answer))))
    return F.array_compact(F.flatten(F.filter(named, lambda x: x.isNotNull())))


def estimates(responses: DataFrame, folder: str, n_folds: int = N_FOLDS) -> DataFrame:
    """respondent, annual_salary, estimate: one row per respondent, with or without a salary.

    The estimate is null only where no other fold has a positive salary to learn from. The
    respondents' answers are written once, under ``folder``, for all fits.
    """
    people = classify_responses(responses.dropDuplicates(["respondent"])).select(
        "respondent", F.when(F.col("outcome") == ANNUALIZED, F.col("annual_salary")).alias("annual_salary"),
        given_answers().alias("answers"), F.pmod(F.xxhash64("respondent"), F.lit(n_folds)).cast("int").alias("fold"),
    )
    hashed = HashingTF(inputCol="answers", outputCol="features", numFeatures=N_WEIGHTS, binary=True).transform(people).drop("answers")
    path = os.path.join(folder, "answers")
    hashed.write.mode("overwrite").partitionBy("fold").parquet(path)
    written = responses.sparkSession.read.schema(hashed.schema).parquet(path)
    return reduce(DataFrame.unionByName, [fold_estimates(written, fold) for fold in range(n_folds)])


def fold_estimates(people: DataFrame, fold: int) -> DataFrame:
    """The estimates of one fold, learned from all others."""
    own = people.where(F.col("fold") == fold)
    others = people.where((F.col("fold") != fold) & (F.col("annual_salary") > 0)).withColumn("log_salary", F.log("annual_salary"))
    n, ends = others.agg(F.count(F.lit(1)), F.percentile_approx("log_salary", list(TYPICAL), 10000)).first()
    if not n:
        return own.select("respondent", "annual_salary", F.lit(None).cast("double").alias("estimate"))

    def within(value: str) -> Column:
        return F.greatest(F.lit(ends[0]), F.least(F.lit(ends[1]), F.col(value)))

    regression = LinearRegression(labelCol="log_salary", solver="normal", regParam=PRIOR_RESPONDENTS / n, standardization=False)
    model = regression.fit(others.withColumn("log_salary", within("log_salary")))
    return model.transform(own).select("respondent", "annual_salary", F.exp(within("prediction")).alias("estimate"))
