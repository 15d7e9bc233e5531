"""tabclass: categorical classification of car evaluations on Spark.

The library reads car-evaluation rows, validates and encodes them, tunes a
multinomial elastic-net logistic regression by keyed cross-validation, saves
the fitted model together with its encoders, and scores price requests,
attaching the price range of the predicted buying category.

Every function takes and returns Spark DataFrames (or stock Spark ML models);
the caller owns the SparkSession.
"""

__version__ = "0.1.0"
