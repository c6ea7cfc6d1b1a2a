"""riskframe: credit-risk scoring jobs on Spark.

The package profiles and cleans loan-application tables, rolls credit
histories up to one row of features per applicant, selects features,
trains and compares classifiers on imbalanced labels, picks the decision
threshold that minimises business cost, and scores and explains
applications in batch or as a stream.

Layout:
    sources    reading the raw tables, the data dictionary and request streams
    functions  column expressions shared by the operators
    operators  DataFrame -> DataFrame building blocks
    plans      the named jobs, each a function of (spark, data_dir)
    streaming  Structured Streaming jobs over scoring requests
"""

__version__ = "0.1.0"
