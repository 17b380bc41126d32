"""inboxlens: Spark-native preparation of labeled e-mail corpora for phishing detection.

The package turns a raw, labeled e-mail corpus into model-ready features and checks
them with a cross-validated baseline, as composable DataFrame operators:

* ``functions``: ``Column -> Column`` expressions (text cleaning, structural features,
  address parsing).
* ``operators``: ``DataFrame -> DataFrame`` table operators (profiling, de-duplication,
  TF-IDF, feature assembly, model evaluation, log roll-ups).
* ``sources``: readers and writers (tables, CSV exchange, one-time landing, saved models).
* ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming``: Structured Streaming jobs over arriving mail and scoring logs.
"""

__version__ = "0.1.0"
