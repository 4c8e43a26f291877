"""tabspark: Spark-native data preparation, profiling and modelling.

Operators are ``DataFrame -> DataFrame`` functions (``tabspark.operators``,
``tabspark.functions``), readers and writers live in ``tabspark.sources``,
end-to-end jobs over the film, survey, pay-page and digit tables live in
``tabspark.plans`` and incremental ingestion in ``tabspark.streaming``.
"""

__version__ = "0.1.0"
