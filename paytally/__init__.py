"""Apache Spark pipelines that build a daily dollar-denominated data mart from payment feeds."""

__version__ = "0.1.0"
