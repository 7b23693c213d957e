"""marketlens: marketplace data quality, cleaning and commerce analytics on Spark.

The library is a set of pure DataFrame functions. Operators in
``marketlens.operators`` take DataFrames and return DataFrames; jobs in
``marketlens.plans`` read a folder of tables and run one report each;
``marketlens.streaming`` keeps dashboard figures current from file streams.
"""

__all__ = ["session"]
