"""A lakehouse for a city's buses, light rail and shared bikes, built on Spark.

Raw device files (Bronze) are cleaned into Parquet (Silver) and modelled into marts (Gold).
"""

__version__ = "0.1.0"
