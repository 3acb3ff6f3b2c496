"""Whole jobs over a folder of landed tables. Each public function with the signature
``(spark, folder, ...)`` reads the tables it needs from ``folder`` and returns a DataFrame."""
