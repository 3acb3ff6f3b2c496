"""Operations for preparing and measuring text corpora, on Spark.

Each module holds one operator with its own general interface; ``setlist.llm.queries`` applies
them to the standard corpus tables. Nothing outside this package imports it.
"""
