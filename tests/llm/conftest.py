import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The small document table, with nulls, an empty text, repeated rows and clashing columns added for these tests."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    odd = spark.createDataFrame([
        (9001, None, "en", None, 0), (9002, "", None, "src1", 0), (9003, "  \n ", "en", "src1", 4),
        (9004, "one two", "en", "src2", 7), (9005, "one two", "en", "src2", 7), (9005, "one two", "en", "src2", 7),
        (None, "a text of nobody in particular", "en", "src2", 30), (9006, "▁ sign  and\ttab é \U0001f600", "fr", "src3", 22),
        (9007, "x" * 50_000 + " long", "en", "src3", 50_005), (9008, "token " * 3000, "en", "src3", 18_000),
    ], docs.schema)
    return docs.union(odd).selectExpr("*", "1 AS n", "2 AS key", "'x' AS block", "3 AS size").cache()


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)
