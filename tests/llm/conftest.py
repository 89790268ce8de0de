import pytest


@pytest.fixture()
def docs(spark):
    """Documents made up for the test from (doc_id, text), with columns whose names clash with the operators' own."""

    def make(*rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, "x") for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, version string")

    return make
