"""Tests for normalizing ASCII whitespace between retained words to a single space."""

from itertools import product

from pyspark.sql.functions import regexp_replace, trim

from secondbite.cluster import create_small_dataframe
from secondbite.llm.queries import _IRREGULAR_WHITESPACE_PATTERN


def test_collapses_only_ascii_whitespace(spark):
    texts = [
        ("".join(chars),) for chars in product(" \t\n\v\f\r\x1c\x85\xa0a", repeat=4)
    ]
    normalized_col = trim(regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " "))

    for text, normalized_text in (
        create_small_dataframe(spark, texts, "text string")
        .select("text", normalized_col)
        .collect()
    ):
        assert normalized_text.encode() == b" ".join(text.encode().split())
