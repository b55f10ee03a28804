"""Columns of the data whose names look like work columns pass through unchanged."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import odd_documents
from wareflow.llm import quality_rules, repeated_passages, similar_lines

NAMES = ["_touched", "_doc", "_removed", "_cut", "_marks", "_words", "_stops", "near", "gone", "spans", "n"]


def scored(docs):
    return quality_rules.with_score(docs, 0.0, [quality_rules.Rule((("words", True, 1.0), ("stops", False, 0.1)), 2.0)])


@pytest.mark.parametrize("operation", [similar_lines.drop_similar_lines, repeated_passages.drop_repeated_passages, scored])
def test_all_columns_keep_their_values(spark, operation):
    docs = odd_documents(spark).select("doc_id", "text")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES])
    found = operation(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    for r in found.collect():
        assert [r[n] for n in NAMES] == [f"{n}{r.doc_id}" for n in NAMES]
