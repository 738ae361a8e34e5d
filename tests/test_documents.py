import os
import time

import pytest

from tests.oracle import assert_same_rows
from verdant.plans import documents as D
from verdant.plans.documents_sql import MASKED_TOKEN_COUNTS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(D.masked_token_counts_query(spark, folder), folder, MASKED_TOKEN_COUNTS)


def test_masking_rules(spark):
    # Made-up contacts.
    cases = {
        "write to jo@mail.example.org, please": (1, 0, 11, 7),
        "a@b.cc_x@y.org": (2, 0, 11, 6),  # the second address starts where the first one ends
        "x@y +49 (30) 1234-5678": (0, 1, 11, 6),
        "+1 23": (0, 0, 3, 3),
        "क ख　ग।": (0, 0, 3, 3),
        "": (0, 0, 0, 0),
        None: (None, None, None, None),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in D.masked_token_counts(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_long_text_without_spaces_takes_linear_time(spark):
    docs = spark.createDataFrame([(1, "a" * 2_000_000 + "@" + "b." * 500_000)], "doc_id long, text string")
    start = time.monotonic()
    assert D.masked_token_counts(docs).first().emails == 0
    assert time.monotonic() - start < 30
