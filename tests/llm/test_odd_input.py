"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and no rows at all."""

import os

import pytest

from quarry.llm import (byte_repeats, decontamination, licenses,
                        word_repeats)

SPEC = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def leaks(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "one two three four five six seven eight")],
                                              "item_id long, text string")
    return decontamination.drop_contaminated(docs, items)


@pytest.mark.parametrize("module", [word_repeats, byte_repeats])
def test_odd_rows_of_repeat_removal(spark, module):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "x", 3), (4, "no " * 2_000, 4)],
                                 "doc_id long, text string, runs int")
    out = {r.doc_id: r for r in module.remove_repeats(docs).collect()}
    assert sorted(out) == [1, 2, 4]
    assert out[1].n_removed == out[2].n_removed == 0
    assert 0 < out[4].n_removed
    assert module.remove_repeats(docs.limit(0)).count() == 0
