"""Words and lines found in a buffer of texts are those that plain splitting gives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocklens.llm.repeated_lines import _counter, _word_counts, line_words


@given(st.lists(st.text("ab é\n\t \u0085 　ã語", max_size=12)))
def test_words_of_lines(texts):
    expected = [(i, n, word) for i, text in enumerate(texts) for n, line in enumerate(text.split("\n")) for word in line.split()]
    doc, line_no, line, word = line_words(pa.array(["cut off", *texts])[1:])
    assert [(doc[i], line_no[i]) for i in line] == [(i, n) for i, n, _ in expected]
    known = {}
    assert all(known.setdefault(text, number) == number for (_, _, text), number in zip(expected, word.tolist(), strict=True))
    assert len(set(known.values())) == len(known)


@pytest.mark.parametrize("texts", [[], [""], ["\n"]])
def test_texts_without_words(texts):
    assert not any(map(len, line_words(pa.array(texts, pa.string()))))


def test_words_are_counted_over_all_partitions(spark):
    texts = ["rare"] + ["often twice twice"] * 300 + ["", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").repartition(5)
    counter = _counter(line_words(pa.array(["rare often twice"]))[3])
    levels = _word_counts(rows)
    assert levels[counter].tolist() == [int(4 * np.log2(n)) for n in (1, 300, 600)]
    assert np.count_nonzero(levels) == 2
    assert not _word_counts(rows.limit(0)).any()
