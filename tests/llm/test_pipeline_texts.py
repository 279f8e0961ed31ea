"""Filters on the outcome of a text operator don't run it twice."""

from pedalflow.llm import repeats
from tests.llm.corpus import frame


def test_texts_are_cut_once(spark):
    kept = repeats.remove_repeats(frame(spark), layout=True).filter("n_removed < n_words").select("doc_id", "kept")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython ") == 1
    assert kept.count() > 0
