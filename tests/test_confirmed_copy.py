"""Tests that service-confirmed edits are applied to the layer copy without redundant sorting."""

from crewmap.streaming.copies import SENT_EDITS_SCHEMA, _apply_accepted_edits
from tests.support import make_df, values


def test_accepted_edits_are_applied_with_single_sort(spark, capsys):
    def make_edits(*rows):
        return make_df(
            spark,
            SENT_EDITS_SCHEMA,
            *(dict(zip(("op", "object_id", "call_id"), row)) for row in rows)
        )

    features_df = make_edits(
        ("add", 1, None), ("add", 2, None), ("add", 3, 9), ("add", 4, None)
    ).drop("op", "pos")
    updates = (
        ("update", object_id, call_id)
        for object_id, call_id in ((2, 6), (2, 5), (3, 5), (4, 8), (6, 5))
    )
    result_df = _apply_accepted_edits(
        features_df, make_edits(*updates, ("delete", 4, 7), ("add", 5, 4))
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    assert sorted(values(result_df, "object_id", "call_id")) == [
        (1, None),
        (2, 6),
        (3, 9),
        (5, 4),
    ]
