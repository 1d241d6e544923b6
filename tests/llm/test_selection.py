import pytest

from medsift.llm import selection
from medsift.llm.tasks import text_hash, select_texts
from medsift.operators import skew
from tests.llm.corpus import to_multiset, make_dataframe


@pytest.mark.parametrize(
    "limit", [skew.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_id_set_selects_only_matching_rows(spark, monkeypatch, limit):
    for module in (selection, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_BYTES", limit)
    member_ids = [0, 0, 63, 64, -1, -65, 2**63 - 1, -(2**63)]
    other_ids = [None, 1, 62, 128, -64, 2**62]
    id_set = selection.IdSet(
        make_dataframe(spark, [(doc_id, "") for doc_id in [*member_ids, None]])
    )
    docs_df = select_texts(
        make_dataframe(spark, [(doc_id, "text") for doc_id in member_ids + other_ids]),
        text_hash(),
    )
    result_df = id_set.members(docs_df)
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in member_ids
    )
