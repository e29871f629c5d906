import pytest

from cardiomill import runtime
from cardiomill.llm.joins import join_by_id


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_by_id_matches_native_join_above_broadcast_threshold(
    like_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    docs = like_a_cluster.range(300).selectExpr(
        "int(nullif(id % 250, 7)) as doc_id", "string(id) as text"
    )
    lookup_df = like_a_cluster.range(0, 400, 3).selectExpr(
        "id as doc_id", "id % 3 + 2 as copies"
    )
    actual = join_by_id(docs, lookup_df, how)
    expected = docs.join(lookup_df, "doc_id", how)
    assert actual.dtypes == expected.dtypes
    assert actual.orderBy("text").collect() == expected.orderBy("text").collect()
