from unittest import mock

from bellwether.llm import documents
from tests.llm.corpora import table
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def test_prefilters_documents_before_joining_large_key_set(spark, as_if_huge):
    matched_rows = [(1, "gone"), (1, "gone"), (2, None), (None, "gone")]
    unmatched_rows = [*((doc_id, "stays") for doc_id in range(100)), (None, None)]
    input_df = table(spark, matched_rows + unmatched_rows, DOCUMENTS_SCHEMA)
    keys = documents.select_with_key(table(spark, matched_rows, DOCUMENTS_SCHEMA))
    with mock.patch.object(
        documents, "join_by_key", wraps=documents.join_by_key
    ) as join_spy:
        assert rows_of(documents.exclude_by_keys(input_df, keys)) == unmatched_rows
        assert rows_of(documents.filter_by_keys(input_df, keys)) == matched_rows
    assert [call.args[0].count() for call in join_spy.call_args_list] == [4, 4]
