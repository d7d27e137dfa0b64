import pytest

from tests.failures import losing_shuffles
from tests.llm.corpus import create_documents_df, generate_prose
from tests.support import row_multiset
from touchline.llm import queries
from touchline.llm.token_ledger import TokenLedger


@pytest.mark.parametrize(
    "report",
    [
        queries.simhash_groups,
        queries.shard_manifest,
        queries.outlier_verdicts,
        queries.packing_plan,
        queries.quality_scores,
    ],
)
def test_report_is_unchanged_after_shuffle_data_loss(spark, sample_export, report):
    with losing_shuffles(spark) as lost_shuffles:
        recovered_rows = row_multiset(report(spark, sample_export))
    assert lost_shuffles and recovered_rows == row_multiset(
        report(spark, sample_export)
    )


def test_ledger_does_not_double_count_after_shuffle_data_loss(
    spark, tmp_path, vocabulary
):
    texts = [generate_prose(n, 20) for n in range(60)]
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    with losing_shuffles(spark) as lost_shuffles:
        ledger.commit(
            "crawl",
            create_documents_df(spark, texts).repartition(4),
            vocabularies=[vocabulary],
        )
        ledger.commit("takedowns", deletes=create_documents_df(spark, texts[:10]))
    expected_tokens = sum(map(len, map(vocabulary.encoder(), texts[10:])))
    assert lost_shuffles and row_multiset(
        ledger.totals().select("documents", "tokens")
    ) == row_multiset([(50, expected_tokens)])
