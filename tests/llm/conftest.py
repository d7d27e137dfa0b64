import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from touchline.llm.vocabulary import Vocabulary
from touchline.session import materialise


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return with_conflicting_columns(
        materialise(create_documents_df(spark, odd_rows).coalesce(2))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialise(create_documents_df(spark, []))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
