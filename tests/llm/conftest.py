import pytest

from landfall.llm import lines, simhash
from landfall.llm.postings import deal_tiles
from tests.llm.texts import EDGE_CASE_ROWS, documents


@pytest.fixture(params=["odd", "none"])
def odd_rows(request):
    """Parametrize over the inputs that every operator must handle: edge-case rows and empty input."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows)


@pytest.fixture
def list_sizes(monkeypatch):
    """Record the sizes of the posting lists passed to ``deal_tiles`` for pairwise comparison."""
    sizes = []

    def deal_tiles_spy(postings_df, *args):
        sizes.extend(size for _, size in postings_df.groupBy("key").count().collect())
        return deal_tiles(postings_df, *args)

    for module in (lines, simhash):
        monkeypatch.setattr(module, "deal_tiles", deal_tiles_spy)
    return sizes
