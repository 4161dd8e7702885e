import pytest

from marketlake.errors import InvalidInput
from marketlake.store import PriceStore
from tests.support import at, collect_sorted_rows


@pytest.fixture
def store(spark, awkward_dir) -> PriceStore:
    return PriceStore(spark, awkward_dir)


def test_history_returns_latest_bars_in_chronological_order(store):
    bars = store.history("TIES", "OLD", n_bars=3).collect()
    assert [(bar.datetime, bar.symbol, bar.close) for bar in bars] == [
        (at("1970-01-03"), "OLD:TIES", 4),
        (at("1970-01-04"), "OLD:TIES", 16),
        (at("1970-01-05"), "OLD:TIES", 8),
    ]


def test_futures_symbol_formats_return_the_same_history(store):
    by_contract_number = store.history("OIL", "NIGHT", "4H", 2, contract=1).collect()
    assert len(by_contract_number) == 2
    assert (
        store.history("NIGHT:OIL1!", interval="4H", n_bars=2).collect()
        == by_contract_number
    )
    assert store.history("OIL1!", "NIGHT", "4H", 2).collect() == by_contract_number


@pytest.mark.parametrize("mistake", [{"interval": "1d"}, {"contract": 1.5}])
def test_history_rejects_invalid_arguments(store, mistake):
    with pytest.raises(InvalidInput):
        store.history("OIL", **mistake)


def test_search_and_quotes(store):
    assert collect_sorted_rows(store.search("aaa", "DAY"), "symbol") == [
        ("DAY:AAA",),
        ("DAY:BBB",),
    ]
    assert collect_sorted_rows(store.quotes("DAY:AAA", "unknown"), "short_name") == [
        ("AAA",)
    ]
