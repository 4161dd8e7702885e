import json

import pytest

from marketlake.errors import InvalidInput
from marketlake.jobs.instruments import decode_searches, upsert_instruments
from marketlake.operators import requests, search
from marketlake.sources.tables import read_table, read_tables
from tests.support import assert_rows_equal, at, collect_sorted_rows, table


def test_symbols_are_qualified_by_exchange_and_contract(spark):
    cases = [
        ("ABC", "EX", None, "EX:ABC"),
        ("ABC", None, None, "NSE:ABC"),
        ("ABC", "EX", "1", "EX:ABC1!"),
        ("ABC", "EX", "0", "EX:ABC0!"),
        ("ZZ:ABC", "EX", "2", "ZZ:ABC"),
        ("ZZ:ABC", "EX", "x", "ZZ:ABC"),
        ("ABC", "EX", "x", None),
        ("ABC", "EX", "", None),
    ]
    requests_df = table(
        spark,
        "request_id bigint, symbol string, exchange string, fut_contract string",
        [(request_id, *case[:3]) for request_id, case in enumerate(cases)],
    )
    expected = [
        (request_id, symbol, "1D", 10, False, None if symbol else "contract")
        for request_id, (*_, symbol) in enumerate(cases)
    ]
    assert_rows_equal(requests.qualify_symbols(requests_df), expected)

    requests.qualify_symbols(requests_df.filter("request_id < 6"), strict=True)
    with pytest.raises(InvalidInput, match="contract"):
        requests.qualify_symbols(requests_df, strict=True)


def test_search_uses_unicode_lowercasing(spark):
    instrument_rows = [
        {"symbol": "A", "description": "ÉCOLE İŞ"},
        {"symbol": "B", "short_name": "Ecole"},
    ]
    searches = table(
        spark, "searches", [(1, "école"), (2, "ECOLE"), (3, "İŞ".lower()), (4, "cole")]
    )
    result = search.symbol_search(
        searches, table(spark, "instruments", instrument_rows)
    )
    expected = [(1, "A"), (2, "B"), (3, "A"), (4, "A"), (4, "B")]
    assert collect_sorted_rows(result, "search_id", "symbol") == expected


def parse_hits_reference(body: str | None) -> list[dict] | None:
    try:
        hits = json.loads((body or "").replace("</em>", "").replace("<em>", ""))
    except ValueError:
        return None
    return (
        hits
        if isinstance(hits, list) and all(isinstance(hit, dict) for hit in hits)
        else None
    )


def test_decoded_hits_match_reference_json_parser(spark, awkward_dir, tmp_path):
    # These response bodies are synthetic.
    bodies = ['[{"symbol":"<</em>em>A<EM>","type":{"a":[1,null]},"exchange":true}]']
    bodies += ['["{}"]', "[[]]"]
    edge_case_rows = [
        (-i, "a", None, at("2024-01-01"), body) for i, body in enumerate(bodies, 1)
    ]
    searches = read_table(spark, awkward_dir, "searches").union(
        table(spark, "searches", edge_case_rows)
    )
    expected_hits = {
        row.search_id: parse_hits_reference(row.body) for row in searches.collect()
    }

    result = decode_searches(searches, str(tmp_path))
    assert_rows_equal(search.search_decode(searches), result)
    assert collect_sorted_rows(result, "search_id", "hit_pos") == sorted(
        (search_id, position)
        for search_id, hits in expected_hits.items()
        for position in range(len(hits or []))
    )
    for row in result.collect():
        hit = expected_hits[row.search_id][row.hit_pos]
        assert json.loads(row.hit) == hit
        for field in search.HIT_FIELDS:
            actual, expected = row[field], hit.get(field)
            assert (
                actual if isinstance(expected, str | None) else json.loads(actual)
            ) == expected

    malformed_ids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_replies"), "search_id"
    )
    assert malformed_ids == sorted(
        (search_id,) for search_id, hits in expected_hits.items() if hits is None
    )


def test_upsert_instruments_is_idempotent(spark, awkward_dir, tmp_path):
    searches, instruments = read_tables(spark, awkward_dir, "searches", "instruments")
    first_result = upsert_instruments(searches, instruments, f"{tmp_path}/once").drop(
        "action"
    )
    second_result = upsert_instruments(searches, first_result, f"{tmp_path}/twice")
    assert_rows_equal(second_result.drop("action"), first_result)
    assert collect_sorted_rows(second_result.select("action").distinct()) == [
        ("unchanged",)
    ]

    upserted_df = first_result.filter("symbol IN ('DAY:AAA', 'DAY:NEW')")
    assert collect_sorted_rows(upserted_df, "short_name", "type", "pricescale") == [
        ("AAA", "fund", 100),
        ("NEW", None, None),
    ]
    assert not spark.read.parquet(f"{tmp_path}/once/skipped_hits").isEmpty()

    with pytest.raises(InvalidInput, match="also an input"):
        upsert_instruments(searches, first_result, f"{tmp_path}/once")
    assert first_result.count() == second_result.count()
