"""Tests for feed decoding. All messages, valid or malformed, are synthetic."""

import json
import re

import pytest

from marketlake.errors import InvalidInput
from marketlake.jobs.download import download_history
from marketlake.jobs.upserts import load_captured_bars
from marketlake.operators import captures, frames
from marketlake.sources.master_csv import read_exported_bars
from marketlake.sources.tables import read_table
from tests.support import (
    CSV_HEADER,
    SERIES_COMPLETED_MESSAGE,
    NAN,
    assert_rows_equal,
    at,
    build_bar_message,
    snapshot_files,
    encode_frames,
    collect_sorted_rows,
    table,
)

NOON = at("2024-01-01 12:00")


def replies(spark, *bodies_by_request: list[str], first_id: int = 0):
    rows = [
        (request_id, "EX:A", seq, NOON, body)
        for request_id, bodies in enumerate(bodies_by_request, start=first_id)
        for seq, body in enumerate(bodies)
    ]
    return table(spark, "captures", rows)


def test_fill_missing_zeroes_invalid_values_and_subsequent_volumes(spark):
    cases = [
        (
            ["60,3,5,2,4,10", "120,4,6,3,5,20"],
            [(60, 3, 5, 2, 4, 10), (120, 4, 6, 3, 5, 20)],
        ),
        (
            ["60,3,5,2,4,10", "120,4,6,3,5", "180,5,7,4,6,30"],
            [(60, 3, 5, 2, 4, 10), (120, 4, 6, 3, 5, 0), (180, 5, 7, 4, 6, 0)],
        ),
        (
            ["60,3,null,2,4,10", "120,4,6,3,5,20"],
            [(60, 3, 0, 2, 4, 0), (120, 4, 6, 3, 5, 0)],
        ),
        (['60,"3",5,2,4,10'], [(60, 0, 5, 2, 4, 0)]),
        (["60,NaN,5,2,4,10"], [(60, NAN, 5, 2, 4, 10)]),
        (["60,3,5,2,4,1e+3,99"], [(60, 3, 5, 2, 4, 1000)]),
        (["60,3,5,2,4,10", "60,3,5,2,4,10"], [(60, 3, 5, 2, 4, 10)] * 2),
        (["null,1", "2e10,1", "60,3,5,2,4,10"], [(60, 3, 5, 2, 4, 10)]),
    ]
    decoded_df = captures.decode_bars(
        replies(spark, *([build_bar_message(*bar_values)] for bar_values, _ in cases))
    )
    expected = [
        (request_id, *bar) for request_id, (_, bars) in enumerate(cases) for bar in bars
    ]
    assert_rows_equal(
        captures.fill_missing(decoded_df).drop("symbol", "bar_pos"), expected
    )

    non_sticky_df = captures.fill_missing(
        decoded_df.filter("request_id = 1"), sticky=False
    )
    assert collect_sorted_rows(non_sticky_df, "bar_pos", "volume") == [
        (0, 10),
        (1, 0),
        (2, 30),
    ]


def test_decodes_only_first_block_up_to_completion_message(spark):
    first = build_bar_message("1,1,1,1,1,1")
    second = build_bar_message("2,2,2,2,2,2")
    messages_df = replies(
        spark,
        [first, second, SERIES_COMPLETED_MESSAGE],
        [SERIES_COMPLETED_MESSAGE, first],
        [SERIES_COMPLETED_MESSAGE + second],
        [build_bar_message(), first],
        [first[:-22], second],
    )
    decoded_df = captures.decode_bars(messages_df)
    assert collect_sorted_rows(decoded_df, "request_id", "epoch") == [
        (0, 1),
        (2, 2),
        (4, 2),
    ]

    requests_df = table(
        spark, "requests", [(request_id, "A") for request_id in range(6)]
    )
    assert collect_sorted_rows(
        captures.find_empty_requests(requests_df, messages_df), "request_id", "reason"
    ) == [
        (1, "no_block"),
        (3, "empty_block"),
        (5, "no_messages"),
    ]


def test_download_overwrites_master_unless_result_is_empty(spark, tmp_path):
    master_dir = str(tmp_path / "new/master")
    reports_dir = str(tmp_path / "reports")
    message = build_bar_message(
        *(f"{3600 * hour},1,2,1,2,NaN" for hour in reversed(range(7)))
    )
    report = download_history(
        replies(
            spark,
            [message, SERIES_COMPLETED_MESSAGE],
            [SERIES_COMPLETED_MESSAGE],
            [message],
        ),
        master_dir,
        reports_dir,
    )
    assert report.n_bars == 14
    assert [bar.datetime.hour for bar in report.preview] == [0, 0, 1, 1, 2]
    assert collect_sorted_rows(report.details) == [
        (1, True, "no_block"),
        (2, False, None),
    ]

    download_history(
        replies(spark, [build_bar_message("0.5,1,2,1,2,9")]),
        master_dir,
        reports_dir,
        "Asia/Tokyo",
    )
    snapshot = snapshot_files(master_dir)
    assert [content.decode() for _, content in snapshot.values()] == [
        f"{CSV_HEADER}\n1970-01-01 09:00:00.5,EX:A,1.0,2.0,1.0,2.0,9.0\n"
    ]

    assert (
        download_history(
            replies(spark, [SERIES_COMPLETED_MESSAGE]), master_dir, reports_dir
        ).n_bars
        == 0
    )
    assert snapshot_files(master_dir) == snapshot
    assert read_exported_bars(spark, master_dir).count() == 1


def test_download_rejects_output_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(InvalidInput):
        download_history(
            replies(spark, [build_bar_message("1")]),
            str(tmp_path),
            f"{tmp_path}/reports",
        )
    assert (tmp_path / "notes.txt").exists()


def test_upsert_keeps_latest_download_regardless_of_load_order(spark, tmp_path):
    request_rows = [
        {"request_id": day, "requested_at": NOON.replace(day=day)} for day in (1, 2)
    ]
    requests_df = table(spark, "requests", request_rows)
    older_df = replies(
        spark, [build_bar_message("0,1,1,1,1,1", "1e9,1,1,1,1,1")], first_id=1
    )
    newer_df = replies(spark, [build_bar_message("0,2,2,2,2,2")], first_id=2)
    for messages_df in (newer_df, older_df, older_df):
        merged_df = load_captured_bars(requests_df, messages_df, str(tmp_path))
    assert collect_sorted_rows(merged_df, "close", "request_id", "n_versions") == [
        (1, 1, 1),
        (2, 2, 2),
    ]


def parse_frames_reference(body: str) -> list[tuple]:
    def parse_nan(constant: str) -> dict:
        if constant != "NaN":
            raise ValueError(constant)
        return {"bare": "NaN"}

    parts = re.split("~m~([0-9]+)~m~", body)[1:]
    parsed_frames = []
    for length, payload in zip(parts[::2], parts[1::2]):
        try:
            call = json.loads(payload, parse_constant=parse_nan)
        except ValueError:
            call = None
        match call:
            case {"m": str(method), "p": list(params)}:
                parsed_frames.append(
                    (payload, int(length) == len(payload), method, params)
                )
            case _:
                parsed_frames.append((payload, int(length) == len(payload), None, None))
    return parsed_frames


def test_frames_match_reference_json_parser(spark, awkward_dir):
    payloads = [
        '{"m":"a","p":["NaN",NaN,{"x":[NaN,"a \\" NaN,"]},null,true,1.50,"é😀\\n",[]]}',
        '{"m":"a","p":[],"m":"b"}',
        '{"m":1,"p":[]}',
        '{"m":"a","p":{}}',
        '{"m":"a","p":[1NaN]}',
        '{"m":"a","p":[Infinity]}',
        '{"m":"a"}',
        '[{"m":"a","p":[]}]',
        '{"m":"long","p":[[' + '"text",1.5,' * 30_000 + "NaN]]}",
        "",
    ]
    edge_case_headers = "x~m~003~m~abc~m~" + "9" * 30 + "~m~~m~~m~"
    edge_case_df = replies(
        spark, [encode_frames(*payloads), edge_case_headers], first_id=-1
    )
    messages_df = read_table(spark, awkward_dir, "captures").union(edge_case_df)
    expected = {
        (row.request_id, row.seq, position): frame
        for row in messages_df.collect()
        for position, frame in enumerate(parse_frames_reference(row.body))
    }

    actual_rows = frames.messages_split(messages_df).collect()
    assert sorted(row[:3] for row in actual_rows) == sorted(expected)
    for row in actual_rows:
        *expected_fields, expected_params = expected[row[:3]]
        assert [row.payload, row.length_ok, row.method] == expected_fields
        if expected_params is None:
            assert (row.n_params, row.params) == (None, None)
            continue
        assert row.n_params == len(expected_params)
        for actual_param, expected_param in zip(
            row.params, expected_params, strict=True
        ):
            if not isinstance(expected_param, str):
                actual_param = json.loads(
                    actual_param, parse_constant=lambda constant: {"bare": constant}
                )
            assert actual_param == expected_param
