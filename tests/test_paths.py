from datetime import date

from coldlake.declared import ALL_FEEDS, SESSION_GLOB
from coldlake.functions import paths
from coldlake.quality.landing import parse_request_paths
from tests.support import ROOT, assert_rows, evaluate, create_df, request_path


def test_feed_is_identified_by_path_suffix(spark):
    session_path = "api_requests/start-session/2022/09/30/a.json"
    feeds_by_path = {
        f"{ROOT}/{request_path('a')}": "recommendation",
        f"file:/elsewhere/{session_path}": "start-session",
        f"{ROOT}/api_requests/failed_requests/start-session/2022/09/30/a.json": "failed_requests",
        f"{ROOT}/{session_path}.tmp": None,
        f"{ROOT}/{session_path}\n": None,
        f"{ROOT}/{session_path.upper()}": None,
        f"{ROOT}/old_{session_path}": None,
        f"{ROOT}/api_requests/start-session/2022/09/30/10/a.json": None,
        f"{ROOT}/api_requests/start-session/2022/09/30/axjson": None,
    }
    actual = evaluate(
        spark, lambda path: paths.feed_from_path(path, ALL_FEEDS), feeds_by_path
    )
    assert actual == list(feeds_by_path.values())


def test_folder_pattern_restricts_glob_to_one_day():
    pattern = paths.build_folder_pattern(SESSION_GLOB, date(2022, 1, 5))
    assert pattern == "api_requests/start-session/2022/01/05/*.json"


def test_day_folders_must_be_valid_dates(spark):
    folders = ["2022/09/30", "2022/02/30", "2022/9/30", "2022-09/30", "a/b/c"]
    assert evaluate(spark, paths.read_day_folder, folders) == [
        date(2022, 9, 30),
        *[None] * 4,
    ]


def test_request_path_parsing_is_independent_of_root(spark):
    valid_path = request_path("a%20b")
    day = date(2022, 9, 30)
    expected = {
        f"{ROOT}/{valid_path}": (
            "17",
            "RECOMMENDATION_REQUEST",
            "SINGLE",
            day,
            "a%20b.json",
            True,
        ),
        f"file:/{valid_path}": (
            "17",
            "RECOMMENDATION_REQUEST",
            "SINGLE",
            day,
            "a%20b.json",
            True,
        ),
        "s3a://b/request_logging/9/LABEL/X/2022/09/30/a.json": (
            ("9", "LABEL", "X", day, "a.json", False)
        ),
        "s3a://b/request_logging/9": ("9", None, None, None, "9", False),
        "s3a://b/request_logging": (None, None, None, None, "request_logging", False),
    }
    input_paths = [*expected, "s3a://b/request_logging2/9"]
    files = create_df(spark, "path string", *[(path,) for path in input_paths])
    assert_rows(
        parse_request_paths(files),
        *[(path, *fields) for path, fields in expected.items()],
    )
