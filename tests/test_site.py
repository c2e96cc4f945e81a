import json
import random
from datetime import date

import pytest

from rollbook.definitions import load_definition
from rollbook.operators.similarity import find_best_matches, prefix_filter_join
from rollbook.operators.skew import GROUP_LIMIT_CONF
from rollbook.plans.site import jobs
from rollbook.session import settings
from rollbook.sources import folders
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def count_matching_chars(a: str, b: str) -> int:
    """Count Ratcliff-Obershelp matching characters: find the longest common substring, then recurse on both sides."""
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            if (j := b.find(a[i : i + size])) >= 0:
                return (
                    size
                    + count_matching_chars(a[:i], b[:j])
                    + count_matching_chars(a[i + size :], b[j + size :])
                )
    return 0


def expected_best_match(probe: str, candidates, cutoff: float = 0.6) -> tuple:
    score, _, name = max(
        (
            2 * count_matching_chars(name.lower(), probe) / len(name + probe),
            name.lower(),
            name,
        )
        for name in candidates
    )
    return (name, score) if score >= cutoff else (None, None)


def test_report_match_equals_brute_force(spark, medium_data):
    report_names = [
        row[1]
        for row in run_sql(load_definition("report_catalog"), medium_data).fetchall()
        if row[2] == "English"
    ]
    constituencies_sql = "SELECT 'mla', mla.constituency FROM schools UNION SELECT 'mp', mp.constituency FROM schools"
    expected = [
        (
            kind,
            name,
            *expected_best_match(
                f"{kind}_{name.lower().replace(' ', '_')}", report_names
            ),
        )
        for kind, name in run_sql(constituencies_sql, medium_data).fetchall()
        if name is not None
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.constituency_report_match(spark, medium_data)),
        expected,
    )


@pytest.mark.parametrize("cutoff, limit", [(0.6, 10_000), (0.35, 100)])
def test_candidate_pruning_preserves_best_match(spark, cutoff, limit):
    rng = random.Random(4)
    probes, candidates = (
        {"".join(rng.choices("aab_cdé🙂", k=rng.randint(1, 14))) for _ in range(150)}
        for _ in "pc"
    )
    with settings(spark, {GROUP_LIMIT_CONF: limit}):
        matches_df = find_best_matches(
            spark.createDataFrame([(text,) for text in probes], "probe string"),
            spark.createDataFrame([(text,) for text in candidates], "candidate string"),
            cutoff,
        )
        expected = [
            (probe, *expected_best_match(probe, candidates, cutoff)) for probe in probes
        ]
        assert_same_rows(
            collect_sorted_rows(matches_df), [row for row in expected if row[1]]
        )


def texts(spark, column, values):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_finds_best_match_among_near_duplicates_with_file_extensions(spark):
    rng = random.Random(8)

    def add_typo(name):
        index = rng.randrange(len(name) + 1)
        return (
            name[:index]
            + rng.choice(["", "a", "p", "df", "."])
            + name[index + rng.randrange(2) :]
        )

    names = ["".join(rng.choices("apdf_k", k=rng.randint(8, 30))) for _ in range(20)]
    candidates = {
        add_typo(name) + rng.choice([".pdf"] * 4 + ["", ".txt"])
        for name in names
        for _ in range(6)
    }
    probes = {add_typo(name) for name in names for _ in range(5)}
    matches_df = find_best_matches(
        texts(spark, "probe", probes), texts(spark, "candidate", candidates), 0.6
    )
    assert_same_rows(
        collect_sorted_rows(matches_df),
        [(probe, *expected_best_match(probe, candidates)) for probe in probes],
    )


@pytest.mark.parametrize("count", [500, 2000])
def test_prefix_filter_candidate_pairs_scale_linearly_for_close_matches(spark, count):
    rng = random.Random(9)
    names = [
        "mla_" + "".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(10, 14)))
        for _ in range(count)
    ]
    thresholds_df = texts(spark, "probe", names).selectExpr(
        "*", "length(probe) / (length(probe) + 2) - 1e-9 AS bar"
    )
    assert (
        count
        <= prefix_filter_join(
            thresholds_df, texts(spark, "candidate", [f"{name}.pdf" for name in names])
        ).count()
        < 3 * count
    )


def test_report_match_breaks_ties_by_name_and_keeps_unmatched_constituencies(
    spark, made_up
):
    report_names = ["MLA_Oru_a.pdf", "MLA_Oru_b.pdf", "mla_oru_b.pdf", "MLA_Oru.zip"]
    data_dir = made_up(
        site_files=[{"file_path": f"reports/English/{name}"} for name in report_names],
        schools=[
            {
                "sid": 1,
                "mla": {"constituency": "Oru"},
                "mp": {"constituency": "Xyzzyx Qwv"},
            },
            {"sid": 2, "mla": {}, "mp": {"constituency": "oru " * 1500}},
        ],
    )
    assert collect_sorted_rows(jobs.constituency_report_match(spark, data_dir)) == [
        ("mla", "Oru", "mla_oru_b.pdf", 0.7),
        ("mp", "Xyzzyx Qwv", None, None),
        ("mp", "oru " * 1500, None, None),
    ]


def test_report_catalog_from_directory_tree(spark, tmp_path):
    root = tmp_path / "the site"
    expected_paths = [
        "rawdata/MP_a+b 1%.zip",
        "reports/English/MP_B.pdf",
        "reports/English/mp_a.pdf",
        "reports/Kannada/x.pdf",
    ]
    for path in [
        *expected_paths,
        "reports/English/old/MP_C.pdf",
        "reports/English/A.zip.bak",
        "reports/Tamil/y.pdf",
    ]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(b"\xff")
    catalog_df = jobs.report_catalog(spark, "unused", site_dir=str(root))
    assert collect_sorted_rows(catalog_df, "file_path", "kind") == list(
        zip(expected_paths, ["raw", "mp", "mla", "mla"])
    )


def test_report_catalog_from_directory_with_empty_and_hidden_files_matches_table(
    spark, made_up, tmp_path
):
    files = {"a.csv": b"1", "empty.csv": b"", "_2023.csv": b"1", ".x.csv": b"1"}
    (tmp_path / "rawdata").mkdir()
    for name, content in files.items():
        (tmp_path / "rawdata" / name).write_bytes(content)
    data_dir = made_up(site_files=[{"file_path": f"rawdata/{name}"} for name in files])
    table_rows = collect_sorted_rows(jobs.report_catalog(spark, data_dir))
    assert (
        collect_sorted_rows(
            jobs.report_catalog(spark, "unused", site_dir=str(tmp_path))
        )
        == table_rows
        and len(table_rows) == 4
    )


def test_list_tree_on_executors_matches_hadoop_listing(spark, tmp_path, monkeypatch):
    root = tmp_path / "sité 1%20+#"
    paths = ["top", "_a/.b/c é%41+.csv", *(f"wide/{i}/x" for i in range(20))]
    for path in [*paths, ".top.crc"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).touch()
    (root / "empty").mkdir()
    assert sorted(folders._file_paths(spark, str(root))) == sorted(paths)
    monkeypatch.setattr(
        folders,
        "_file_paths",
        lambda *_: pytest.fail("The tree was walked outside the tasks"),
    )
    assert_same_rows(
        collect_sorted_rows(folders.list_tree(spark, f"{root}/")),
        [(path,) for path in paths],
    )
    assert folders.list_tree(spark, str(root / "empty")).collect() == []


def test_list_tree_supports_hadoop_only_filesystems(spark, tmp_path):
    (tmp_path / "rawdata").mkdir()
    (tmp_path / "rawdata" / "_empty.csv").touch()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./site", tmp_path.as_uri()
    )
    assert collect_sorted_rows(folders.list_tree(spark, "viewfs://listed/site")) == [
        ("rawdata/_empty.csv",)
    ]


def test_feed_digest_tolerates_duplicate_json_keys(spark, made_up):
    body = '{"entry": [{"title": {"$t": "One"}}, {"x": 1, "x": 2, "title": {"$t": "Two"}}, {"x": 1, "x": 2}]}'
    digest_df = jobs.feed_digest(
        spark, made_up(site_files=[{"file_path": "feeds/a", "body": body}])
    )
    assert collect_sorted_rows(digest_df, "pos", "title") == [(1, "One"), (2, "Two")]


def test_malformed_feed_or_entry_does_not_affect_others(spark, made_up):
    # The malformed feeds are synthetic test data.
    valid_entry = {
        "title": {"$t": "Second"},
        "content": {"$t": "<p\nid='a'>3 < 5</p>" + "é" * 200},
        "published": {"$t": "2023-01-31T23:59:00-08:00"},
        "link": [
            None,
            {"rel": "self", "href": "a"},
            {"rel": "alternate", "href": "b"},
            {"rel": "alternate"},
        ],
    }
    feed_json = json.dumps(
        {
            "entry": [
                {"title": "bare", "published": {"$t": "2023-02-30"}},
                valid_entry,
                valid_entry,
            ]
        }
    )
    malformed_feeds = [
        feed_json[:-1],
        feed_json + " x",
        feed_json.replace('"entry"', "'entry'"),
        f"[{feed_json}]",
        '{"entry": {}}',
        "",
        None,
    ]
    bodies = [feed_json, json.dumps({"entry": [7]}), *malformed_feeds]
    data_dir = made_up(
        site_files=[
            {"file_path": f"feeds/{index}", "body": body}
            for index, body in enumerate(bodies)
        ]
    )
    assert collect_sorted_rows(jobs.feed_digest(spark, data_dir)) == [
        ("feeds/0", 1, None, None, None, None),
        ("feeds/0", 2, date(2023, 1, 31), "Second", "b", "3 < 5" + "é" * 95),
        ("feeds/1", 1, None, None, None, None),
    ]
