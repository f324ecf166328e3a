"""Edge-case tests for the run history queries, with hand-computed expected results."""

from datetime import timedelta

from shoptally.schemas import PARALLELISM_SETTING, UNSET
from tests.support import NOON, assert_rows_equal


def run(run_id, **overrides):
    defaults = {
        "results_dir": "a",
        "run_mode": "local",
        "input_path": "in.csv",
        "total_rows": 100,
    }
    return (
        {"run_id": run_id, "finished_at": NOON + timedelta(hours=run_id)}
        | defaults
        | overrides
    )


def make_country_entries(*entries):
    fields = "country", "revenue", "events", "unique_users"
    return [
        {"events": 50, "unique_users": 5} | dict(zip(fields, entry))
        for entry in entries
    ]


def test_epochs_sort_numerically_and_file_names_lexicographically(query):
    modes_by_file = {
        "local_999.json": "local",
        "local_1000.json": "local",
        "z.json": "yarn",
    }
    modes_by_file |= {
        "x_5.json": "yarn",
        "local_7.json": "cluster",
        "local_2000.json.bak": "local",
    }
    files = [
        {"results_dir": "a", "file_name": name, "body": f'{{"mode": "{mode}"}}'}
        for name, mode in modes_by_file.items()
    ]
    assert_rows_equal(
        query("latest_run_by_epoch", run_files=files),
        [
            ("a", "local", 2, "local_1000.json", 1000, "local_999.json", False),
            ("a", "yarn", 2, "x_5.json", 5, "z.json", False),
            ("a", "cluster", 1, "local_7.json", 7, "local_7.json", True),
        ],
    )


def test_rollup_rows_preserve_position_and_round_half_to_even(query):
    entries = make_country_entries(
        (None, 1234567.125, 4_000_000_000, None), (None, 2.675), ("US", None)
    )
    result = query(
        "run_rollup_rows",
        run_ledger=[run(1, by_country=entries), run(2, by_country=[])],
    )
    assert_rows_equal(
        result.select(
            "place", "group_key", "events_text", "users_text", "revenue_text"
        ),
        [(1, None, "4,000,000,000", None, "1,234,567.12"), (2, None, "50", "5", "2.67")]
        + [(3, "US", "50", "5", None)],
    )


def test_launch_audit_reports_modes_and_recommended_partitions(query):
    def make_config(master, partitions, cores):
        keys = "spark.master", "spark.sql.shuffle.partitions", PARALLELISM_SETTING
        return dict(zip(keys, (master, partitions, cores)))

    ledger = [
        run(1, master="local[*]", effective_config=make_config("spark://h", "8", "3")),
        run(2, master="yarn ", effective_config=make_config(UNSET, "008", "5")),
        run(3, effective_config=make_config("local", "4g", "1234567890")),
    ]
    assert_rows_equal(
        query("run_launch_audit", run_ledger=ledger),
        [
            (1, "local", "local", "cluster", True, 8, 3, 8, True),
            (2, "local", "other", None, True, 8, 5, 10, False),
            (3, "local", None, "local", False, None, None, None, None),
        ],
    )


def test_mode_coverage_lists_present_missing_and_unknown_modes(query):
    ledger = [
        run(n, run_mode=mode)
        for n, mode in enumerate(["yarn", "k8s", "Local", "local"] * 2)
    ]
    assert_rows_equal(
        query("run_mode_coverage", run_ledger=[*ledger, run(9, results_dir="b")]),
        [
            (
                "a",
                8,
                "local,yarn",
                "cluster",
                "Local,k8s",
                "local,yarn,Local,k8s",
                True,
            ),
            ("b", 1, "local", "cluster,yarn", "", "local", False),
        ],
    )


def test_config_diff_uses_latest_local_run_and_prefers_cluster_over_yarn(query):
    ledger = [
        run(
            1,
            run_mode="cluster",
            effective_config={"spark.master": "c", "spark.cores.max": None},
        ),
        run(2, effective_config={"spark.master": "tied"}, finished_at=NOON),
        run(
            3,
            effective_config={"spark.app.name": "x", "unlisted": "y"},
            finished_at=NOON,
        ),
        run(4, run_mode="yarn", effective_config={"spark.master": "yarn"}),
        run(5, results_dir="b"),
    ]
    config_diff = query("run_config_diff", run_ledger=ledger)
    assert config_diff.count() == 11
    assert_rows_equal(
        config_diff.where("differs"),
        [
            ("a", "spark.master", UNSET, "c", True),
            ("a", "spark.app.name", "x", UNSET, True),
        ],
    )


def test_record_audit_tolerates_sub_cent_revenue_difference_but_not_two_cents(query):
    books = [{"category": "books", "events": 100, "unique_users": None, "revenue": 3.0}]
    ledger = [
        run(
            1,
            by_category=books,
            by_country=make_country_entries(("DE", 1.0), (None, 2.009)),
        ),
        run(
            2,
            by_category=books,
            by_country=make_country_entries((None, 1.0), (None, 2.02, 50, 51)),
        ),
        run(3, total_rows=None),
    ]
    assert_rows_equal(
        query("run_record_audit", run_ledger=ledger),
        [
            (1, 100, 100, 3.009, 3.0, True, True, True, True, True),
            (2, 100, 100, 3.02, 3.0, True, False, False, False, False),
            (3, 0, 0, 0.0, 0.0, False, True, True, True, False),
        ],
    )


def test_drift_uses_last_entry_per_key(query):
    ledger = [
        run(
            1,
            by_country=make_country_entries(
                (None, 9.0), (None, 1.0), ("DE", None), ("US", 1.0)
            ),
        ),
        run(
            2,
            by_country=make_country_entries((None, 1.009), ("DE", None), ("US", 1.0)),
            run_mode="yarn",
        ),
        run(
            3, by_country=make_country_entries((None, 1.029), ("DE", 0.0), ("us", 1.0))
        ),
        run(4, input_path="other.csv"),
        run(5, input_path=None),
    ]
    assert_rows_equal(
        query("run_result_drift", run_ledger=ledger),
        [(2, 1, 3, 0, 0, 0, False), (3, 2, 0, 2, 1, 1, True)],
    )


def test_throughput_is_aggregated_by_config(query):
    ledger = [
        run(n, wall_clock_sec=sec)
        for n, sec in enumerate([1.0, 2.0, 4.0, 25.0, 0.0, None])
    ]
    ledger.append(
        run(9, wall_clock_sec=5.0, effective_config={PARALLELISM_SETTING: "8"})
    )
    assert_rows_equal(
        query("run_throughput_by_config", run_ledger=ledger),
        [
            ("local", UNSET, UNSET, 4, 37.5, 100.0, 12.5),
            ("local", "8", UNSET, 1, 20.0, 20.0, 20.0),
        ],
    )


def test_slowdown_alert_requires_ratio_above_two_and_uses_five_run_baseline(query):
    durations = [1.0, 2.0, 0.0, 6.0, 4.0, 6.0, 5.0, 10.5]
    ledger = [run(n, wall_clock_sec=seconds) for n, seconds in enumerate(durations)]
    assert_rows_equal(
        query("run_slowdown_alerts", run_ledger=ledger),
        [
            (1, 2.0, 1, 1.0, 2.0, False),
            (3, 6.0, 2, 1.5, 4.0, True),
            (4, 4.0, 3, 2.0, 2.0, False),
        ]
        + [(5, 6.0, 4, 3.0, 2.0, False), (6, 5.0, 5, 4.0, 1.25, False)]
        + [(7, 10.5, 5, 5.0, 2.1, True)],
    )


def test_speedup_uses_all_comparable_runs(query):
    timings = [
        ("local", 100, 2.0),
        ("local", 100, 32.0),
        ("cluster", 100, 1.0),
        ("yarn", 100, 4.0),
    ]
    timings += [
        ("local", 999, 2.0),
        ("cluster", 999, 2.0),
        ("local", 500, 7.0),
        ("yarn", 1000, 1.0),
    ]
    ledger = [
        run(n, run_mode=mode, total_rows=row_count, wall_clock_sec=seconds)
        for n, (mode, row_count, seconds) in enumerate(timings)
    ]
    assert_rows_equal(
        query("run_speedup_by_size", run_ledger=ledger),
        [(100, 7, 6, 2, 1, 2.0, 60.0), (1000, 1, 0, 0, 0, None, None)],
    )


def test_duplicate_runs_match_on_all_columns_except_run_id(query):
    ledger = [
        run(5, finished_at=NOON, effective_config={"a": "1", "b": "2"}),
        run(2, finished_at=NOON, effective_config={"b": "2", "a": "1"}),
        run(3, finished_at=NOON, effective_config={"a": "1", "b": None}),
        run(
            4,
            finished_at=NOON + timedelta(microseconds=1),
            effective_config={"a": "1", "b": "2"},
        ),
    ]
    assert_rows_equal(query("run_double_entries", run_ledger=ledger), [(5, "a", 2, 2)])
