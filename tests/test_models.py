"""Tests for the models, using simple baselines on a holdout day and synthetic ground truth."""

import math
import string
from collections import Counter
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from logweir.functions.times import DAY, HOUR
from logweir.models.client_segments import segment_clients
from logweir.models.path_templates import traffic_by_template
from logweir.models.response_time import ResponseTimeModel
from logweir.models.server_errors import ServerErrorModel
from logweir.models.window_anomalies import score_windows
from logweir.queries import estimates
from logweir.schemas import STATUS_CLASS_COLUMNS
from logweir.sources.tables import read_table, save_parquet
from tests.support import (
    Record,
    assert_same_rows,
    timestamp_at,
    make_log_entry,
    group_records,
    has_plausible_status,
    has_plausible_time,
    read_log_rows,
    path_of,
    rows,
    get_sample_tables_dir,
    table,
    values,
)

# With fewer holdout rows than this, comparing a model to its baseline is dominated by noise.
MIN_ROWS = 1_000


def split_last_day(records) -> tuple[list[Record], list[Record]]:
    days = [
        group
        for _, group in sorted(
            group_records(records, lambda row: row["ts"].date()).items()
        )
    ]
    return (
        ([row for day in days[:-1] for row in day], days[-1])
        if len(days) > 1
        else ([], [])
    )


def align_to_holdout(holdout: list[Record], predictions_df) -> list[Record]:
    predictions = rows(predictions_df)
    assert values(predictions, "entry_id") == values(holdout, "entry_id")
    by_id = {row["entry_id"]: row for row in predictions}
    return [by_id[row["entry_id"]] for row in holdout]


def mean_absolute_error(predicted, actual) -> float:
    return fmean(
        abs(y_pred - y_true) for y_pred, y_true in zip(predicted, actual, strict=True)
    )


def log_loss(probabilities, labels) -> float:
    return -fmean(
        math.log(p if y else 1 - p) for p, y in zip(probabilities, labels, strict=True)
    )


def test_response_time_mae_is_within_tolerance_of_path_median_baseline(spark, tables):
    train, holdout = split_last_day(
        filter(has_plausible_time, read_log_rows(tables, "ts"))
    )
    results = align_to_holdout(holdout, estimates.response_time_model(spark, tables))
    actual = [row["response_time"] for row in holdout]
    predicted = [row["predicted_rt"] for row in results]
    assert [row["response_time"] for row in results] == actual
    assert all(0 <= time <= 60 for time in predicted)
    if len(holdout) >= MIN_ROWS:
        global_median = median(values(train, "response_time"))
        by_path = group_records(train, path_of).items()
        path_medians = {
            path: median(values(group, "response_time")) for path, group in by_path
        }
        baseline = [path_medians.get(path_of(row), global_median) for row in holdout]
        assert mean_absolute_error(predicted, actual) <= 1.05 * mean_absolute_error(
            baseline, actual
        )


def test_error_model_log_loss_is_within_tolerance_of_previous_minute_baseline(
    spark, tables
):
    def to_epoch_minute(row: Record) -> int:
        return int(row["ts"].timestamp() // 60)

    train, holdout = split_last_day(
        filter(has_plausible_status, read_log_rows(tables, "ts"))
    )
    results = align_to_holdout(holdout, estimates.server_error_model(spark, tables))
    labels = [row["status"] >= 500 for row in holdout]
    probabilities = [row["error_probability"] for row in results]
    assert [row["is_error"] for row in results] == labels
    assert all(0 < p < 1 for p in probabilities)
    if len(holdout) >= MIN_ROWS:
        base_rate = (sum(row["status"] >= 500 for row in train) + 1) / (len(train) + 2)
        requests = Counter(map(to_epoch_minute, train + holdout))
        errors = Counter(
            to_epoch_minute(row) for row in train + holdout if row["status"] >= 500
        )
        previous_minutes = [to_epoch_minute(row) - 1 for row in holdout]
        baseline = [
            (errors[minute] + 20 * base_rate) / (requests[minute] + 20)
            for minute in previous_minutes
        ]
        assert log_loss(probabilities, labels) <= 1.05 * log_loss(baseline, labels)


def test_forecast_mae_is_within_tolerance_of_previous_day_baseline(spark, tables):
    train, holdout = split_last_day(read_log_rows(tables, "ts"))
    counts = Counter(row["ts"].timestamp() // 900 for row in train + holdout)
    forecast = rows(estimates.traffic_forecast(spark, tables))
    slots = [row["slot_start"].timestamp() / 900 for row in forecast]
    actual = [row["actual_requests"] for row in forecast]
    predicted = [row["predicted_requests"] for row in forecast]
    assert len(set(slots)) == len(slots) == (96 if train else 0)
    assert actual == [counts[slot] for slot in slots]
    assert sum(actual) == len(holdout)
    assert all(0 <= requests < math.inf for requests in predicted)
    if len(holdout) >= MIN_ROWS:
        baseline = [counts[slot - 96] for slot in slots]
        assert mean_absolute_error(predicted, actual) <= 1.2 * mean_absolute_error(
            baseline, actual
        )


@pytest.mark.parametrize(
    ("query", "since", "changed", "kept"),
    [
        (estimates.response_time_model, 3 * DAY, "response_time", "predicted_rt"),
        (estimates.server_error_model, 3.5 * DAY, "status", "error_probability"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, typical_tables, output, query, since, changed, kept
):
    log_df = read_table(spark, typical_tables, "access_log").filter(
        col("ts") < timestamp_at(3.5 * DAY + 60)
    )
    log_df = log_df.filter(
        "status BETWEEN 100 AND 599 AND response_time BETWEEN 0 AND 60"
    )
    replacement = {"response_time": 50.0, "status": 503}[changed]
    altered_target = when(col("ts") >= timestamp_at(since), replacement).otherwise(
        col(changed)
    )
    assert not log_df.filter(altered_target != col(changed)).isEmpty()
    save_parquet(log_df, f"{output}/true/access_log.parquet")
    save_parquet(
        log_df.withColumn(changed, altered_target),
        f"{output}/altered/access_log.parquet",
    )
    assert_same_rows(
        query(spark, f"{output}/altered").select("entry_id", kept),
        query(spark, f"{output}/true").select("entry_id", kept),
    )


def test_saved_response_time_model_falls_back_from_path_to_route_to_global(
    spark, output
):
    times = {"/item/1": 2.0, "/item/2": 2.0, "/a": 0.5, "/b": 0.5, "/c": 0.5}
    train = [
        make_log_entry(0, request=f"GET {path}", response_time=time)
        for path, time in times.items()
    ]
    ResponseTimeModel.fit(table(spark, "access_log", train)).save(output)
    test_records = [
        make_log_entry(n, request=text)
        for n, text in enumerate(["GET /item/77", "GET /new", None])
    ]
    predictions_df = ResponseTimeModel.load(spark, output).predict(
        table(spark, "access_log", test_records)
    )
    assert values(predictions_df, "entry_id", "predicted_rt") == [
        (0, 2.0),
        (1, 0.5),
        (2, 0.5),
    ]


@pytest.mark.parametrize("status", [200, 500])
def test_saved_error_model_never_predicts_zero_or_one_after_single_class_training(
    spark, output, status
):
    train_df = table(
        spark,
        "access_log",
        [make_log_entry(n, 20 * n, status=status) for n in range(30)],
    )
    ServerErrorModel.fit(train_df).save(output)
    test_df = table(
        spark,
        "access_log",
        [make_log_entry(0, 600), make_log_entry(1, DAY, request=None)],
    )
    predictions_df = ServerErrorModel.load(spark, output).predict(
        test_df, traffic=train_df
    )
    probabilities = dict(values(predictions_df, "entry_id", "error_probability"))
    assert all(0 < p < 1 for p in probabilities.values())
    assert (probabilities[0] > 0.5) == (status == 500)


def test_single_error_burst_does_not_inflate_error_probability(spark):
    normal_traffic = [make_log_entry(n, 30 * n) for n in range(2_000)]
    train_df = table(
        spark,
        "access_log",
        normal_traffic + [make_log_entry(0, 6_000, status=500)] * 1_000,
    )
    test_df = table(spark, "access_log", [make_log_entry(0, DAY)])
    [prediction] = rows(
        ServerErrorModel.fit(train_df).predict(test_df, traffic=train_df)
    )
    assert prediction["error_probability"] < 0.1
    uncapped_model = ServerErrorModel.fit(train_df, heaviest_minute=None)
    assert values(uncapped_model.routes, "route_requests", "route_errors") == [
        (3_000, 1_000)
    ]


def test_clients_are_assigned_to_nearest_centroid(spark, tables):
    results = rows(estimates.client_segments(spark, tables))
    rows_by_client = group_records(
        read_log_rows(tables, "remote_addr"), lambda row: row["remote_addr"]
    )
    assert values(results, "remote_addr") == sorted(rows_by_client)
    for row in results:
        client_rows = rows_by_client[row["remote_addr"]]
        assert row["request_count"] == len(client_rows)
        assert row["unique_paths"] == len(set(map(path_of, client_rows)))
        assert row["error_share"] == fmean(
            400 <= (r["status"] or 0) <= 599 for r in client_rows
        )
    if results:
        log_counts = np.log(
            [[row["request_count"], row["unique_paths"]] for row in results]
        )
        features = np.c_[log_counts, [row["error_share"] for row in results]]
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        segments = np.array([row["segment"] for row in results])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.98


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_distinct_client_profiles_get_separate_segments_up_to_limit(spark, kinds):
    records = [
        make_log_entry(0, remote_addr=f"{prefix}{request_count}")
        for request_count in range(1, kinds + 1)
        for prefix in "ab" * request_count
    ]
    clients_df = segment_clients(table(spark, "access_log", records))
    pairs = set(values(clients_df, "request_count", "segment"))
    assert len(pairs) == kinds
    assert {segment for _, segment in pairs} == set(range(min(kinds, 5)))


def test_injected_anomalies_are_flagged_with_correct_cause(spark):
    rng = Random(7)

    def make_report(report_id: int, **overrides) -> Record:
        return {
            "report_id": report_id,
            "collector": "edge",
            **dict.fromkeys(
                ["published_at", "window_end"], timestamp_at(5 * report_id + 5)
            ),
            "window_start": timestamp_at(5 * report_id),
            "total_requests": rng.randint(90, 110),
            "avg_response_time": rng.uniform(0.09, 0.11),
            **dict.fromkeys(
                ["max_response_time", "min_response_time", "unique_ips", "top_path"]
            ),
            **{name: rng.randint(1, 4) for name in STATUS_CLASS_COLUMNS},
        } | overrides

    reports = [make_report(report_id) for report_id in range(200)] + [
        make_report(200, total_requests=2_000),
        make_report(201, avg_response_time=3.0),
        make_report(202, status_5xx=70),
        make_report(203, avg_response_time=math.nan, total_requests=0),
    ]
    anomalies_df = score_windows(table(spark, "window_reports", reports)).filter(
        "is_anomaly"
    )
    assert values(anomalies_df, "window_start", "main_cause") == [
        (timestamp_at(1_000), "traffic"),
        (timestamp_at(1_005), "latency"),
        (timestamp_at(1_010), "server_errors"),
    ]


def test_every_reported_window_gets_one_finite_score(spark, tables):
    window_keys = ["collector", "window_start", "window_end"]
    scores = rows(estimates.window_anomaly_scores(spark, tables))
    reported_windows = values(read_table(spark, tables, "window_reports"), *window_keys)
    assert values(scores, *window_keys) == sorted(set(reported_windows))
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)


def test_templates_replace_identifiers_and_preserve_static_paths(spark):
    rng = Random(8)
    slugs = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(40)]
    paths = [f"/sku/{n}/reviews?page=2" for n in range(40)] + [
        f"/blog/{slug}" for slug in slugs
    ]
    paths += (
        [f"/img/{slug}.png" for slug in slugs]
        + ["/blog/feed"] * 50
        + ["/v1/a", "/v2/a", "/"]
    )
    log_df = table(
        spark,
        "access_log",
        [make_log_entry(0, request=f"GET {path}") for path in paths],
    )
    assert dict(values(traffic_by_template(log_df), "template", "path_count")) == {
        **dict.fromkeys(["/sku/{id}/reviews", "/blog/{id}", "/img/{id}.png"], 40),
        **dict.fromkeys(["/blog/feed", "/v1/a", "/v2/a", "/"], 1),
    }


def test_frequent_slug_and_single_number_are_identifiers_but_rare_word_is_not(spark):
    paths = [f"/news/story-{letter}" for letter in string.ascii_lowercase] + [
        "/news/story-a"
    ] * 90
    paths += ["/news/archive", "/order/7"]
    log_df = table(
        spark,
        "access_log",
        [make_log_entry(0, request=f"GET {path}") for path in paths],
    )
    templates = values(traffic_by_template(log_df), "template")
    assert templates == ["/news/archive", "/news/{id}", "/order/{id}"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_scanner_traffic_does_not_change_main_endpoint_templates(spark, scale):
    endpoints = ["/basket/add", "/member/enter", "/till/pay", "/ops/alive"]
    endpoints += ["/almanac/{id}", "/shop/sku/{id}"]
    rng = Random(9)
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2_000)]
    probes = [
        make_log_entry(
            0,
            request=f"GET {pattern.format(word)} HTTP/1.1",
            status=rng.choice([200, 404]),
        )
        for word in words
        for pattern in ("/{0}/add", "/{0}/{0}", "/ops/{0}")
    ]

    def count_endpoint_requests(df) -> list[int]:
        counts_by_template = dict(
            values(traffic_by_template(df), "template", "request_count")
        )
        return [counts_by_template[endpoint] for endpoint in endpoints]

    log_df = read_table(spark, get_sample_tables_dir(scale), "access_log")
    assert count_endpoint_requests(
        log_df.unionByName(table(spark, "access_log", probes))
    ) == count_endpoint_requests(log_df)


def test_high_traffic_path_prefixes_are_not_treated_as_identifiers(spark):
    paths = [f"/{letter}/index" for letter in string.ascii_lowercase]
    log_df = table(
        spark,
        "access_log",
        [make_log_entry(0, request=f"GET {path}") for path in paths * 10],
    )
    assert values(traffic_by_template(log_df), "template") == paths


def test_templates_account_for_every_request(spark, tables):
    templates = rows(estimates.path_templates(spark, tables))
    assert sum(values(templates, "request_count")) == len(read_log_rows(tables))


def test_single_day_of_data_yields_no_predictions(spark, output):
    records = [make_log_entry(n, n * HOUR) for n in range(24)]
    save_parquet(table(spark, "access_log", records), f"{output}/access_log.parquet")
    assert estimates.response_time_model(spark, output).isEmpty()
    assert estimates.traffic_forecast(spark, output).isEmpty()
