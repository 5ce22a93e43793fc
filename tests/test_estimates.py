"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from ledgerlace.jobs import estimates
from ledgerlace.operators import screening
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["large", "awkward"])
def source(request, samples, awkward) -> str:
    return str(samples / "sf0.1") if request.param == "large" else awkward


def test_active_address_estimates_are_within_three_percent(spark, source):
    addresses_by_day = dict(
        connect_duckdb(source)
        .sql(
            "SELECT make_timestamp(time * 1000000)::DATE, list(address) FROM tx_outputs GROUP BY 1"
        )
        .fetchall()
    )
    estimated = rows(estimates.approx_active_addresses(spark, source))
    assert [day for day, *_ in estimated] == sorted(addresses_by_day)
    for day, n_day, n_30_days in estimated:
        window_addresses = {
            address
            for lag in range(30)
            for address in addresses_by_day.get(day - timedelta(lag), [])
        }
        assert n_day == pytest.approx(
            len(set(addresses_by_day[day]) - {None}), rel=0.03
        )
        assert n_30_days == pytest.approx(len(window_addresses - {None}), rel=0.03)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    amounts = dict(
        connect_duckdb(source)
        .sql(
            """SELECT coalesce(script_type, 'unknown'), list(value_sat ORDER BY value_sat)
                FROM (SELECT DISTINCT * FROM tx_outputs) GROUP BY 1"""
        )
        .fetchall()
    )
    estimated = rows(estimates.approx_value_quantiles(spark, source))
    assert [row[:2] for row in estimated] == sorted(
        (script_type, len(v)) for script_type, v in amounts.items()
    )
    for script_type, n, *quantiles in estimated:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(amounts[script_type], value)
            upper_rank = bisect_right(amounts[script_type], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.001) * n + 1 and upper_rank >= (q - 0.001) * n - 1
            )


def test_bloom_filter_false_positive_rate_is_below_one_percent(spark):
    bloom_filter = screening.build_bloom_filter(
        spark.range(50_000).selectExpr("'known' || id AS id")
    )
    requests = spark.range(50_000).selectExpr("'Known' || id AS input_addr")
    assert (
        screening.screen_requests(requests, bloom_filter).filter("maybe_known").count()
        < 500
    )
