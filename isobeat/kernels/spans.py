"""Temporal scan statistic over all spans of a monthly series. The calendar bounds its length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPAN_SCHEMA = (
    "array<struct<first_date_id: int, last_date_id: int, observed_count: long, "
    "expected_count: double, score: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "first_date_id": pa.int32(),
        "last_date_id": pa.int32(),
        "observed_count": pa.int64(),
        "expected_count": pa.float64(),
        "score": pa.float64(),
    }
)


def find_significant_spans(series: pa.Array, threshold: float) -> pa.Array:
    """Find the spans with significantly elevated counts in each monthly series.

    A series is a list of (``date_id``, ``observed``, ``expected``). Spans are selected greedily by
    descending score, skipping any that overlap a span already selected.
    """
    return pa.array(
        [list(_iter_significant_spans(months.values, threshold)) for months in series],
        pa.list_(_SPAN_TYPE),
    )


def _iter_significant_spans(
    months: pa.StructArray, threshold: float
) -> Iterator[tuple]:
    fields = ("date_id", "observed", "expected")
    dates, observed, expected = (months.field(name).to_numpy() for name in fields)
    cum_observed = np.cumsum(observed)
    cum_expected = np.cumsum(expected)
    observed_in = cum_observed - (cum_observed - observed)[:, None]
    expected_in = cum_expected - (cum_expected - expected)[:, None]
    is_elevated = np.triu(observed_in > expected_in)
    is_elevated[0, -1] = False
    starts, ends = np.nonzero(is_elevated)
    observed_in = observed_in[is_elevated]
    expected_in = expected_in[is_elevated]
    observed_out = cum_observed[-1] - observed_in
    expected_out = cum_expected[-1] - expected_in
    scores = observed_in * np.log(observed_in / expected_in)
    scores += observed_out * np.log(np.maximum(observed_out, 1) / expected_out)
    while (scores >= threshold).any():
        best = scores.argmax()
        baseline_count = expected_in[best] * observed_out[best] / expected_out[best]
        yield dates[starts[best]], dates[ends[best]], observed_in[
            best
        ], baseline_count, scores[best]
        scores[(starts <= ends[best]) & (ends >= starts[best])] = -np.inf
